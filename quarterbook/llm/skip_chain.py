"""A skip-chain conditional random field (Sutton and McCallum, 2004) over document tokens.

Chain edges connect adjacent tokens, and skip edges connect mentions of the same word at any
distance. The graph has cycles, so inference uses loopy belief propagation. Only tokens with an
uppercase letter or a digit can be part of an entity; the rest are labelled outside and only provide
context.

Mentions of a word also share the context features of the most informative mention. Otherwise, many
mentions without useful context would outweigh the one that introduces a name.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    argsort_within_runs,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from quarterbook.llm.words import Words, distinct, flat_bytes, hash_spans

SPACED, PUNCTUATED, SKIP = EDGE_KINDS = range(3)
_SWEEPS = 8
_OUTSIDE_LABEL = 0
# Feature templates shared by all mentions of a word.
_SHARED = slice(-2, None)
_MAX_GAP = 4
# Repeats closer than this many tokens get no skip edges: short cycles only double-count evidence.
_MIN_SKIP = 4
_LENGTH_BANDS = [2, 3, 4, 5, 6, 13, 20]
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class Graph:
    """Token graph for a batch of documents: nodes in reading order, with features and edges."""

    documents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    # One array per edge kind, holding the earlier and later endpoint of each edge.
    edges: list[np.ndarray]
    first_mentions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Graph":
        words = Words.of(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, "'"))
        vocabulary, word_ids = distinct(words.spellings())
        word_hash, stem_hash, shape = _extract_word_features(
            vocabulary.cast(pa.large_string())
        )
        tokens = np.flatnonzero(shape.take(word_ids) != _OUTSIDE_LABEL)
        offsets = words.offsets()
        documents = np.searchsorted(offsets, tokens, "right") - 1
        doc_start = offsets[documents]
        doc_end = offsets[documents + 1]

        def get_shifted(shift: int, values: np.ndarray) -> np.ndarray:
            in_bounds = (tokens + shift >= doc_start) & (tokens + shift < doc_end)
            return (
                values.take(word_ids.take(tokens + shift, mode="clip")) + 1
            ) * in_bounds

        starts = words.starts[tokens]
        ends = words.ends[tokens]
        left_gap_start = np.maximum(
            words.ends[tokens - 1] * (tokens > doc_start), words.text_offsets[documents]
        )
        next_start = np.append(words.starts, len(words.data))[tokens + 1]
        right_gap_end = np.minimum(next_start, words.text_offsets[documents + 1])
        left_sep = hash_spans(
            words.data, np.maximum(left_gap_start, starts - _MAX_GAP), starts
        )
        right_sep = hash_spans(
            words.data, ends, np.minimum(right_gap_end, ends + _MAX_GAP)
        )
        word, word_shape, kind = (
            {n: get_shifted(n, x) for n in range(-2, 3)}
            for x in (word_hash, shape, shape >> 3)
        )
        stems = get_shifted(0, stem_hash)
        shifts = (shift for shift in range(1 - _MIN_SKIP, _MIN_SKIP) if shift)
        is_repeat = np.logical_or.reduce(
            [get_shifted(n, stem_hash) == stems for n in shifts]
        )
        templates = [
            (word_shape[0], is_repeat),
            (word[0],),
            (left_sep, word_shape[0], right_sep),
            (word[-1], left_sep, kind[0]),
            (word[-2], word[-1], kind[0]),
            (kind[0], right_sep, word[1]),
            (kind[0], kind[1], word[2]),
            (kind[-1], left_sep, kind[0], right_sep, kind[1]),
            (word[-1], left_sep),
            (word[-2], kind[-1], left_sep),
        ]
        features = [
            reduce(
                lambda acc, part: mix64(acc + part), parts, np.uint64(template_id << 32)
            )
            for template_id, parts in enumerate(templates)
        ]

        gap = right_gap_end[:-1] - ends[:-1]
        adjacent = (np.diff(tokens) == 1) & (np.diff(documents) == 0) & (gap <= 2)
        adjacent &= ~(is_repeat[:-1] & is_repeat[1:])
        is_space = (gap == 1) & (words.data[ends[:-1]] == ord(" "))
        chains = [
            np.flatnonzero(adjacent & mask) + [[0], [1]]
            for mask in (is_space, ~is_space)
        ]
        mentions = np.flatnonzero((ends - starts >= 3) & ~is_repeat)
        skip_edges, first_mentions = _link_mentions(mentions, documents, stems)
        spans = (
            words.code_points(documents, byte_offsets)
            for byte_offsets in (starts, ends)
        )
        return cls(
            documents, *spans, np.stack(features), [*chains, skip_edges], first_mentions
        )

    def indexed(self, vocabulary: np.ndarray) -> "Graph":
        """Return a copy with features mapped to sorted `vocabulary` indices, or -1 if unknown."""
        indices = pc.index_in(
            pa.array(self.features.ravel()), pa.array(vocabulary)
        ).fill_null(-1)
        return replace(self, features=indices.to_numpy().reshape(self.features.shape))


def _extract_word_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's lowercase hash, stem hash (no trailing s) and shape (kind, length bin)."""
    lower = pc.utf8_lower(words)
    masks = [
        pc.utf8_is_digit(words),
        pc.match_substring_regex(words, "[0-9]"),
        pc.utf8_is_upper(words),
        pc.not_equal(words, lower),
    ]
    kind = np.select(
        [mask.to_numpy(False) for mask in masks], [1, 2, 3, 4], _OUTSIDE_LABEL
    )
    length_bin = np.digitize(pc.utf8_length(words), _LENGTH_BANDS) * (
        kind != _OUTSIDE_LABEL
    )
    buffers = map(flat_bytes, (lower, pc.utf8_rtrim(lower, "s")))
    hashes = [hash_spans(data, offsets[:-1], offsets[1:]) for data, offsets in buffers]
    return *hashes, (kind << 3 | length_bin).astype(np.uint64)


def _link_mentions(
    nodes: np.ndarray, documents: np.ndarray, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each word's mentions in a binary tree to keep paths short. Return edges and roots."""
    nodes = nodes[np.argsort(stems[nodes], kind="stable")]
    rank = concat_ranges(0, np.diff(run_offsets(stems[nodes], documents[nodes])))
    children = np.flatnonzero(rank)
    parents = nodes[children - rank[children] + (rank[children] - 1) // 2]
    roots = np.arange(len(stems))
    roots[nodes] = nodes[np.arange(len(nodes)) - rank]
    return np.stack([parents, nodes[children]]), roots


@dataclass(frozen=True)
class Field:
    """CRF log potentials. Label 0 is outside any entity, and label n is `kinds[n - 1]`."""

    kinds: list[str]
    features: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, kinds: list[str], features: np.ndarray) -> "Field":
        num_labels = len(kinds) + 1
        size = num_labels * (len(EDGE_KINDS) * num_labels + len(features) + 1)
        return cls(kinds, features, np.zeros(size, np.float32))

    def views(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split `vector` into unary (label, feature) and pairwise (edge kind, label, label) views.

        The last unary column is reserved for unknown features.
        """
        num_labels = len(self.kinds) + 1
        pairwise, unary = np.split(vector, [len(EDGE_KINDS) * num_labels * num_labels])
        return unary.reshape(num_labels, -1), pairwise.reshape(
            -1, num_labels, num_labels
        )

    def with_shared_context(self, graph: Graph) -> Graph:
        """Copy shared features to each node from its word's mention most likely to be an entity."""
        unary, _ = self.views(self.parameters)
        scores = sum(
            unary.take(features, axis=1) for features in graph.features[: _SHARED.start]
        )
        order = argsort_within_runs(_softmax(scores)[0], graph.first_mentions)
        best = order[run_start_mask(graph.first_mentions[order])]
        sources = np.zeros_like(order)
        sources[graph.first_mentions[best]] = best
        features = graph.features.copy()
        features[_SHARED] = features[_SHARED, sources[graph.first_mentions]]
        return replace(graph, features=features)

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return node marginals and each edge endpoint's cavity belief (excluding that edge)."""
        unary, pairwise = self.views(self.parameters)
        unary_scores = sum(unary.take(features, axis=1) for features in graph.features)
        endpoints = np.hstack(graph.edges)
        potentials = np.exp(pairwise)
        bounds = lengths_to_offsets([edges.shape[1] for edges in graph.edges])
        scores, messages = unary_scores, np.zeros(
            (len(unary_scores), *endpoints.shape), unary_scores.dtype
        )
        for _ in range(_SWEEPS):
            cavities = _softmax(scores.take(endpoints, axis=1) - messages)
            for potential, edge_slice in zip(
                potentials, map(slice, bounds, bounds[1:])
            ):
                messages[:, 0, edge_slice] = np.log(
                    potential @ cavities[:, 1, edge_slice]
                )
                messages[:, 1, edge_slice] = np.log(
                    potential.T @ cavities[:, 0, edge_slice]
                )
            incoming = [
                np.bincount(endpoints.ravel(), msg.ravel(), scores.shape[1])
                for msg in messages
            ]
            scores = unary_scores + np.array(incoming, unary_scores.dtype)
        return _softmax(scores), _softmax(scores.take(endpoints, axis=1) - messages)

    def gradient(self, graph: Graph, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected feature counts.

        Expected counts use the beliefs as approximate marginals.
        """
        gradient = np.zeros_like(self.parameters)
        (unary, pairwise), (beliefs, cavities) = self.views(gradient), self.beliefs(
            graph
        )
        for label, row in enumerate(unary):
            residual = ((labels == label) - beliefs[label]).astype(row.dtype)
            np.add.at(
                row, graph.features.ravel(), np.tile(residual, len(graph.features))
            )
        unary[:, -1] = 0
        bounds = lengths_to_offsets([edges.shape[1] for edges in graph.edges])
        for kind, potential in enumerate(np.exp(self.views(self.parameters)[1])):
            left, right = cavities[:, :, bounds[kind] : bounds[kind + 1]].swapaxes(0, 1)
            normaliser = (left * (potential @ right)).sum(axis=0)
            pairwise[kind] = -potential * ((left / normaliser) @ right.T)
            np.add.at(pairwise[kind], tuple(labels[graph.edges[kind]]), 1)
        # Keep only the diagonal: skip edges are undirected and only score label agreement.
        pairwise[SKIP] = np.diag(pairwise[SKIP].diagonal())
        return gradient


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    return exp_scores / exp_scores.sum(axis=0)
