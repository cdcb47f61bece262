"""Segmentation lattices for words over a SentencePiece vocabulary.

No piece has a space after another character, so a text's lattice is a chain of its words' lattices,
and each distinct word in a batch is processed once. Words are processed together, a byte per step.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quarterbook.llm.arrays import order_runs_by_length
from quarterbook.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_file
from quarterbook.llm.words import flat_bytes, surround

_SPACE_MARK = "▁"
_INVALID_UTF8_BYTE = b"\xff"


class PieceVocabulary:
    """An array-backed vocabulary with byte fallback. Piece ID `size` is reserved for padding."""

    def __init__(self, model_file: str | None = None):
        model = SentencePieceProcessor(
            model_file=model_file or resolve_tokenizer_file(PIECE_MODEL)
        )
        self.size = model.get_piece_size()
        self.byte_pieces = np.full(256, -1)
        piece_bytes, normal_pieces = [b""] * self.size, {}
        for piece_id in range(self.size):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self.byte_pieces[piece_bytes[piece_id][0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                normal_pieces[piece_bytes[piece_id]] = piece_id
        if (self.byte_pieces < 0).any() or any(
            b" " in text.lstrip(b" ") for text in normal_pieces
        ):
            raise ValueError(
                "the model needs byte fallback, and pieces that stay within words"
            )
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array([*map(len, piece_bytes), 1])
        self.log_prior = _compute_log_prior(model, list(normal_pieces.values()))
        self._list_endings(normal_pieces)
        self._build_trie(normal_pieces)

    def _list_endings(self, normal_pieces: dict[bytes, int]) -> None:
        """Fill `endings[:, piece_id]` with the piece and all shorter pieces that are its suffixes."""
        suffixes = {
            piece_id: _find_suffix_pieces(text, normal_pieces)
            for text, piece_id in normal_pieces.items()
        }
        self.endings = np.full((max(map(len, suffixes.values())), self.size), self.size)
        self.endings[0] = np.arange(self.size)
        for piece_id, suffix_ids in suffixes.items():
            self.endings[: len(suffix_ids), piece_id] = suffix_ids
        self.ending_counts = (self.endings < self.size).sum(axis=0)

    def _build_trie(self, normal_pieces: dict[bytes, int]) -> None:
        """Build a trie of the reversed pieces. A node's child for a byte is at `base + byte`."""
        suffixes = sorted(
            {text[start:] for text in normal_pieces for start in range(len(text) + 1)}
        )
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}
        children = defaultdict(dict)
        for suffix in suffixes[1:]:
            children[nodes[suffix[1:]]][suffix[0]] = nodes[suffix]
        self._base = np.zeros(len(suffixes), np.int64)
        empty_slot = (-1, 0)
        slots = [empty_slot] * 256
        for node, transitions in children.items():
            byte_range = range(min(transitions), max(transitions) + 1)
            self._base[node] = len(slots) - byte_range.start
            slots += [
                (node, transitions[byte]) if byte in transitions else empty_slot
                for byte in byte_range
            ]
        self._parent, self._child = np.array(
            slots + [empty_slot] * 256, np.int32
        ).T.copy()
        self._longest = np.array(
            [
                [*_find_suffix_pieces(suffix, normal_pieces), -1][0]
                for suffix in suffixes
            ]
        )

    def longest_ending_at(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte, falling back to its byte piece."""
        deepest_nodes = np.zeros(len(data), np.int32)
        ends = np.arange(len(data))
        nodes = deepest_nodes.copy()
        for depth in count():
            slots = self._base.take(nodes) + data.take(ends - depth)
            matches = np.flatnonzero(self._parent.take(slots) == nodes)
            if not len(matches):
                break
            ends = ends.take(matches)
            nodes = self._child.take(slots.take(matches))
            deepest_nodes[ends] = nodes
        longest = self._longest.take(deepest_nodes)
        return np.where(longest < 0, self.byte_pieces.take(data), longest)


def _find_suffix_pieces(text: bytes, normal_pieces: dict[bytes, int]) -> list[int]:
    return [
        normal_pieces[text[start:]]
        for start in range(len(text))
        if text[start:] in normal_pieces
    ]


def _compute_log_prior(
    model: SentencePieceProcessor, normal_piece_ids: list[int]
) -> np.ndarray:
    """Return each piece's log prior. Unigram scores are used as is; BPE scores are only ranks, so
    they are converted using Zipf's law. Byte pieces get the prior of the rarest normal piece.
    """
    scores = np.array([model.get_score(piece_id) for piece_id in normal_piece_ids])
    if (scores == scores.round()).all():
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
        scores = np.log(weights / weights.sum())
    log_prior = np.full(model.get_piece_size(), scores.min())
    log_prior[normal_piece_ids] = scores
    return log_prior


class Lattice:
    """Runs the forward algorithm over a batch of words, for one or more models at once.

    A word has a cell before its first byte and one after each byte; a piece is an edge between two
    cells. `log_weights` has a row for each piece and a column for each model.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, words: pa.Array, log_weights: np.ndarray
    ):
        data, offsets = flat_bytes(surround(words, before=_INVALID_UTF8_BYTE))
        self.pieces = vocabulary
        self.first_cells = offsets[:-1]
        self.last_cells = offsets[1:] - 1
        self.longest = vocabulary.longest_ending_at(data)
        self._log_weights = np.pad(
            log_weights, ((0, 1), (0, 0)), constant_values=-np.inf
        )
        self._log_forward = np.zeros((len(data), log_weights.shape[1]))

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward pass, yielding (cells, incoming pieces, scaled mass, total) per step."""
        order, active_counts = order_runs_by_length(self.last_cells - self.first_cells)
        start_cells = self.first_cells[order]
        for step, num_active in enumerate(active_counts, 1):
            cells = start_cells[:num_active] + step
            longest = self.longest.take(cells)
            max_in_degree = self.pieces.ending_counts.take(longest).max()
            edges = self.pieces.endings[:max_in_degree].take(longest, axis=1)
            mass = self._log_forward.take(
                cells - self.pieces.lengths.take(edges), axis=0
            )
            mass += self._log_weights.take(edges, axis=0)
            max_log_mass = mass.max(axis=0)
            mass = np.exp((mass - max_log_mass).astype(np.float32))
            total = mass.sum(axis=0)
            self._log_forward[cells] = max_log_mass + np.log(total)
            yield cells, edges, mass, total

    def log_marginals(self) -> np.ndarray:
        """Return the log of the total weight of all segmentations, for each word and model."""
        for _ in self._steps():
            pass
        return self._log_forward[self.last_cells]

    def cumulative_shares(self) -> np.ndarray:
        """Return the CDF over each cell's incoming pieces under the first model.

        Entry `[n, cell]` is the probability of entering `cell` by one of its n + 1 longest pieces.
        """
        max_in_degree = self.pieces.ending_counts.take(self.longest).max(initial=1)
        cdf = np.zeros((max_in_degree, len(self.longest)), np.float32)
        for cells, _, mass, _ in self._steps():
            cumulative_mass = mass[:, :, 0].cumsum(axis=0)
            cdf[: len(cumulative_mass), cells] = cumulative_mass / cumulative_mass[-1]
        return cdf

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the first model, weighted by `word_counts`."""
        cell_counts = np.zeros(len(self.longest))
        piece_counts = np.zeros(self.pieces.size + 1)
        cell_counts[self.last_cells] = word_counts
        for cells, edges, mass, total in reversed(list(self._steps())):
            edge_counts = (cell_counts[cells] * (mass / total)[:, :, 0]).ravel()
            np.add.at(
                cell_counts, (cells - self.pieces.lengths[edges]).ravel(), edge_counts
            )
            np.add.at(piece_counts, edges.ravel(), edge_counts)
        return piece_counts[:-1]
