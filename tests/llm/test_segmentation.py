import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quarterbook.llm.lattice import Lattice, PieceVocabulary
from quarterbook.llm.segmentation import decode_pieces, sample_pieces
from quarterbook.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tests.support import physical_plan, records


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_file(PIECE_MODEL))


def enumerate_segmentations(tokenizer, text: str) -> list[tuple]:
    if not text:
        return [()]
    prefixes = (
        (tokenizer.piece_to_id(text[:end]), end) for end in range(1, len(text) + 1)
    )
    return [
        (piece_id, *suffix_ids)
        for piece_id, end in prefixes
        if piece_id
        for suffix_ids in enumerate_segmentations(tokenizer, text[end:])
    ]


def test_forward_backward_matches_brute_force(pieces, library):
    words = [" international", "  the", "aaaaaa", " größe", "x"]
    log_weights = np.random.default_rng(0).normal(-5, 2, (pieces.size, 2))
    paths_by_word = [
        enumerate_segmentations(library, word.replace(" ", "▁")) for word in words
    ]
    path_weights = [
        np.exp([log_weights[list(path)].sum(axis=0) for path in paths])
        for paths in paths_by_word
    ]
    lattice = Lattice(pieces, pa.array(words), log_weights)
    assert lattice.log_marginals() == pytest.approx(
        np.log([weights.sum(axis=0) for weights in path_weights])
    )

    expected = np.zeros(pieces.size)
    for occurrences, (paths, weights) in enumerate(zip(paths_by_word, path_weights), 1):
        for path, posterior in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            np.add.at(expected, list(path), occurrences * posterior)
    np.testing.assert_allclose(
        lattice.expected_counts(np.arange(1, 6)), expected, atol=1e-5
    )


def test_sampled_segmentations_follow_expected_distribution(spark, pieces, library):
    num_samples, alpha = 6000, 0.2
    sampled_df = sample_pieces(
        table(spark, [(doc_id, "other") for doc_id in range(num_samples)]), alpha=alpha
    )
    observed_counts = Counter(tuple(row["piece_ids"]) for row in records(sampled_df))
    weights = {
        path: math.exp(alpha * pieces.log_prior[list(path)].sum())
        for path in enumerate_segmentations(library, "▁other")
    }
    assert len(observed_counts) > 10 and observed_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[path] - expected) < 4 * math.sqrt(expected) + 2


def test_edge_case_rows_round_trip(spark, library):
    encoded_df = sample_pieces(table(spark, EDGE_CASE_ROWS, clashing=True), alpha=0.1)
    rows = records(decode_pieces(encoded_df, text="decoded"))
    assert [(row["doc_id"], row["decoded"]) for row in rows] == EDGE_CASE_ROWS
    assert all(row["lossless"] and row["a.b"] == "mine" for row in rows)
    assert [(row["piece_ids"], row["n_pieces"]) for row in rows[:2]] == [
        (None, None),
        ([], 0),
    ]
    assert rows[4]["piece_ids"] == rows[5]["piece_ids"]
    assert all(
        library.decode(row["piece_ids"]) == row["text"] for row in rows if row["text"]
    )


def test_result_depends_on_key_and_seed_but_not_on_partitioning(spark, chance):
    text = generate_text(chance, 80)
    docs_df = table(spark, [(doc_id, text) for doc_id in range(12)])

    def sample_piece_ids(df, **options) -> dict:
        return {
            row["doc_id"]: tuple(row["piece_ids"])
            for row in records(sample_pieces(df, **options))
        }

    baseline = sample_piece_ids(docs_df)
    assert len(set(baseline.values())) == 12
    assert (
        baseline
        == sample_piece_ids(docs_df.repartition(3))
        != sample_piece_ids(docs_df, seed=1)
    )
    assert "Exchange" not in physical_plan(sample_pieces(docs_df))


def test_empty_table(spark):
    assert records(decode_pieces(sample_pieces(table(spark, [])))) == []
