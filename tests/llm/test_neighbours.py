from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quarterbook.llm.hilbert import compute_hilbert_keys
from quarterbook.llm.neighbours import nearest_neighbours
from tests.support import records


def make_vectors_df(spark, rows):
    vec_ids, embeddings = zip(*rows) if rows else ([], [])
    columns = {
        "vec_id": pa.array(vec_ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("side, axes", [(256, 1), (256, 2), (16, 3), (4, 6)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(side, axes):
    cells = np.array(list(product(range(side), repeat=axes)), np.uint8)
    hilbert_indices = [
        int.from_bytes(key.tobytes()) for key in compute_hilbert_keys(cells)
    ]
    assert sorted(hilbert_indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(hilbert_indices)].astype(int), axis=0)).sum(
            axis=1
        )
        == 1
    ).all()


def test_recall_against_brute_force_on_skewed_data(spark, no_broadcasts):
    points = np.random.default_rng(0).normal(100, 1, (3000, 24)).astype(np.float32)
    points[1::3] = points[1]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist()))).repartition(3)
    actual = nearest_neighbours(
        vectors_df, col("vec_id") % 10 == 0, sample_rows=100, page_rows=128
    )
    actual, true_positives = records(actual.orderBy("query_id", "rank")), 0
    assert [(row["query_id"], row["rank"]) for row in actual] == list(
        product(range(0, 3000, 10), range(1, 11))
    )
    for query_id in range(0, 3000, 10):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [
            (row["score"], row["vec_id"]) for row in actual[query_id : query_id + 10]
        ]
        assert (
            neighbours
            == sorted(set(neighbours))
            == [(distances[vec_id], vec_id) for _, vec_id in neighbours]
        )
        true_positives += sum(score <= np.sort(distances)[9] for score, _ in neighbours)
    assert 0.9 <= true_positives / len(actual) < 1


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    points = np.random.default_rng(0).normal(size=(600, 4)).astype(np.float32)
    points[0::2] = points[0]
    points[599] = points[0] + 0.001
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist()))).repartition(3)
    result_df = nearest_neighbours(
        vectors_df, col("vec_id").isin(2, 300, 598, 599), k=3
    )
    expected = {2: [0, 4, 6], 300: [0, 2, 4], 598: [0, 2, 4], 599: [0, 2, 4]}
    assert [(row.query_id, row.vec_id) for row in sorted(result_df.collect())] == [
        (query_id, vec_id)
        for query_id, vec_ids in expected.items()
        for vec_id in vec_ids
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (1, [4, 5]),
        (1, [9, 9]),
        (None, [1, 1]),
    ]
    vectors_df = make_vectors_df(
        spark, rows + [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["node", "vector", "is_query", "score", "rank"], lit("mine"))
    )
    result_df = nearest_neighbours(vectors_df, col("vec_id") % 100 == 0)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert records(nearest_neighbours(make_vectors_df(spark, rows), lit(True))) == []
