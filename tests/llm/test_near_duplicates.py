from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quarterbook.llm.darts import compute_dart_signatures
from quarterbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    table,
    words_of,
)
from tests.support import records


def naive_duplicate_clusters(texts: list[str]) -> list[int]:
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for words in map(words_of, texts)
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(cluster_ids, 2):
        if (
            5 * (shingle_counts[i] & shingle_counts[j]).total()
            >= 4 * (shingle_counts[i] | shingle_counts[j]).total()
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_signature_collision_rate_approximates_weighted_jaccard(size):
    rng, num_pairs = np.random.default_rng(size), 60
    weights = rng.integers(1, 12, (2, size))
    elements = np.tile(
        rng.integers(0, 1 << 63, (num_pairs, size), np.uint64), 2
    ).ravel()
    signatures = compute_dart_signatures(
        elements, np.tile(weights.ravel(), num_pairs), np.full(2 * num_pairs, size), 125
    )
    assert signatures.all()
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        jaccard, abs=0.025
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 8 << 10])
def test_clusters_match_brute_force(spark, chance, configure, tile_bytes):
    if tile_bytes < 1 << 20:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    base = generate_text(chance, 150)
    passage = generate_text(chance, 70)
    edit_chain = [generate_text(chance, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(chance, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(apply_random_edits(chance, base, chance.randint(1, 4)) for _ in range(60)),
        *(
            f"{passage} {generate_text(chance, chance.randint(5, 40))}"
            for _ in range(30)
        ),
        *["same again"] * 20,
        *("la " * repeats for repeats in (24, 29, 80)),
        "Same, AGAIN!",
    ]
    chance.shuffle(texts)
    docs_df = table(spark, list(enumerate(texts))).repartition(3)
    actual = records(
        near_duplicate_classes(
            docs_df, SimilarityConfig(tile_bytes=tile_bytes)
        ).orderBy("doc_id")
    )
    assert [row["class_id"] for row in actual] == naive_duplicate_clusters(texts)
    assert all(
        row["is_representative"] == (row["doc_id"] == row["class_id"]) for row in actual
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (950, EDGE_CASE_ROWS[-1][1] + " and a little more")]
    docs_df = table(spark, rows, clashing=True)
    duplicate_to_cluster = {(901, ""): 900, (None, None): 900, rows[-1]: 907}
    expected = [
        (row[0], duplicate_to_cluster.get(row, row[0]), row not in duplicate_to_cluster)
        for row in rows
    ]
    assert Counter(map(tuple, near_duplicate_classes(docs_df).collect())) == Counter(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(deduplicated_df)
    ) == Counter(set(rows) - set(duplicate_to_cluster))


def test_empty_table(spark):
    assert records(near_duplicate_classes(table(spark, []))) == []
