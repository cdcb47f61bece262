"""Test skew-resistant operators against naive implementations and on adversarial inputs."""

import re
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from quarterbook.operators import near_matches as matching
from quarterbook.operators import overlaps
from quarterbook.operators.components import find_connected_components
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import last_per_key
from quarterbook.operators.running import with_row_number
from quarterbook.operators.versions import with_previous_time
from tests import naive
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 997)
    return spark.range(0, 20_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def keyed(spark):
    return spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_regular_join(skewed, keyed, no_broadcasts, how):
    assert_same_rows(
        lookup(skewed, keyed, ["key"], how), skewed.join(keyed, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(skewed, keyed, no_broadcasts):
    joined_df = lookup(skewed, keyed, ["key"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max(partition_sizes.values()) < 0.35 * partition_sizes.total()


def test_small_lookup_avoids_shuffle(skewed, keyed):
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup(skewed, keyed, ["key"])
    )


def test_last_per_key_applies_group_limit_before_shuffle(keyed):
    df = keyed.withColumn("key", col("key") % 3)
    plan = physical_plan(last_per_key(df, ["key"], ["value"]))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit [^\n]* Partial", plan)


def test_blockwise_row_number_matches_single_window(skewed):
    df = skewed.withColumn("n", monotonically_increasing_id()).withColumn(
        "block", nullif(col("n") % 7, lit(3))
    )
    window = Window.partitionBy("key").orderBy("block", "n")
    assert_same_rows(
        with_row_number(df, ["key"], ["block"], ["n"], "turn"),
        df.withColumn("turn", row_number().over(window)),
    )


def test_previous_time_matches_lag_within_and_across_days(spark):
    hours = Random(1).sample(range(2_000), 300)
    rows = [(hour % 3, datetime(2024, 1, 1) + timedelta(hours=hour)) for hour in hours]
    df = spark.createDataFrame(rows, "key int, at timestamp_ntz")
    previous_at = lag("at").over(Window.partitionBy("key").orderBy("at"))
    expected_df = df.withColumn("previous_at", previous_at)
    assert_same_rows(with_previous_time(df, "key", "at"), expected_df)


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(3)
    chain = rng.sample([f"n{i}" for i in range(1_500)], 1_500)
    edges = [
        (node, f"step {n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    edges += [(f"spoke {i}", "hub") for i in range(800)]
    edges += [(f"é{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(350)]
    edges += [("\N{GRINNING FACE}", "wide"), ("\N{REPLACEMENT CHARACTER}", "wide")]
    edges += [("alone", None), ("", None)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node string, link string"), ["link"]
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for node, component in naive.connected_components(edges).items()
        ],
    )


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    """Patch an operator function to record the output row count of each call."""
    original = getattr(module, function_name)
    counts = []

    def count_rows(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, function_name, count_rows)
    return counts


def check_near_matches(spark, texts: set[str], template: str = "{}", **options) -> None:
    """Compare with the naive matcher. The shared `template` does not affect edit distances."""
    rows = [("g", template.format(text)) for text in texts] + [("other", "ab")]
    matches_df = matching.find_near_matches(
        spark.createDataFrame(rows, ["g", "text"]), "g", **options
    )
    expected = [
        (*sorted(map(template.format, pair)), distance)
        for *pair, distance in naive.near(texts)
    ]
    assert expected
    assert_same_rows(
        matches_df.selectExpr("a.text AS a", "b.text AS b", "edit_distance"), expected
    )


@pytest.mark.parametrize("crowd", [2, 128])
def test_finds_all_near_matches_across_string_lengths(spark, crowd):
    rng = Random(crowd)
    alphabet = "abé\N{GRINNING FACE}"
    texts = set()
    for length in [*range(20), 33, 70, 600]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(12):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*alphabet, "", ""])
                + text[pos + rng.randrange(2) :]
            )
            texts.add(text)
    check_near_matches(spark, texts, crowd=crowd)


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark, monkeypatch):
    rng = Random(5)
    texts = {str(rng.randrange(10**6, 10**7)) for _ in range(1_800)}
    candidate_counts = spy_on_row_counts(monkeypatch, matching, "_candidates")
    check_near_matches(spark, texts, "see memo " * 20 + "{}" + " on file" * 9)
    assert candidate_counts[0] < len(texts) * 3


def check_overlaps(spark, sets: dict[str, set]) -> None:
    members = [
        (name, str(element)) for name, elements in sets.items() for element in elements
    ]
    df = spark.createDataFrame(members + members[:50], "name string, element string")
    names_by_size = sorted(sets, key=lambda name: (len(sets[name]), name))
    expected = [
        (a, len(sets[a]), b, len(sets[b]), overlap_size)
        for a, b in combinations(names_by_size, 2)
        if (overlap_size := len(sets[a] & sets[b])) * 10 >= len(sets[a])
    ]
    assert_same_rows(overlaps.find_overlapping_sets(df, Fraction(1, 10)), expected)


def test_finds_all_overlapping_sets(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "SETS_PER_TILE", 7)
    rng = Random(9)
    sizes = rng.choices([1, 5, 10, 20, 30, 80], k=70)
    sets = {
        f"s{i}": {int(3_000 ** rng.random()) for _ in range(size)}
        for i, size in enumerate(sizes)
    }
    check_overlaps(spark, sets)


def test_element_shared_by_all_sets_adds_no_candidate_pairs(spark, monkeypatch):
    sets = {f"s{n}": {"everywhere", *range(n * 30, n * 30 + 30)} for n in range(200)}
    pair_counts = spy_on_row_counts(monkeypatch, overlaps, "_partners")
    check_overlaps(spark, sets | {"copy": sets["s0"], "another copy": sets["s0"]})
    assert pair_counts == [3]
