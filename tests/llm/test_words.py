import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt

from quarterbook.llm.arrays import lengths_to_run_ids
from quarterbook.llm.frames import bounded_sample, map_groups
from quarterbook.llm.tiles import assign_tiles
from quarterbook.llm.words import Words
from tests.support import records


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab1 é漢\n.", max_size=40), min_size=1, max_size=6))
def test_word_tokenization_matches_reference_regex(texts):
    expected = [list(re.finditer("[ab1é漢]+", text or "")) for text in texts]
    matches = [match for text_matches in expected for match in text_matches]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts().tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == [match[0].encode() for match in matches]
    start_offsets = words.code_points(lengths_to_run_ids(words.counts()), words.starts)
    assert start_offsets.tolist() == [match.start() for match in matches]
    hash_word_pairs = set(zip(words.hashes().tolist(), words.spellings().to_pylist()))
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({match[0] for match in matches})
    )


def test_groups_are_not_split_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(400).select(floor(sqrt("id")).alias("group"))

    def compute_group_sizes(batch):
        yield pa.record_batch(
            list(np.unique(batch["group"], return_counts=True)), ["group", "size"]
        )

    actual = map_groups(
        df, "group", compute_group_sizes, "group long, size long"
    ).collect()
    assert sorted(actual) == [(group, 2 * group + 1) for group in range(20)]


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    entries_df = spark.range(300).selectExpr(
        "id AS node",
        "if(id < 280, 0, 1) AS bucket",
        "id % 3 = 0 AS is_probe",
        "id % 6 > 0 AS is_member",
    )
    tiles_df = assign_tiles(entries_df, 30)
    assert tiles_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 90
    rows = records(tiles_df)
    candidate_pairs = [
        (probe["node"], member["node"])
        for probe in rows
        if probe["is_probe"]
        for member in rows
        if member["is_member"] and member["tile"] == probe["tile"]
    ]
    assert sorted(candidate_pairs) == [
        (probe, member)
        for probe in range(0, 300, 3)
        for member in range(300)
        if member % 6 and (probe < 280) == (member < 280)
    ]


def test_sample_is_bounded_even_if_all_keys_are_equal(spark):
    df = spark.range(100).selectExpr(
        "id", "if(id < 90, 7, id) AS key", "id < 90 AS common"
    )
    sample_df = bounded_sample(df, "key", 20, col("common"))
    assert dict(sample_df.groupBy("common").count().collect()) == {True: 20, False: 10}
