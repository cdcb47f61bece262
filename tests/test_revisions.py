import random
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, unhex

from quarterbook import sizing
from quarterbook.revisions.rows import KeyedLedger, write_deduplicated_ledger
from quarterbook.schema import LEDGER_COLUMNS
from quarterbook.sources.archive import load
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    list_data_files,
    frame,
    line,
    measured,
    write_archive,
)

EARLIER = LOADED_AT - timedelta(days=1)
LATER = LOADED_AT + timedelta(days=1)

LEDGER = [
    line(1, source_file="q1"),
    line(2, source_file="q1", fiscal_year="2021"),
    line(3, source_file="q1", fiscal_year="?"),
    line(4, source_file="q2"),
    line(5, source_file="q2", fiscal_year="2022"),
]
REVISIONS = [
    line(6, source_file="q1", retrieved_at=LATER),
    line(7, source_file="q2", retrieved_at=EARLIER, fiscal_year="2022"),
    line(8, source_file="q3", fiscal_year="2024"),
    line(9, source_file="q1", fiscal_year="2025"),
]
EXPECTED_REVISED_ROWS = [
    ("q1", 6, 2023),
    ("q2", 4, 2023),
    ("q2", 5, 2022),
    ("q3", 8, 2024),
]


def test_merge_moves_rows_between_year_partitions_and_is_idempotent(spark, tmp_path):
    table = KeyedLedger(spark, str(tmp_path))
    table.start(frame(spark, [*LEDGER, line(10, rowid=" ")]))
    files_before = list_data_files(tmp_path / "rows")
    revisions = frame(
        spark,
        [
            line(1, retrieved_at=LATER),
            line(2, retrieved_at=LATER),
            line(5, retrieved_at=EARLIER),
            line(6),
            line(11, rowid=None),
        ],
    )

    actions = table.merge(revisions)

    assert_same_rows(
        actions, [("R1", "unchanged"), ("R2", "updated"), ("R6", "inserted")]
    )
    expected_years = {"R3": "?", "R5": "2022"} | dict.fromkeys(
        ["R1", "R2", "R4", "R6"], "2023"
    )
    assert_same_rows(
        table.rows().select("rowid", "fiscal_year"), expected_years.items()
    )
    files_after = list_data_files(tmp_path / "rows")
    assert len({name.partition("/")[0] for name in files_before & files_after}) == 2

    assert table.merge(revisions).isEmpty()
    assert list_data_files(tmp_path / "rows") == files_after
    assert_same_rows(table.quarantined().select("line_no"), [(10,), (11,)])


def test_merge_does_not_shuffle_existing_rows(spark, tmp_path, no_broadcasts):
    table = KeyedLedger(spark, f"{tmp_path}/auditor's copy")
    table.start(frame(spark, map(line, range(1000))))
    with measured(spark) as metrics:
        actions = table.merge(frame(spark, [line(1, account="2"), line(1000)]))
        changed_df = (
            table.rows().join(actions, "rowid").select("account", "merge_action")
        )
        assert_same_rows(changed_df, [("2", "updated"), ("511000", "inserted")])
    assert max(row_count for row_count, _ in metrics.shuffles) < 100
    assert table.rows().count() == 1001


def test_initial_load_and_merge_avoid_unnecessary_scans(spark, tmp_path):
    reloaded = [line(n, retrieved_at=LATER) for n in range(499)]
    archive = write_archive(
        tmp_path,
        ledger_raw=map(line, range(2000)),
        ledger_revisions=[*reloaded, line(2000)],
    )
    table = KeyedLedger(spark, f"{tmp_path}/keyed")
    original_conf = spark.conf.getAll
    with measured(spark) as load_metrics:
        table.start(load(spark, archive))
    with measured(spark) as merge_metrics:
        actions = table.merge(load(spark, archive, "ledger_revisions"))
    with measured(spark) as filter_metrics:
        assert_same_rows(
            actions.filter("merge_action != 'unchanged'"), [("R2000", "inserted")]
        )
    assert load_metrics.rows_read == 2 * 2000
    assert merge_metrics.rows_read < 2 * 2000 + 6 * 500
    assert filter_metrics.rows_read == 1
    assert len(list_data_files(tmp_path / "keyed/rows")) == 8
    assert spark.conf.getAll == original_conf


def test_buckets_scale_with_existing_and_incoming_rows(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    configure("spark.sql.shuffle.partitions", 1)
    table = KeyedLedger(spark, str(tmp_path))
    table.start(frame(spark, map(line, range(200))))
    assert len(list_data_files(tmp_path / "rows")) == 2
    table.merge(frame(spark, map(line, range(200, 401))))
    assert len(list_data_files(tmp_path / "rows")) == 5
    assert_same_rows(table.rows(), frame(spark, map(line, range(401))))


@pytest.mark.parametrize("ledger", [[], [line(1, rowid=None)] * 2])
def test_merge_blank_keys_duplicates_and_empty_batch_into_empty_table(
    spark, tmp_path, ledger
):
    blank_key_rows = [
        line(n, rowid=rowid) for n, rowid in enumerate([None, "", "\u2003"], 1)
    ]
    valid_rows = [line(4, fiscal_year=None, retrieved_at=None), line(5, account=None)]
    table = KeyedLedger(spark, str(tmp_path))
    table.start(frame(spark, ledger))
    assert table.merge(frame(spark, valid_rows).limit(0)).isEmpty()
    assert table.merge(frame(spark, blank_key_rows)).isEmpty()
    actions = table.merge(frame(spark, (blank_key_rows + valid_rows) * 2))
    assert_same_rows(actions, [("R4", "inserted"), ("R5", "inserted")])
    assert table.merge(
        frame(spark, valid_rows[1:]).withColumn("rowid", lit("R5"))
    ).isEmpty()
    assert_same_rows(table.rows(), frame(spark, valid_rows))
    assert_same_rows(table.quarantined(), frame(spark, blank_key_rows))


def test_initial_load_shuffles_fewer_bytes_than_plain_repartition(spark, tmp_path):
    text_columns = [name for name in LEDGER_COLUMNS if name not in line()]
    rng = random.Random(1)
    codes = [None, " ", "1", "22", "333"]
    lines = [
        line(n, **{name: rng.choice(codes) for name in text_columns})
        for n in range(4000)
    ]
    ledger_df = frame(spark, lines)
    with measured(spark) as baseline:
        ledger_df.repartition(8, "rowid").write.format("noop").mode("append").save()
    table = KeyedLedger(spark, str(tmp_path))
    with measured(spark) as metrics:
        table.start(ledger_df)
    assert sum(size for _, size in metrics.shuffles) < 0.7 * sum(
        size for _, size in baseline.shuffles
    )
    assert_same_rows(table.rows(), ledger_df)


def test_merge_preserves_and_distinguishes_arbitrary_strings(spark, tmp_path):
    # Synthetic test values, including control characters and invalid UTF-8 bytes.
    values = [
        None,
        b"",
        b"\x1e",
        b"\x1f",
        b"a\x1f",
        b"\xff",
        b"\xfe",
        b"\xc3",
        "é".encode(),
    ]
    pairs = list(enumerate(product(values, repeat=2)))

    def make_ledger_df(index: int):
        hex_values = [
            None if pair[index] is None else pair[index].hex() for _, pair in pairs
        ]
        df = frame(spark, [line(n, deptid=value) for n, value in enumerate(hex_values)])
        return df.withColumn("deptid", unhex("deptid").cast("string"))

    table = KeyedLedger(spark, str(tmp_path))
    table.start(make_ledger_df(0))
    actions = table.merge(make_ledger_df(1))
    assert_same_rows(
        actions, [(f"R{n}", "updated") for n, (old, new) in pairs if old != new]
    )
    merged_df = table.rows().select(
        "line_no", col("deptid").cast("binary"), "deptdescr", "account"
    )
    assert_same_rows(merged_df, [(n, new, None, "511000") for n, (_, new) in pairs])


@pytest.mark.parametrize("buckets", [None, 1, 5])
def test_merge_matches_rows_regardless_of_existing_bucketing(
    spark, tmp_path, configure, buckets
):
    table = KeyedLedger(spark, str(tmp_path))
    ledger_df = frame(spark, map(line, range(20)))
    if buckets:
        configure("spark.sql.shuffle.partitions", buckets)
        table.start(ledger_df)
    else:
        unbucketed_df = ledger_df.withColumn("posting_year", lit(2023))
        unbucketed_df.write.parquet(f"{tmp_path}/rows", partitionBy="posting_year")
    configure("spark.sql.shuffle.partitions", 8)
    revised = [line(n, account="2") for n in range(10, 30)]
    table.merge(frame(spark, revised))
    assert_same_rows(table.rows(), frame(spark, [*map(line, range(10)), *revised]))


def test_deduplication_task_count_scales_with_ledger_size(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    lines = list(map(line, range(250)))
    original_conf = spark.conf.getAll
    deduplicated_df = write_deduplicated_ledger(frame(spark, lines * 2), str(tmp_path))
    assert len(deduplicated_df.inputFiles()) == 5
    assert_same_rows(
        deduplicated_df.select("line_no", "copies"), [(n, 2) for n in range(250)]
    )
    assert spark.conf.getAll == original_conf
