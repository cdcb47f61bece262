import os
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from quarterbook.sources.archive import TABLES, load
from quarterbook.sources.catalog import rejected_responses
from quarterbook.sources.ledger_csv import stream_ledger_csv
from quarterbook.streaming import queries
from quarterbook.streaming.monitors import UnknownCodeMonitor
from quarterbook.streaming.silver import SilverAppender
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_csv_file,
    frame,
    line,
    write_files,
)

NUM_BATCHES = 30


def test_late_file_with_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    raw_folder = write_files(tmp_path / "raw", {"first.csv": make_csv_file(line(1))})
    SilverAppender(spark, f"{tmp_path}/silver").catch_up(
        stream_ledger_csv(spark, raw_folder)
    )
    write_files(tmp_path / "raw", {"late.csv": make_csv_file(line(2))})
    os.utime(f"{raw_folder}/late.csv", (1e8, 1e8))
    for _ in range(2):
        silver_df = SilverAppender(spark, f"{tmp_path}/silver").catch_up(
            stream_ledger_csv(spark, raw_folder)
        )
        assert_same_rows(
            silver_df.select("rowid", "fiscal_year"), [("R1", 2023), ("R2", 2023)]
        )


def make_unknown_code_monitor(spark, path: str, archive: str) -> UnknownCodeMonitor:
    return UnknownCodeMonitor(spark, path, load(spark, archive, "silver_ledger"))


def plain(job_class):
    return lambda spark, path, archive: job_class(spark, path)


def test_known_codes_are_excluded_from_state_store(spark, tmp_path):
    lines = [*map(line, range(500)), line(500, deptid="7", account="8")]
    pq.write_table(to_arrow_table(lines, "ledger_revisions"), tmp_path / "0.parquet")
    stream_df = spark.readStream.schema(TABLES["ledger_revisions"]).parquet(
        f"{tmp_path}/*.parquet"
    )
    monitor = UnknownCodeMonitor(spark, f"{tmp_path}/job", frame(spark, [line()]))
    query = monitor.start(stream_df, availableNow=True)
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 2]
    assert_same_rows(monitor.result().select("code", "row_count"), [("7", 1), ("8", 1)])
