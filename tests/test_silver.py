import os
import re
from collections import Counter
from pathlib import Path

import pytest

from quarterbook.plans import queries, silver
from quarterbook.plans.exploration import load_exploration_table
from quarterbook.plans.refresh import refresh
from quarterbook.plans.restore import load_archived_publisher, restore_store
from quarterbook.plans.store import Store
from tests import naive
from tests.support import (
    assert_same_rows,
    make_csv_file,
    list_data_files,
    frame,
    line,
    local,
    measured,
    make_catalog_and_portal,
    raw_files,
    read_rows,
    write_files,
)


def expected_landed_files(archive: str, state: list[dict]) -> dict[str, bytes]:
    """Return the files an ingest should land, in the listing order of their source resources."""
    files = {}
    responses = read_rows(archive, "catalog_responses")
    portal = read_rows(archive, "portal_files")
    for entry, body in naive.landed(responses, portal, state):
        files.pop(entry["name"], None)
        files[entry["name"]] = body
    return files


def expected_served_rows(archive: str) -> list[dict]:
    files = raw_files(archive) | expected_landed_files(
        archive, read_rows(archive, "ingest_state")
    )
    rows = naive.expected_silver_after_refresh(
        files, read_rows(archive, "silver_ledger")
    )
    return [row for row in rows if naive.is_served_year(row["fiscal_year"])]


def test_raw_to_silver_overwrites_only_years_in_input(spark, archive):
    expected = naive.expected_silver_after_refresh(
        raw_files(archive), read_rows(archive, "silver_ledger")
    )
    assert_same_rows(queries.raw_to_silver(spark, archive), expected)


@pytest.mark.parametrize("move", [1, 3, 6])
def test_raw_to_silver_recovers_after_interruption(
    spark, awkward_archive, stopped_at_move, move
):
    store = restore_store(spark, awkward_archive, raw=True, silver=True)
    with stopped_at_move(move):
        silver.raw_to_silver(spark, store.raw, store.silver, store.manifest)
    assert_same_rows(
        silver.raw_to_silver(spark, store.raw, store.silver, store.manifest),
        naive.expected_silver_after_refresh(
            raw_files(awkward_archive), read_rows(awkward_archive, "silver_ledger")
        ),
    )
    manifest = local(store.manifest).read_text()
    assert manifest.startswith("PGMDESCR\nOPERUNITDESCR\n")
    assert manifest.endswith("\nPRODUCTDESCR\n") and manifest.count("\n") == 13


@pytest.mark.parametrize(
    "raw, table, manifest",
    [
        ("raw", "raw/silver", "list.txt"),
        ("raw", "silver", "silver/list.txt"),
        ("raw", "silver", "folder"),
        ("nowhere", "silver", "list.txt"),
    ],
)
def test_invalid_paths_are_rejected_before_writing(
    spark, tmp_path, raw, table, manifest
):
    for name in ("raw", "folder"):
        (tmp_path / name).mkdir()
    with pytest.raises(ValueError):
        silver.raw_to_silver(
            spark, *(str(tmp_path / path) for path in (raw, table, manifest))
        )
    assert {path.name for path in tmp_path.rglob("*")} == {"raw", "folder"}


def test_raw_to_silver_rejects_schema_mismatch(spark, awkward_archive):
    store = restore_store(spark, awkward_archive, raw=True)
    silver.rebuild_typed(spark, store.raw, store.silver, store.manifest)
    with pytest.raises(ValueError, match="other columns"):
        silver.raw_to_silver(spark, store.raw, store.silver, store.manifest)


def test_typed_rebuild_overwrites_entire_table(spark, archive):
    expected = map(naive.silver_row, naive.parse_typed_rows(raw_files(archive)))
    assert_same_rows(queries.rebuild_silver_typed(spark, archive), expected)


def test_typed_rebuild_writes_one_file_per_small_partition(spark, sample_archive):
    store = restore_store(spark, sample_archive, raw=True, silver=True)
    silver.rebuild_typed(spark, store.raw, store.silver, store.manifest)
    assert set(
        Counter(Path(name).parent for name in list_data_files(store.silver)).values()
    ) == {1}


def test_typed_rebuild_does_not_buffer_partitions_in_memory(spark, tmp_path):
    store = Store(str(tmp_path))
    lines = [line(n, fiscal_year=2020 + n % 3) for n in range(300)]
    raw_dir = write_files(local(store.raw), {"a.csv": make_csv_file(*lines)})
    with measured(spark) as metrics:
        silver_df = silver.rebuild_typed(spark, raw_dir, store.silver, store.manifest)
    assert metrics.task_memory == 0
    assert (silver_df.count(), len(list_data_files(store.silver))) == (300, 3)


def test_rebuild_retains_column_with_one_non_empty_value(spark, tmp_path):
    store = Store(str(tmp_path))
    rows = [line(1, fiscal_year=None, rcat=" "), line(2, fiscal_year="", restype="x")]
    ledger_df = frame(spark, rows)
    dropped = silver.rebuild_without_empty_columns(
        ledger_df, store.silver, store.manifest
    )
    silver_df = silver.read_silver(spark, store.silver)
    assert "rcat" in dropped and not set(dropped) & set(silver_df.columns)
    assert_same_rows(
        silver_df.select("fiscal_year", "restype"), [(None, None), (None, "x")]
    )
    assert local(store.manifest).read_text().lower().split() == dropped


def test_dropping_empty_columns_does_not_buffer_rows_in_memory(spark, tmp_path):
    store = Store(str(tmp_path))
    ledger_df = frame(
        spark, [line(n, fiscal_year=str(2020 + n % 3)) for n in range(300)]
    )
    with measured(spark) as metrics:
        silver.rebuild_without_empty_columns(ledger_df, store.silver, store.manifest)
    assert metrics.task_memory == 0
    assert silver.read_silver(spark, store.silver).count() == 300


def test_single_task_writes_many_year_partitions(spark, tmp_path):
    store = Store(str(tmp_path))
    years = [*range(2000, 2030)] * 2
    ledger_df = frame(spark, [line(fiscal_year=str(year)) for year in years]).coalesce(
        1
    )
    silver.rebuild_without_empty_columns(ledger_df, store.silver, store.manifest)
    assert_same_rows(
        silver.read_silver(spark, store.silver).select("fiscal_year"), zip(years)
    )


def test_refresh_totals(spark, archive):
    key = ("fiscal_year", "source_file", "extracted_quarter")
    groups = naive.group_by(
        expected_served_rows(archive), lambda row: tuple(row[k] for k in key)
    )
    expected = [
        (*group, len(rows), naive.total(rows)) for group, rows in groups.items()
    ]
    assert_same_rows(queries.refresh_ledger(spark, archive), expected)


def test_refresh_is_restartable_and_idempotent(spark, awkward_archive, stopped_at_move):
    store = restore_store(spark, awkward_archive, raw=True, state=True, silver=True)
    publisher = load_archived_publisher(spark, awkward_archive)
    with stopped_at_move(3):
        refresh(*publisher, store, "restarted")
    for _ in range(2):
        table = refresh(*publisher, store, "restarted").table
        assert_same_rows(spark.table(table), expected_served_rows(awkward_archive))


def test_incremental_update_matches_full_rebuild(spark, archive):
    files = raw_files(archive) | expected_landed_files(
        archive, read_rows(archive, "ingest_state")
    )
    assert_same_rows(
        queries.update_changed_files(spark, archive),
        naive.expected_silver_after_refresh(files, []),
    )


def test_update_processes_only_changed_files_and_partitions(
    spark, tmp_path, stopped_at_move
):
    def write_raw_files(mtime: int, **files: dict) -> None:
        write_files(
            tmp_path / "raw", {name: make_csv_file(row) for name, row in files.items()}
        )
        for name in files:
            os.utime(tmp_path / "raw" / name, (mtime, mtime))

    def run_update():
        return silver.update_changed_files(
            spark, store.raw, store.silver, store.manifest
        )

    store = Store(str(tmp_path))
    write_raw_files(
        10**9, a=line(1), b=line(2, fiscal_year="2022"), c=line(3, fiscal_year="2021")
    )
    run_update()
    files_before = list_data_files(store.silver)
    # `a` keeps the same size and mtime, so this change is only picked up if the file is re-read.
    write_raw_files(10**9, a=line(9))
    write_raw_files(10**9 + 60, c=line(4))
    with stopped_at_move(3):
        run_update()

    silver_df = run_update().select("rowid", "fiscal_year")
    assert_same_rows(silver_df, [("R1", 2023), ("R2", 2022), ("R4", 2023)])
    assert [name[:16] for name in files_before & list_data_files(store.silver)] == [
        "fiscal_year=2022"
    ]


def test_exploration_outcomes(spark, archive):
    files = {
        name: naive.decode(body)[1]
        for name, body in expected_landed_files(archive, []).items()
    }
    readable = {
        name: rows
        for name, rows in files.items()
        if rows and max(map(len, rows)) <= len(rows[0])
    }
    first_file = next((rows for rows in readable.values() if rows[1:]), [[]])
    types = [
        naive.inferred_type(naive.column_values(first_file, i))
        for i in range(len(first_file[0]))
    ]
    validators = {
        "bigint": lambda value: naive.BIGINT_PATTERN.fullmatch(
            re.sub(r"\.0+\Z", "", value)
        ),
        "double": naive.DECIMAL_PATTERN.fullmatch,
        "string": lambda value: True,
    }

    def expected_outcome(name: str, rows: list) -> tuple:
        if name not in readable:
            return name, "unreadable", 0
        if len(rows[0]) != len(types):
            return name, "wrong_width", 0
        if all(
            validators[t](v)
            for i, t in enumerate(types)
            for v in naive.column_values(rows, i)
        ):
            return name, "appended", len(rows) - 1
        return name, "bad_value", 0

    expected = [expected_outcome(name, rows) for name, rows in files.items()]
    assert_same_rows(queries.load_exploration_table(spark, archive), expected)


def test_exploration_appends_only_fully_valid_files_by_column_position(spark, tmp_path):
    files = {
        "header only.csv": b"a,b,c\n",
        "too long.csv": b"a,b,c\n1,2,3,4\n",
        "first.csv": b"Fiscal Year,AMT,AMT\n2023,1.5,x\n007,N/A\n",
        "_second.csv.gz": 'other,names,here\n2024.00,3,"Łódź\r\n2"\n'.encode(
            "windows-1250"
        ),
        "text year.csv": b"a,b,c\n2025,1,fine\nFY25,1,not\n",
        "narrow.csv": b"a,b\n1,2\n",
    }
    report = load_exploration_table(
        *make_catalog_and_portal(spark, files), str(tmp_path), "explored"
    )
    outcomes = [
        "appended",
        "unreadable",
        "appended",
        "appended",
        "bad_value",
        "wrong_width",
    ]
    assert_same_rows(report, zip(files, outcomes, [0, 0, 2, 1, 0, 0]))
    table = spark.table("explored")
    assert table.dtypes == [
        ("fiscal_year", "bigint"),
        ("amt", "double"),
        ("amt_3", "string"),
    ]
    assert_same_rows(
        table, [(2023, 1.5, "x"), (7, None, None), (2024, 3.0, "Łódź\r\n2")]
    )
