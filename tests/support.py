"""Test helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.schema import LEDGER_COLUMNS
from quarterbook.sources.archive import TABLES
from quarterbook.sources.portal import SavedPortal

LOADED_AT = datetime(2024, 1, 15, 6)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def line(line_no: int = 2, **fields) -> dict:
    """Build a raw ledger row for a default ACTUALS posting, with `fields` as overrides."""
    return {
        "source_file": "GL_FY23_QTR1.csv",
        "retrieved_at": LOADED_AT,
        "line_no": line_no,
        "agencynbr": "01000",
        "ledger": "ACTUALS",
        "fiscal_year": "2023",
        "accounting_period": "1",
        "account": "511000",
        "posted_total_amt": 10.0,
        "rowid": f"R{line_no}",
        **fields,
    }


def to_arrow_table(rows: Iterable[dict], table_name: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def frame(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "ledger_raw"
) -> DataFrame:
    """Create a DataFrame with the schema of an archive table. Omitted fields are null."""
    return spark.createDataFrame(to_arrow_table(rows, table_name), TABLES[table_name])


def write_archive(directory: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    for table in TABLES:
        pq.write_table(
            to_arrow_table(tables.get(table, []), table), directory / f"{table}.parquet"
        )
    return str(directory)


def read_rows(archive: str, table_name: str = "ledger_raw") -> list[dict]:
    return pq.read_table(f"{archive}/{table_name}.parquet").to_pylist()


def raw_files(archive: str) -> dict[str, bytes]:
    return {row["file_name"]: row["body"] for row in read_rows(archive, "raw_files")}


def make_csv_file(*rows: dict) -> bytes:
    """Serialize rows in the published ledger CSV format. Values must not need quoting."""
    lines = [[str(row.get(name) or "") for name in LEDGER_COLUMNS] for row in rows]
    return "".join(
        ",".join(fields) + "\n" for fields in [LEDGER_COLUMNS, *lines]
    ).encode()


def make_catalog_and_portal(
    spark: SparkSession, files: dict[str, bytes]
) -> tuple[DataFrame, SavedPortal]:
    """Build a catalog that lists the files in order and a portal that serves them."""
    urls = {name: f"https://portal.example/{i}.csv" for i, name in enumerate(files)}
    entries = [
        {"resource_id": url, "name": name, "url": url} for name, url in urls.items()
    ]
    body = json.dumps({"result": {"resources": entries}})
    catalog_response = {
        "dataset_id": 1,
        "fetched_at": LOADED_AT,
        "http_status": 200,
        "body": body,
    }
    file_responses = [
        {"url": url, "http_status": 200, "body": files[name]}
        for name, url in urls.items()
    ]
    portal = SavedPortal(frame(spark, file_responses, "portal_files"))
    return frame(spark, [catalog_response], "catalog_responses"), portal


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (directory / name).write_bytes(body)
    return str(directory)


def local(path: str | Path) -> Path:
    return Path(str(path).removeprefix("file:"))


def read_files(directory: str | Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in local(directory).iterdir()}


def list_data_files(table_path: str | Path) -> set[str]:
    """Return the Parquet files visible to readers of a partitioned table."""
    return {
        f"{path.parent.name}/{path.name}"
        for path in local(table_path).glob("[!_]*/*.parquet")
    }


def run_sql(sql: str, archive: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(archive).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame, expected: Iterable[dict | tuple] | DataFrame
) -> None:
    """Assert multiset equality, treating NaNs as equal. Dicts are matched by column name."""
    columns = actual.columns

    def to_multiset(rows) -> Counter:
        rows = records(rows) if isinstance(rows, DataFrame) else rows
        values = (
            [row[name] for name in columns] if isinstance(row, dict) else row
            for row in rows
        )
        return Counter(tuple(map(_normalize_for_comparison, row)) for row in values)

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect job metrics on exit: `shuffles` (rows, bytes), `rows_read` and peak `task_memory`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace(shuffles=[], rows_read=0, task_memory=0)
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if not (info := tracker.getStageInfo(stage_id)) or not info.numCompletedTasks:
            continue
        stage = store.lastStageAttempt(stage_id)
        tasks = store.taskList(stage_id, 0, info.numTasks)
        metrics.rows_read += stage.inputRecords()
        if shuffled_rows := stage.shuffleWriteRecords():
            metrics.shuffles.append((shuffled_rows, stage.shuffleWriteBytes()))
        for task in map(tasks.apply, range(tasks.size())):
            metrics.task_memory = max(
                metrics.task_memory, task.taskMetrics().get().peakExecutionMemory()
            )
