"""Ledger tables with one row per posting: deduplicated, or keyed by rowid."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from quarterbook.functions.fiscal import clean_integer
from quarterbook.functions.packing import PACKED_COLUMNS, pack_texts, unpack_texts
from quarterbook.functions.rows import row_count
from quarterbook.functions.text import is_blank
from quarterbook.operators.picking import last_per_key
from quarterbook.schema import (
    DIMENSION_PAIRS,
    DROPPED_COLUMNS,
    LEDGER_COLUMNS,
    LOADED_SCHEMA,
    columns,
)
from quarterbook.session import create_scratch_folder
from quarterbook.sinks.buckets import BucketedTable
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sinks.tables import (
    partition_filter,
    get_partition_values,
    read_for_update,
    replace_table,
)
from quarterbook.sizing import exactly_tasks, small_tasks, estimate_task_count

# Sort key that orders loaded rows from oldest to newest.
_LOAD_ORDER = ("retrieved_at", "source_file", "line_no")
_PARTITION_COLUMN = "posting_year"
_AMOUNT_COLUMN = "posted_total_amt"
# Group the mostly blank columns so that they compress well together.
_PACKED_TEXT_COLUMNS = sorted(
    (name for name in LEDGER_COLUMNS if name not in ("rowid", _AMOUNT_COLUMN)),
    key=lambda name: name not in DROPPED_COLUMNS,
)
# A shuffled row stores the offset of each string. With variable-length strings last, most offsets
# repeat from row to row and compress well.
_COLUMNS_SHORT_FIRST = sorted(
    LEDGER_COLUMNS,
    key=lambda name: (
        name in dict(DIMENSION_PAIRS).values(),
        name not in DROPPED_COLUMNS,
    ),
)


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Return the earliest loaded row of each duplicate group, with the group size as `copies`.

    Rows with a rowid are duplicates if all ledger columns match, regardless of source file. Rows
    without one may be distinct but identical postings, so their file and line must also match.
    """
    source_line_key = when(is_blank(col("rowid")), struct("source_file", "line_no"))
    # The aggregation's sort clusters rows by department, which improves compression, and rarely
    # needs to compare the columns after the hash.
    content_hash = F.hash(*LEDGER_COLUMNS)
    other_columns = (name for name in _COLUMNS_SHORT_FIRST if name != "deptid")
    return (
        ledger.groupBy("deptid", content_hash, source_line_key, *other_columns)
        .agg(F.min(struct(*_LOAD_ORDER)).alias("earliest"), row_count("copies"))
        .select("*", "earliest.*")
        .select(*LOADED_SCHEMA.names, "copies")
    )


def write_deduplicated_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the deduplicated ledger and return it, sizing tasks to avoid spills."""
    with small_tasks(ledger.sparkSession, estimate_task_count(ledger)):
        return replace_table(deduplicate_ledger(ledger), path)


class KeyedLedger:
    """A ledger table holding the latest row for each rowid, stored in `rows` under its path.

    It is partitioned by cleaned year, so a merge rewrites only the affected years, and bucketed by
    rowid, so joins on rowid do not shuffle the stored rows. Rows without a rowid cannot be keyed
    and go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = columns(LOADED_SCHEMA, **{_PARTITION_COLUMN: "integer"})
        self._table = BucketedTable(
            spark, f"{path}/rows", schema, "rowid", _PARTITION_COLUMN
        )
        self._quarantine = SnapshotStore(spark, f"{path}/quarantine", LOADED_SCHEMA)

    def rows(self) -> DataFrame:
        return self._table.read().drop(_PARTITION_COLUMN)

    def quarantined(self) -> DataFrame:
        """Return the distinct rows quarantined across all loads."""
        return self._quarantine.history().distinct()

    def start(self, ledger: DataFrame) -> None:
        """Overwrite the table with the latest row for each rowid in `ledger`."""
        num_buckets = estimate_task_count(ledger, count=self._screen(ledger))
        with exactly_tasks(self._spark, num_buckets):
            self._table.write(_unpack_rows(self._admit(ledger)), num_buckets)

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Upsert revisions, replacing stored rows that are no newer. Nothing is deleted.

        Returns the `merge_action` for each `rowid` written: `inserted`, `updated`, or `unchanged`
        if the same content arrived in a newer load.
        """
        num_buckets = self._make_room(incoming=self._screen(revisions))
        target_df = self._table.read(num_buckets)
        with exactly_tasks(self._spark, num_buckets):
            upserts_df = _select_upserts(
                pack_texts(target_df, _PACKED_TEXT_COLUMNS), self._admit(revisions)
            )
            upserts_df = _unpack_rows(upserts_df, "merge_action", "touched_years")
            # Partition by action so that readers can prune the actions they do not need.
            folder = create_scratch_folder(self._spark, "winners")
            schema = upserts_df.schema.toNullable()
            staging_table = replace(
                self._table, path=folder, schema=schema, partition_by="merge_action"
            )
            staging_table.write(upserts_df, num_buckets)
            staged_df = staging_table.read(num_buckets)
            if years := get_partition_values(staged_df, explode("touched_years")):
                affected_df = target_df.filter(
                    partition_filter(_PARTITION_COLUMN, years)
                )
                updates_df = staged_df.filter("merge_action != 'inserted'")
                retained_df = affected_df.join(
                    updates_df.hint("shuffle_hash"), "rowid", "anti"
                )
                self._table.write(
                    staged_df.select(*target_df.columns).unionByName(retained_df),
                    num_buckets,
                    years,
                )
        return staged_df.select("rowid", "merge_action")

    def _make_room(self, incoming: int) -> int:
        """Return the bucket count, first rebucketing the table if it has none or far too few."""
        target_df = read_for_update(self._spark, self._table.path, self._table.schema)
        required_buckets = estimate_task_count(
            target_df, count=self._table.count() + incoming
        )
        current_buckets = self._table.buckets()
        if current_buckets and required_buckets <= 2 * current_buckets:
            return current_buckets
        self._table.write(
            target_df.repartition(required_buckets, "rowid"), required_buckets
        )
        return required_buckets

    def _screen(self, df: DataFrame) -> int:
        """Quarantine rows without a rowid and return the total input row count from that pass."""
        # Spark copies every observed row, so project rows with a rowid to null to keep that cheap.
        unkeyed_row = when(is_blank(col("rowid")), struct(*LOADED_SCHEMA.names))
        observation = Observation()
        observed_df = df.select(unkeyed_row.alias("line")).observe(
            observation, row_count()
        )
        self._quarantine.write(observed_df.filter("line IS NOT NULL").select("line.*"))
        return observation.get["row_count"]

    def _admit(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each non-blank rowid, with text columns packed."""
        year = clean_integer(col("fiscal_year")).alias(_PARTITION_COLUMN)
        keyed_df = df.filter(~is_blank(col("rowid"))).select(*LOADED_SCHEMA.names, year)
        return last_per_key(
            pack_texts(keyed_df, _PACKED_TEXT_COLUMNS), ["rowid"], _LOAD_ORDER
        )


def _unpack_rows(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    return unpack_texts(packed_df, _PACKED_TEXT_COLUMNS).select(
        *LOADED_SCHEMA.names, _PARTITION_COLUMN, *extra_columns
    )


def _select_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return source rows to upsert, with their action and affected years. Inputs must be packed."""
    load_order = struct(*_LOAD_ORDER)
    content = struct(*PACKED_COLUMNS, _AMOUNT_COLUMN)
    existing_df = target_df.select(
        "rowid", load_order, content, _PARTITION_COLUMN
    ).toDF("rowid", "held_loaded", "held_content", "held_year")
    is_new = col("held_loaded").isNull()
    action = (
        when(is_new, "inserted")
        .when(
            (load_order >= col("held_loaded")) & (content != col("held_content")),
            "updated",
        )
        .when(load_order > col("held_loaded"), "unchanged")
    )
    affected_years = when(is_new, array(_PARTITION_COLUMN)).otherwise(
        array(_PARTITION_COLUMN, "held_year")
    )
    return (
        source_df.join(existing_df.hint("merge"), "rowid", "left")
        .select(
            *source_df.columns,
            action.alias("merge_action"),
            affected_years.alias("touched_years"),
        )
        .filter("merge_action IS NOT NULL")
    )
