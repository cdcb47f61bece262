"""Monitor incoming ledger rows for data quality issues, conflicting descriptions and unknown codes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quarterbook.functions.fiscal import is_excluded_year
from quarterbook.functions.money import is_valid_amount
from quarterbook.functions.rows import row_count
from quarterbook.functions.text import is_not_blank
from quarterbook.operators.cleaning import clean_year_and_period
from quarterbook.operators.picking import last_per_key, top_n_per_key
from quarterbook.operators.reshape import stack_codes, stack_pairs
from quarterbook.schema import AUDITED_PAIRS, DIMENSION_PAIRS, POSTED_AMOUNT, columns
from quarterbook.session import materialize
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sinks.tables import replace_table
from quarterbook.streaming.job import StreamJob

_LINE_KEY_COLUMNS = ("source_file", "retrieved_at", "line_no")
_INVALID_COUNT_COLUMNS = ("bad_year_rows", "bad_period_rows", "no_amount_rows")
_CODE_KEY_COLUMNS = ["code_column", "code"]
_CODE_COLUMNS = tuple(code for code, _ in DIMENSION_PAIRS)
_LOGS_PER_COMPACTION = 16
# Caps the broadcast at roughly Spark's default 10 MB threshold, regardless of silver's size.
_MAX_COMMON_CODES = 100_000


class Monitor(StreamJob):
    """Maintains a running aggregate in the state store and logs the rows each micro-batch updates.

    A batch's cost therefore scales with its own size, not the full history. Log writes are keyed
    by batch ID, so replays are idempotent. The report uses the latest logged row for each key.
    """

    INPUT_COLUMNS: tuple[str, ...]
    KEYS: StructType
    FIGURES: dict[str, str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = columns(self.KEYS, **self.FIGURES, batch_id="long")
        self._log = SnapshotStore(spark, f"{path}/log", schema)
        self._compacted = SnapshotStore(spark, f"{path}/compacted", schema)

    def result(self) -> DataFrame:
        return self._report(self._merged(self._recent()).drop("batch_id"))

    def publish(self) -> DataFrame:
        """Write the `result` to the plain table `report`, compacting the log first if needed.

        Called at the end of `catch_up`. For a long-running stream, call it as often as needed.
        """
        if len(uncompacted_versions := self._recent()) >= _LOGS_PER_COMPACTION:
            self._compacted.write(
                self._merged(uncompacted_versions), uncompacted_versions[-1]
            )
        return replace_table(self.result(), f"{self.path}/report")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        super().catch_up(stream)
        return self.publish()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        agg_df = self._aggregate(stream.select(*self.INPUT_COLUMNS))
        return agg_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.write(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    def _recent(self) -> list[int]:
        compacted_version = max(self._compacted.versions(), default=-1)
        return [
            version for version in self._log.versions() if version > compacted_version
        ]

    def _merged(self, uncompacted_versions: list[int]) -> DataFrame:
        log_df = self._compacted.latest().union(self._log.read(uncompacted_versions))
        return last_per_key(log_df, self.KEYS.names, ["batch_id"])

    @abstractmethod
    def _aggregate(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _report(self, agg_df: DataFrame) -> DataFrame:
        """Build the report from the current aggregate."""


class MonthlyQualityMonitor(Monitor):
    """Counts rows, files and invalid years, periods and amounts per retrieval month.

    Rows are deduplicated by source file and line number, however late a duplicate arrives.
    """

    INPUT_COLUMNS = (
        *_LINE_KEY_COLUMNS,
        "fiscal_year",
        "accounting_period",
        POSTED_AMOUNT,
    )
    KEYS = columns(month_start="date", source_file="string")
    FIGURES = dict.fromkeys(("row_count", *_INVALID_COUNT_COLUMNS), "long")

    def _aggregate(self, df: DataFrame) -> DataFrame:
        month = trunc(to_date("retrieved_at"), "month").alias("month_start")
        return (
            clean_year_and_period(df.dropDuplicates(["source_file", "line_no"]))
            .groupBy(month, "source_file")
            .agg(
                row_count(),
                count_if(is_excluded_year(col("fiscal_year"))).alias("bad_year_rows"),
                count_if(isnull("accounting_period")).alias("bad_period_rows"),
                count_if(~is_valid_amount(col(POSTED_AMOUNT))).alias("no_amount_rows"),
            )
        )

    def _report(self, agg_df: DataFrame) -> DataFrame:
        total_rows, *invalid_counts = (F.sum(name).alias(name) for name in self.FIGURES)
        return agg_df.groupBy("month_start").agg(
            total_rows, row_count("file_count"), *invalid_counts
        )


class DescriptionConflictMonitor(Monitor):
    """Reports one alert per code with multiple descriptions. Late rows can update the earliest two."""

    INPUT_COLUMNS = ("retrieved_at", *(name for pair in AUDITED_PAIRS for name in pair))
    KEYS = columns(code_column="string", code="string", description="string")
    FIGURES = {"first_seen": "timestamp_ntz"}

    def _aggregate(self, df: DataFrame) -> DataFrame:
        return (
            stack_pairs(df, AUDITED_PAIRS, keep=["retrieved_at"])
            .dropna(subset=["code", "description"])
            .groupBy(*_CODE_KEY_COLUMNS, "description")
            .agg(F.min("retrieved_at").alias("first_seen"))
        )

    def _report(self, agg_df: DataFrame) -> DataFrame:
        counts = agg_df.groupBy(*_CODE_KEY_COLUMNS).agg(row_count("description_count"))
        return (
            top_n_per_key(
                agg_df, _CODE_KEY_COLUMNS, ["first_seen", "description"], 2, "turn"
            )
            .groupBy(*_CODE_KEY_COLUMNS)
            .agg(
                min_by("description", "turn").alias("first_description"),
                max_by("description", "turn").alias("second_description"),
                F.max("first_seen").alias("conflict_at"),
            )
            .join(counts.filter("description_count > 1"), _CODE_KEY_COLUMNS)
        )


class UnknownCodeMonitor(Monitor):
    """Tracks incoming codes that were not in `silver` when the job was initialized.

    Silver's most frequent codes are permanently filtered out on arrival, so rows with only those
    codes never enter the state store. Less frequent known codes are aggregated along with the
    unknown ones, then excluded from the report.
    """

    INPUT_COLUMNS = (*_LINE_KEY_COLUMNS, *_CODE_COLUMNS)
    KEYS = columns(code_column="string", code="string")
    FIGURES = {
        "row_count": "long",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "first_file": "string",
    }

    def __init__(self, spark: SparkSession, path: str, silver: DataFrame):
        super().__init__(spark, path)
        codes = stack_codes(silver, _CODE_COLUMNS, "code_column")
        self._known = materialize(
            codes.groupBy(*_CODE_KEY_COLUMNS).agg(row_count("uses"))
        )
        codes_by_frequency = self._known.orderBy(desc("uses"), *_CODE_KEY_COLUMNS)
        self._common = materialize(
            codes_by_frequency.limit(_MAX_COMMON_CODES).select(*_CODE_KEY_COLUMNS)
        )

    def _uncommon_codes(self, df: DataFrame) -> DataFrame:
        """Unpivot the code columns, dropping blank codes and those that are common in silver."""
        return (
            stack_codes(df, _CODE_COLUMNS, "code_column", self.INPUT_COLUMNS)
            .filter(is_not_blank(col("code")))
            .join(broadcast(self._common), _CODE_KEY_COLUMNS, "anti")
        )

    def _aggregate(self, df: DataFrame) -> DataFrame:
        deduped_df = (
            self._uncommon_codes(df)
            .drop(*_CODE_KEY_COLUMNS)
            .dropDuplicates(list(_LINE_KEY_COLUMNS))
        )
        return (
            self._uncommon_codes(deduped_df)
            .groupBy(*_CODE_KEY_COLUMNS)
            .agg(
                row_count(),
                F.min("retrieved_at").alias("first_seen"),
                F.max("retrieved_at").alias("last_seen"),
                F.min(struct("retrieved_at", "source_file"))["source_file"].alias(
                    "first_file"
                ),
            )
        )

    def _report(self, agg_df: DataFrame) -> DataFrame:
        # Anti-join after aggregating so each code is joined once rather than once per input row.
        return agg_df.join(self._known, _CODE_KEY_COLUMNS, "anti")
