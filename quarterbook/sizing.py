"""Size tasks so that their sorts fit in memory, regardless of table size.

Spark sizes tasks by compressed bytes, but a ledger row takes about 25 times its stored size in
memory. A task that exceeds its memory spills its rows to disk on every sort.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import (
    changed_settings,
    use_default_settings,
    get_shuffle_partitions,
    cap_size_settings,
)

ROWS_PER_TASK = 250_000

_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 48 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(rows: DataFrame, count: int | None = None) -> int:
    """Return the task count at `ROWS_PER_TASK` rows each, at least the shuffle partition count.

    `rows` is scanned only if the caller does not provide the row `count` to size for.
    """
    if count is None:
        # Adaptive query execution would run a second job to sum the partial counts.
        with use_default_settings(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            count = rows.count()
    return max(ceil(count / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession))


def estimate_task_count_from_splits(table: DataFrame) -> int:
    """Like `estimate_task_count`, but count size-capped Parquet splits to avoid running a job."""
    with cap_size_settings(table.sparkSession, _TASK_SIZE_CONF):
        return max(
            table.select().rdd.getNumPartitions(),
            get_shuffle_partitions(table.sparkSession),
        )


@contextmanager
def small_tasks(spark: SparkSession, num_tasks: int) -> Iterator[None]:
    """Run the block with small input splits and up to `num_tasks` shuffle partitions."""
    with cap_size_settings(spark, _TASK_SIZE_CONF), use_default_settings(
        spark, {_INITIAL_PARTITIONS_KEY: num_tasks}
    ):
        yield


@contextmanager
def exactly_tasks(spark: SparkSession, num_tasks: int) -> Iterator[None]:
    """Like `small_tasks`, but use exactly `num_tasks` shuffle partitions to align with buckets."""
    settings = {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with cap_size_settings(spark, _TASK_SIZE_CONF), changed_settings(spark, settings):
        yield
