"""Turn a stream of catalog responses into a change feed of new, updated and removed resources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, desc, explode, lit, rank, when
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import last_per_key
from quarterbook.operators.versions import explode_version_pairs, with_previous_time
from quarterbook.schema import RESPONSE_SCHEMA, columns
from quarterbook.session import scratch_scope
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sources.catalog import (
    csv_entries,
    rejected_responses,
    with_response_status,
)
from quarterbook.streaming.arrivals import IndexedBatch, with_arrivals
from quarterbook.streaming.job import StreamJob

_RESPONSE_KEYS = ["dataset_id", "fetched_at"]
_KEY_SCHEMA = columns(
    batch_id="long", dataset_id="long", fetched_at="timestamp_ntz", resource_id="string"
)
_LISTING_SCHEMA = columns(_KEY_SCHEMA, last_modified="string")
_CHANGE_SCHEMA = columns(
    _KEY_SCHEMA, change_type="string", old_modified="string", new_modified="string"
)
_REJECTED_SCHEMA = columns(RESPONSE_SCHEMA, response_status="string")


class CatalogFeed(StreamJob):
    """Diffs each valid response against the dataset's previous one, ordered by `fetched_at`.

    A late response can fall between two processed ones, which also changes the later one's diff.
    Listings are therefore logged, and each micro-batch recomputes only the affected diffs, reading
    only the log entries they need. Both the listing and change logs include a sentinel row with a
    null `resource_id` for each response, so that empty listings and diffs that become empty are
    still recorded.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._listings = SnapshotStore(spark, f"{path}/listings", _LISTING_SCHEMA)
        self._changes = SnapshotStore(spark, f"{path}/changes", _CHANGE_SCHEMA)
        self._rejected = SnapshotStore(spark, f"{path}/rejected", _REJECTED_SCHEMA)

    def result(self) -> DataFrame:
        latest_batch_window = Window.partitionBy(*_RESPONSE_KEYS).orderBy(
            desc("batch_id")
        )
        return (
            self._changes.history()
            .withColumn("age", rank().over(latest_batch_window))
            .filter("age = 1 AND resource_id IS NOT NULL")
            .drop("age", "batch_id")
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rejected responses with their `response_status`."""
        return self._rejected.history().distinct()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        indexed_stream = with_arrivals(
            stream, _get_valid_response_keys(stream), *_RESPONSE_KEYS
        )
        return indexed_stream.writeStream.outputMode("update").foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = IndexedBatch.of(batch_df)
        batch_id_col = lit(batch_id).cast("bigint")
        self._rejected.write(rejected_responses(batch.rows), batch_id)
        if batch.stamp:
            self._listings.write(
                _listings(batch.rows).withColumn("batch_id", batch_id_col), batch.stamp
            )
            listings = self._listings.read([batch.stamp, *batch.earlier])
            changes = _diff_versions(
                lookup(listings, _get_versions_to_compare(batch.index), _RESPONSE_KEYS)
            )
            self._changes.write(changes.withColumn("batch_id", batch_id_col), batch_id)


def _get_valid_response_keys(responses: DataFrame) -> DataFrame:
    return (
        with_response_status(responses)
        .filter("response_status = 'ok'")
        .select(*_RESPONSE_KEYS)
    )


def _listings(responses: DataFrame) -> DataFrame:
    entries = csv_entries(responses).select(
        *_RESPONSE_KEYS, "resource_id", "entry_no", "last_modified"
    )
    valid_keys = _get_valid_response_keys(responses)
    listings = entries.unionByName(
        valid_keys.withColumn("entry_no", lit(0)), allowMissingColumns=True
    )
    return last_per_key(listings, [*_RESPONSE_KEYS, "resource_id"], ["entry_no"])


def _get_versions_to_compare(responses: DataFrame) -> DataFrame:
    """Apply `explode_version_pairs` to this batch's responses and their immediate successors."""
    batch_responses = responses.filter("logged_as = stamp")
    pairs = with_previous_time(
        responses.select(*_RESPONSE_KEYS).distinct(), *_RESPONSE_KEYS
    )
    pair_times = pairs.withColumn(
        "either_at", explode(array("fetched_at", "previous_at"))
    )
    batch_times = batch_responses.select(
        "dataset_id", col("fetched_at").alias("either_at")
    )
    affected_pairs = (
        pair_times.join(batch_times, batch_times.columns, "semi")
        .drop("either_at")
        .distinct()
    )
    return explode_version_pairs(affected_pairs, *_RESPONSE_KEYS)


def _diff_versions(versions: DataFrame) -> DataFrame:
    is_later = col("is_later")
    modified = col("last_modified")
    old = F.max(when(~is_later, modified))
    new = F.max(when(is_later, modified))
    change_type = (
        when(bool_and(is_later), "new")
        .when(bool_and(~is_later), "removed")
        .when(~old.eqNullSafe(new), "updated")
    )
    return (
        versions.groupBy(
            "dataset_id", col("compared_at").alias("fetched_at"), "resource_id"
        )
        .agg(
            change_type.alias("change_type"),
            old.alias("old_modified"),
            new.alias("new_modified"),
        )
        .filter("change_type IS NOT NULL OR resource_id IS NULL")
    )
