"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterbook.session import use_default_settings, get_shuffle_partitions

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path` on shared storage.

    When restarted with the same path, it resumes without losing or duplicating input. No job sets
    a watermark, because files are republished years later and late rows must still be processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        )
        # Without a watermark the state outgrows the heap, so use RocksDB to keep it on disk.
        with use_default_settings(
            stream.sparkSession, {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the `result`."""
        # Cap listing parallelism; otherwise Spark launches one task per file in a large backlog.
        with use_default_settings(
            stream.sparkSession,
            {_LISTING_PARALLELISM_KEY: get_shuffle_partitions(self.spark)},
        ):
            self.start(stream, availableNow=True).awaitTermination()
        return self.result()
