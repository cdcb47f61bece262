"""Clean raw files as they arrive and append them to the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.operators.cleaning import to_silver
from quarterbook.schema import SILVER_SCHEMA
from quarterbook.sinks.tables import read_table
from quarterbook.streaming.job import StreamJob


class SilverAppender(StreamJob):
    """Appends the rows of `stream_ledger_csv` to a silver table at the job's path, exactly once.

    Processed files are tracked by name, so use the batch job to reload a file overwritten in place.
    """

    def result(self) -> DataFrame:
        return read_table(self.spark, self.path, SILVER_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            to_silver(stream).writeStream.format("parquet").partitionBy("fiscal_year")
        )
        return writer.option("path", self.path)
