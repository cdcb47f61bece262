"""Named queries that replay an archive's tables through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import create_scratch_folder
from quarterbook.sources.archive import load
from quarterbook.streaming.catalog_feed import CatalogFeed
from quarterbook.streaming.monitors import (
    DescriptionConflictMonitor,
    MonthlyQualityMonitor,
    UnknownCodeMonitor,
)
from quarterbook.streaming.silver import SilverAppender
