"""Report a job's rejected input and model metrics.

Each report is written in full as a Parquet table, and its path is logged. Reports go under the
folder configured by `spark.quarterbook.reports`, falling back to the shared checkpoint folder.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from quarterbook.session import get_shared_root
from quarterbook.storage import Location

log = logging.getLogger("quarterbook")

REPORTS_SETTING = "spark.quarterbook.reports"


def report_problems(problems_df: DataFrame, report_name: str) -> int:
    """Write any problem rows to a report, log its path, and return the row count."""
    count, sample, path = _store(problems_df, report_name)
    if count:
        log.warning(
            "%s: %d, such as %s; all are listed in %s", report_name, count, sample, path
        )
    return count


def report_metrics(metrics_df: DataFrame, report_name: str) -> None:
    """Write one row of metrics and log it at WARNING so it shows without logging configuration."""
    _, metrics_json, path = _store(metrics_df, report_name)
    log.warning("%s: %s, stored in %s", report_name, metrics_json, path)


def _store(df: DataFrame, report_name: str) -> tuple[int, str | None, str]:
    spark = df.sparkSession
    root = spark.conf.get(REPORTS_SETTING, None) or f"{get_shared_root(spark)}/reports"
    parent = Location(spark, root) / report_name.replace(" ", "_")
    folder = parent.make_temporary_folder(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
    obs = Observation()
    sample = F.min(to_json(struct("*"))).alias("first")
    df.observe(obs, F.count("*").alias("count"), sample).write.mode("append").parquet(
        folder.uri
    )
    if obs.get["count"]:
        folder.keep()
    else:
        folder.clear_away()
    return obs.get["count"], obs.get["first"], folder.uri
