"""Helpers for the Spark session, its configuration and shared scratch storage."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.storage import Location, TemporaryFolder

# Without this, Spark keeps a completed write's shuffle files until the next JVM garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def build_session(app_name: str = "quarterbook") -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `128MB` in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its URI.

    It lasts until the application ends or the enclosing `scratch_scope` exits.
    """
    folder = Location(spark, get_shared_root(spark)).make_temporary_folder(label)
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in this block on exit, for long-running applications."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.clear_away()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> AbstractContextManager:
    """Temporarily apply the settings that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, defaults)


def cap_size_settings(
    spark: SparkSession, limits: dict[str, int]
) -> AbstractContextManager:
    """Temporarily cap size settings at the given limits, in bytes."""
    overrides = {
        key: limit
        for key, limit in limits.items()
        if get_conf_bytes(spark, key) > limit
    }
    return changed_settings(spark, overrides)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once.

    This survives executor loss, truncates the lineage, keeps generated IDs stable, and gives the
    optimizer accurate size statistics.
    """
    return _store(df, create_scratch_folder(df.sparkSession, "rows"))


def keeping_only_result(
    transform: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and clean up its intermediates."""

    @wraps(transform)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "rows")
        with scratch_scope():
            return _store(transform(df, *args, **kwargs), folder)

    return wrapper


def _store(df: DataFrame, folder: str) -> DataFrame:
    with use_default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. In local mode, create one if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
    return sc.getCheckpointDir()
