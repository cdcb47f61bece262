"""Plain-text exports for users and tools outside Spark."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, to_json
from pyspark.sql.types import StructType

from quarterbook.functions.text import quoted_col
from quarterbook.schema import make_names_unique
from quarterbook.sinks.swaps import staged_swap
from quarterbook.storage import Location

_CSV_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_SINGLE_COLUMN_NULL_MARKER = r"\N"
_STRING_CONVERTERS = {
    "binary": F.hex,
    **dict.fromkeys(("array", "map", "struct", "variant"), to_json),
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV files with a header and return the data read back from them.

    Strings are never trimmed. Null is written as an empty field and an empty string as `""`. Nested
    values become JSON, binary becomes hex, and duplicate column names get a position suffix.

    In a single-column export, a null would be a blank line, which CSV tools skip. It is written as
    `\\N` instead, as in database dumps, and strings of that form are escaped with another backslash.
    """
    df = _stringify_complex_columns(df)
    options = _CSV_EXPORT_OPTIONS
    if len(df.columns) == 1:
        df = _replace_in_column(df, r"\A(?=\\+N\z)", r"\\")
        options = options | {"nullValue": _SINGLE_COLUMN_NULL_MARKER}
    with staged_swap(df.sparkSession, path) as staging_path:
        df.write.options(**options).csv(staging_path)
    return read_export(df.sparkSession, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `export_csv`."""
    reader = spark.read.options(**_CSV_EXPORT_OPTIONS, multiLine=True).schema(schema)
    if len(schema) == 1:
        return _replace_in_column(
            reader.csv(path, nullValue=_SINGLE_COLUMN_NULL_MARKER),
            r"\A\\(?=\\+N\z)",
            "",
        )
    # Empty fields are null regardless. A null marker that never matches keeps `""` an empty string.
    return reader.csv(path, nullValue=uuid.uuid4().hex)


def write_manifest(
    spark: SparkSession, path: str, dropped_columns: Iterable[str]
) -> None:
    """Write the dropped column names, one per line, uppercased to match the published headers."""
    Location(spark, path).write_text(
        "".join(f"{name.upper()}\n" for name in dropped_columns)
    )


def _stringify_complex_columns(df: DataFrame) -> DataFrame:
    df = df.toDF(*make_names_unique(df.columns))
    return df.withColumns(
        {
            field.name: converter(quoted_col(field.name))
            for field in df.schema
            if (converter := _STRING_CONVERTERS.get(field.dataType.typeName()))
        }
    )


def _replace_in_column(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    ((name, data_type),) = df.dtypes
    if data_type != "string":
        return df
    return df.select(regexp_replace(quoted_col(name), pattern, replacement).alias(name))
