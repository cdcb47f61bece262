"""Infer column types from a full scan of every file, and cast records to the inferred schema."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from quarterbook.functions.csv import is_decimal, missing_to_null
from quarterbook.operators.picking import most_frequent
from quarterbook.schema import make_names_unique
from quarterbook.sources.records import decode_folder

# Field values treated as null.
MISSING_TOKENS = ("", "N/A", "NA", "NULL", "NaN")

# From narrowest to widest: each type can hold the values of those before it.
_TYPES = ("bigint", "double", "string")


def read_inferred_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files into one DataFrame, aligning columns by position and inferring lossless types."""
    decoded = decode_folder(spark, folder)
    decoded.warn_about_undecodable()
    return cast_records(decoded.records, infer_schema(decoded.records)).select("row.*")


def infer_types(records: DataFrame) -> DataFrame:
    """Return `header_name`, `inferred_type` and `value_count` per `file_name` and `column_no`.

    `records` comes from a `DecodedFolder`. The inferred type is the narrowest that holds all of
    the column's values, or `string` if it has none.
    """
    return _infer_types_by_position(records).filter("header_name IS NOT NULL")


def _infer_types_by_position(records: DataFrame) -> DataFrame:
    field = col("field")
    is_header = col("is_header")
    type_rank = (
        when(is_header | field.isin(*MISSING_TOKENS), None)
        .when(field.rlike(r"\A *[+-]?[0-9]{1,18} *\z"), _TYPES.index("bigint"))
        .when(is_decimal(field), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
    exploded_fields = posexplode("fields").alias("position", "field")
    widest_type = get(lit(list(_TYPES)), F.max("type_no"))
    return (
        records.select("file_name", is_header, exploded_fields)
        .withColumns({"type_no": type_rank, "header_name": when(is_header, field)})
        # Making the header name a grouping key lets the full scan use hash aggregation.
        .groupBy("file_name", "position", "header_name")
        .agg(F.max("type_no").alias("type_no"), count("type_no").alias("value_count"))
        .groupBy("file_name", (col("position") + 1).alias("column_no"))
        .agg(
            F.max("header_name").alias("header_name"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            F.sum("value_count").alias("value_count"),
        )
    )


def infer_schema(records: DataFrame) -> StructType:
    """Infer one schema for all files, using the most frequent name and widest type per position.

    Fields beyond their file's header are included, and get a column even if no header names it.
    """
    has_values = col("value_count") > 0
    type_rank = when(
        has_values, array_position(lit(list(_TYPES)), col("inferred_type"))
    )
    column_stats = (
        _infer_types_by_position(records)
        .groupBy("column_no", "header_name")
        .agg(count("*").alias("files"), F.max(type_rank).alias("type_no"))
        .groupBy("column_no")
        .agg(
            most_frequent("header_name", "files").alias("name"),
            F.max("type_no").alias("type_no"),
        )
    )
    columns = sorted(column_stats.collect())
    sanitized_names = (re.sub(r"\W+", "_", column.name or "") for column in columns)
    names = (name.strip("_").lower() or "column" for name in sanitized_names)
    types = (
        _TYPES[column.type_no - 1] if column.type_no else "string" for column in columns
    )
    return StructType(
        list(map(StructField, make_names_unique(names), map(DataType.fromDDL, types)))
    )


def cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast data records to `schema`, returning `file_name`, `row` and `fits` (all casts succeeded)."""
    columns, matches_schema = [], lit(True)
    for index, field in enumerate(schema):
        value = get("values", index)
        inferred_type = field.dataType.simpleString()
        cast_value = _try_cast(value, inferred_type)
        columns.append(cast_value.alias(field.name))
        if inferred_type != "string":
            matches_schema &= value.isNull() | cast_value.isNotNull()
    values = missing_to_null(col("fields"), MISSING_TOKENS)
    data_records = records.filter("NOT is_header").withColumn("values", values)
    return data_records.select(
        "file_name", struct(*columns).alias("row"), matches_schema.alias("fits")
    )


def _try_cast(value: Column, inferred_type: str) -> Column:
    """Cast a value to the inferred type, or null on failure. `7.0` is accepted as an integer."""
    if inferred_type == "bigint":
        is_integer = value.rlike(r"\A *[+-]?[0-9]{1,18} *(?:\.0+)?\z")
        return when(is_integer, substring_index(value, ".", 1).try_cast("bigint"))
    if inferred_type == "double":
        return when(is_decimal(value), value.try_cast("double"))
    return value
