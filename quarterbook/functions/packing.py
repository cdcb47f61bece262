"""Pack many string columns into one to reduce row size during a sort or shuffle.

Spark uses eight bytes per field and pads each string to a multiple of eight, so overhead dominates
a row of short codes. Packing cuts the overhead to one byte per string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    isnull,
    lit,
    split,
    when,
)

PACKED_COLUMNS = ("joined_texts", "listed_texts")

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with the two `PACKED_COLUMNS`, preserving row equality and inequality.

    Values are joined into a delimited string, or stored as an array if they would not round-trip.
    """
    content = col("_content")
    can_concat = (
        is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    delimited = concat_ws(_SEPARATOR, *(coalesce(name, lit(_NULL)) for name in columns))
    return (
        df.withColumn("_content", concat_ws(" ", *columns))
        .withColumn("listed_texts", when(~can_concat, array(*columns)))
        .withColumn("joined_texts", when(isnull("listed_texts"), delimited))
        .drop("_content", *columns)
    )


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_texts`. The original column order is not preserved."""
    texts = col("_texts")
    is_array = isnull("joined_texts")
    unpacked_columns = {
        name: when(is_array | (texts[i] != _NULL), texts[i])
        for i, name in enumerate(columns)
    }
    return (
        df.withColumn(
            "_texts", coalesce("listed_texts", split("joined_texts", _SEPARATOR))
        )
        .withColumns(unpacked_columns)
        .drop("_texts", *PACKED_COLUMNS)
    )
