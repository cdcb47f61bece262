"""Unpivot columns into rows so they can all be checked in a single scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from quarterbook.functions.text import quoted_col


def stack_pairs(
    ledger: DataFrame, pairs: Iterable[Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot column pairs into `code_column`, `code` and `description`, retaining `keep`."""
    entries = [
        struct(
            lit(code_col).alias("code_column"),
            quoted_col(code_col).cast("string").alias("code"),
            quoted_col(description_col).cast("string").alias("description"),
        )
        for code_col, description_col in validate_pairs(pairs)
    ]
    return ledger.select(inline(array(*entries)), *keep)


def stack_codes(
    ledger: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into names in `variable_col` and values in `code`, retaining `keep`."""
    string_cols = [quoted_col(name).cast("string").alias(name) for name in columns]
    return ledger.unpivot(list(keep), string_cols, variable_col, "code")


def validate_pairs(pairs: Iterable[Sequence[str]]) -> list[Sequence[str]]:
    """Validate one or more (code, description) column pairs and return them as a list."""
    pairs = list(pairs)
    if not pairs:
        raise ValueError("at least one column pair is needed")
    for pair in pairs:
        if isinstance(pair, str) or len(pair) != 2:
            raise ValueError(f"a column pair needs exactly two names, not {pair!r}")
    return pairs
