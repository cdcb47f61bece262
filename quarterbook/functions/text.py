"""Predicates and normalization helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, trim, upper, when


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_not_blank(text: Column) -> Column:
    """Check for any character other than Unicode whitespace. Return null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace. Never returns null."""
    return text.isNull() | ~is_not_blank(text)


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(is_not_blank(text), text)


def is_integer_text(text: Column) -> Column:
    """Match digits of any length, allowing a sign, outer whitespace and single inner underscores."""
    return text.isNotNull() & text.rlike(r"\A\s*+[+-]?[0-9]++(?:_[0-9]++)*+\s*+\z")


def normalize_text(text: Column) -> Column:
    """Uppercase and trim the text, collapsing each run of whitespace to one space."""
    return trim(regexp_replace(upper(text), r"\p{IsWhite_Space}+", " "))


def normalize_alphanumeric(text: Column) -> Column:
    """Uppercase the text and remove everything except letters and digits."""
    return regexp_replace(upper(text), r"[^\p{L}\p{Nd}]+", "")


def is_hidden_name(file_name: Column) -> Column:
    """Check for a leading underscore or dot, as used by marker files and incomplete uploads."""
    return file_name.startswith("_") | file_name.startswith(".")
