"""Fiscal years, quarters, accounting periods and the chart of accounts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    floor,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from quarterbook.schema import SERVED_YEARS

PERIODS = range(1, 13)


def clean_integer(text: Column) -> Column:
    """Parse a year or period as a 32-bit integer, or return null if it is invalid.

    Spreadsheet exports write 2023 as `2023.0`, so an all-zero fractional part is ignored. A sign,
    leading zeros and spaces around the digits are allowed; `2023.5`, `2023.` and `2023.0 ` are not.
    """
    is_integer = text.rlike(r"\A *[+-]?[0-9]+ *(?:\.0+)?\z")
    return when(is_integer, substring_index(text, ".", 1).try_cast("int"))


def quarter_from_path(path: Column) -> Column:
    """Extract the digit from the first `QTR<digit>` (case-sensitive), or return an empty string."""
    return regexp_extract(path, "QTR([0-9])", 1)


def is_queryable_year(year: Column) -> Column:
    """Check whether the year is exposed to queries. Returns null for a null year."""
    # Unlike a range predicate, `isin` evaluates the year-cleaning expression only once.
    return year.isin(*SERVED_YEARS)


def is_excluded_year(year: Column) -> Column:
    """Check whether the year is null or not exposed to queries."""
    return ~is_queryable_year(year).eqNullSafe(True)


def is_calendar_month(period: Column) -> Column:
    """Check whether a period is a calendar month. Opening (0) and closing (998) periods are not."""
    return period.isin(*PERIODS)


def month_index(year: Column, period: Column) -> Column:
    """Return a sequential month index, where period 1 follows the previous year's period 12."""
    return year * 12 + period - 1


def year_of_month(index: Column) -> Column:
    return floor(index / 12).cast("int")


def period_of_month(index: Column) -> Column:
    return index % 12 + 1


def month_label(index: Column) -> Column:
    """Convert a month index to year * 100 + period, such as 202307."""
    return year_of_month(index) * 100 + period_of_month(index)


def quarter_of_period(period: Column) -> Column:
    return ceil(period / 3).cast("int")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter index, where quarter 1 follows the previous year's quarter 4."""
    return year * 4 + quarter - 1


def parse_quarter_index(name: Column, separators: str = "_") -> Column:
    """The quarter index that a name such as `GL_FY23_QTR2.csv` announces, in any case, or null."""
    pattern = f"(?i)FY([0-9]{{2}})[{separators}]QTR([1-4])"
    year, quarter = (
        regexp_extract(name, pattern, group).try_cast("int") for group in (1, 2)
    )
    return when(name.rlike(pattern), quarter_index(year + 2000, quarter))


def account_family(account: Column) -> Column:
    """Return the first three digits of an account code, which identify the account type."""
    return substring(account, 1, 3)
