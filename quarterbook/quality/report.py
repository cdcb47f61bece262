"""Combined data quality report for a ledger table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from quarterbook.operators.cleaning import blanks_to_null
from quarterbook.operators.reshape import validate_pairs
from quarterbook.quality.codes import non_integer_codes
from quarterbook.quality.dependencies import ColumnPairs, audit_pairs
from quarterbook.quality.profile import (
    empty_columns,
    is_empty_column,
    missing_counts,
    profile_columns,
)
from quarterbook.schema import AUDITED_PAIRS, LEDGER_COLUMNS, NUMERIC_CODE_COLUMNS
from quarterbook.session import materialize


@dataclass(frozen=True)
class QualityReport:
    """The result of `check_quality`.

    `findings` has `check_name`, `column_name`, `example` and `n`, sorted by descending `n` within
    each check. `cleaned` is the table with blanks converted to null and empty columns dropped.
    """

    findings: DataFrame
    cleaned: DataFrame


def check_quality(
    ledger: DataFrame,
    pairs: ColumnPairs | None = None,
    numeric_codes: Sequence[str] = NUMERIC_CODE_COLUMNS,
) -> QualityReport:
    """Run data quality checks on a stored raw or silver table.

    `pairs` defaults to all audited column pairs present in the table. The checks are:

    - `missing`: the number of missing values in each column.
    - `empty_column`: each column with no populated values, with the table's row count.
    - `conflict`: the number of codes with multiple descriptions in each pair. Zero is a pass.
    - `non_integer`: the first five non-integer values per numeric code column, with row counts.
    """
    present_columns = [name for name in LEDGER_COLUMNS if name in ledger.columns]
    if pairs is None:
        pairs = [pair for pair in AUDITED_PAIRS if set(pair).issubset(present_columns)]
    pairs = validate_pairs(pairs)
    profile = materialize(profile_columns(ledger.select(*present_columns)))

    checks = [
        _build_findings(
            "missing", missing_counts(profile), "column_name", "missing_count"
        ),
        _build_findings(
            "empty_column",
            profile.filter(is_empty_column()),
            "column_name",
            "row_count",
        ),
        _build_findings(
            "conflict", audit_pairs(ledger, pairs), "code_column", "conflicting_codes"
        ),
        _build_findings(
            "non_integer",
            non_integer_codes(ledger, numeric_codes),
            "column_name",
            "row_count",
            example="code",
        ),
    ]
    findings = reduce(DataFrame.union, checks)
    return QualityReport(
        findings.orderBy("check_name", desc("n"), "column_name", "example"),
        blanks_to_null(ledger, present_columns).drop(*empty_columns(profile)),
    )


def _build_findings(
    check_name: str,
    df: DataFrame,
    name_col: str,
    count_col: str,
    example: str | None = None,
) -> DataFrame:
    return df.select(
        lit(check_name), name_col, example or lit(None).cast("string"), count_col
    ).toDF("check_name", "column_name", "example", "n")
