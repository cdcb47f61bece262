"""Row-level change detection for republished files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, min_by, struct, when

from quarterbook.functions.text import is_not_blank
from quarterbook.operators.lookup import lookup
from quarterbook.operators.versions import explode_version_pairs, with_previous_time
from quarterbook.revisions.deliveries import DELIVERY, all_deliveries
from quarterbook.schema import LEDGER_COLUMNS, POSTED_AMOUNT
from quarterbook.session import materialize


def diff_deliveries(ledger: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each delivery with the previous delivery of the same file, matching rows by rowid.

    A change in line number alone is ignored. Rows without a rowid cannot be matched and are
    excluded. If a rowid is duplicated within a delivery, its first occurrence is used.
    """
    delivery_rows = all_deliveries(ledger, revisions)
    deliveries = materialize(
        delivery_rows.groupBy(*DELIVERY).agg(F.max("is_revision").alias("is_revision"))
    )
    version_pairs = with_previous_time(deliveries, *DELIVERY).filter(
        "previous_at IS NOT NULL"
    )
    versions_to_compare = explode_version_pairs(version_pairs, *DELIVERY).join(
        deliveries, list(DELIVERY)
    )
    # This join also filters out files with only one delivery before the shuffle.
    rows_to_compare = lookup(
        delivery_rows.filter(is_not_blank(col("rowid"))),
        versions_to_compare,
        deliveries.columns,
    )

    row_values = struct(*LEDGER_COLUMNS)
    is_later = col("is_later")
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in LEDGER_COLUMNS
    )
    return (
        rows_to_compare.groupBy("rowid", "source_file", "compared_at")
        .agg(
            min_by(row_values, when(~is_later, col("line_no"))).alias("old"),
            min_by(row_values, when(is_later, col("line_no"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "source_file",
            col("compared_at").alias("retrieved_at"),
            "rowid",
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old[POSTED_AMOUNT].alias("old_amount"),
            new[POSTED_AMOUNT].alias("new_amount"),
        )
    )
