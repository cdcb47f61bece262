"""Parse the publisher's catalog: one JSON response per dataset, listing that dataset's files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    when,
    zip_with,
)

from quarterbook.notices import report_problems
from quarterbook.operators.picking import last_per_key

_ENTRY_SCHEMA = "resource_id string, name string, url string, last_modified string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def with_response_status(responses: DataFrame) -> DataFrame:
    """Add `response_status`: `http_error`, `bad_envelope` (no `result.resources` array) or `ok`."""
    status = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(_resources().isNull(), "bad_envelope")
        .otherwise("ok")
    )
    return responses.withColumn("response_status", status)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, with the rejection reason in `response_status`."""
    return with_response_status(responses).filter(col("response_status") != "ok")


def warn_about_rejected(responses: DataFrame) -> int:
    """Report the rejected responses and return their count."""
    rejected = rejected_responses(responses).select(
        "dataset_id", col("fetched_at").cast("string"), "response_status"
    )
    return report_problems(rejected.distinct(), "rejected catalog responses")


def resource_entries(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per entry. `attributes` holds the full entry as JSON."""
    entries = responses.select(
        "dataset_id", "fetched_at", posexplode(_resources()).alias("entry_no", "entry")
    )

    def get_field(name: str) -> Column:
        return col("parsed")[name]

    return entries.withColumn("parsed", from_json("entry", _ENTRY_SCHEMA)).select(
        "dataset_id",
        "fetched_at",
        "entry_no",
        get_field("resource_id").alias("resource_id"),
        get_field("name").alias("resource_name"),
        get_field("url").alias("url"),
        get_field("last_modified").alias("last_modified"),
        coalesce(get_field("url").rlike(r"(?i)\.csv\z"), lit(False)).alias("is_csv"),
        coalesce("entry", lit("null")).alias("attributes"),
    )


def csv_entries(responses: DataFrame) -> DataFrame:
    """Return entries with a `resource_id` and a URL ending in `.csv`, regardless of their name."""
    entries = resource_entries(responses)
    return entries.filter(col("is_csv") & col("resource_id").isNotNull()).drop("is_csv")


def listed_resources(responses: DataFrame) -> DataFrame:
    """Return the listed CSV resources, deduplicated by `resource_id`, keeping the last entry."""
    return last_per_key(
        csv_entries(responses), ["resource_id"], ["dataset_id", "entry_no"]
    )


def _resources() -> Column:
    """Extract `result.resources` as an array of JSON strings, or null for an invalid response.

    For duplicate JSON keys, the last value is used.
    """
    # The parser ignores anything after the first value. To detect trailing content, append a
    # sentinel the body cannot forge (its own hash) and require exactly those two values.
    body = col("body")
    sentinel = sha2("body", 256)
    wrapped_body = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped_body,
        "array<struct<result struct<resources array<string>>, seal string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_entries(pair: Column) -> Column:
        is_fully_parsed = (size(pair) == 2) & (get(pair, 1).seal == sentinel)
        return when(is_fully_parsed, pair[0].result.resources)

    # String elements lose their quotes when parsed. Prefix every string in a copy to identify them.
    prefixed_body = regexp_replace(body, _JSON_STRING_PATTERN, '"_$1"')
    prefixed_entries = from_json(
        prefixed_body, "_result struct<_resources array<string>>"
    )["_result"]["_resources"]

    def restore_json(entry: Column, prefixed_entry: Column) -> Column:
        return when(
            prefixed_entry.startswith("_"), to_json(entry.cast("variant"))
        ).otherwise(entry)

    resources = zip_with(
        transform(array(parsed), extract_entries)[0], prefixed_entries, restore_json
    )
    return when(col("http_status") == 200, resources)
