"""Column expressions for the publisher's CSV dialect, shared by all readers and checks.

A quote opens a quoted field only at the start of a field; elsewhere it is literal. Inside a quoted
field, quotes are escaped by doubling. The regexes use possessive quantifiers, so matching takes
linear time and constant stack space regardless of field length.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_csv,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
_AT_FIELD_START = r"(?<![^,\r\n])"
_FIELD = rf',((?:{_QUOTED_TEXT}"?)?[^,]*+)'
# Match a record whose quotes only enclose whole fields, and capture the value of such a field.
_SIMPLE_RECORD = r'\A(?:(?:"[^"]*+"|[^,"]*+),)*+(?:"[^"]*+"|[^,"]*+)\z'
_SIMPLE_FIELD = r',"?+((?<=")[^"]*+|[^,]*+)'
_WELL_FORMED = rf'\A(?:[^"]++|(?<![^,]){_QUOTED_TEXT}"(?![^,]))*+\z'
# A field without line breaks that is quoted if and only if it contains a comma or a quote.
_CLEAN_FIELD = r'(?:"[^",\r\n]*+(?:,|"")(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_MAX_PARSED_FIELDS = 20_480
UNCLOSED_QUOTE = rf'\A(?:[^"]++|{_AT_FIELD_START}{_QUOTED_TEXT}"|(?<=[^,\r\n])")*+"'
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_MONEY = r"\$?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?"


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted, untrimmed fields."""
    prefixed = concat(lit(","), record)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(
            record.rlike(_SIMPLE_RECORD),
            regexp_extract_all(prefixed, lit(_SIMPLE_FIELD), 1),
        )
        .otherwise(transform(regexp_extract_all(prefixed, lit(_FIELD), 1), _unquote))
    )


def missing_to_null(fields: Column, null_values: Sequence[str]) -> Column:
    """Replace fields that match any of `null_values` with null."""
    return transform(fields, lambda field: when(~field.isin(*null_values), field))


def parse_record(record: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading fields into a struct of `field_names`. Empty and missing fields are null.

    `from_csv` is several times faster than `split_fields`, but differs on stray quotes, NUL, U+FFFF,
    a leading byte order mark, single-field records and very wide records. It is therefore used only
    for records on which the two agree.
    """

    def to_struct(values: Column) -> Column:
        return struct(
            *(get(values, index).alias(name) for index, name in enumerate(field_names))
        )

    use_fast_path = (
        (octet_length(record) < _MAX_PARSED_FIELDS)
        & record.contains(",")
        & ~record.startswith(BYTE_ORDER_MARK)
        & ~(record.contains("\0") | record.contains("\uffff"))
        & (~record.contains('"') | record.rlike(_WELL_FORMED))
    )
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
    )
    values = missing_to_null(split_fields(record), [""])
    return when(use_fast_path, parsed).otherwise(transform(array(values), to_struct)[0])


def join_fields(fields: Column) -> Column:
    """Serialize fields as a CSV record, quoting only where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        has_newline = field.contains("\r") | field.contains("\n")
        needs_quotes = field.contains(",") | field.contains('"') | has_newline
        return when(needs_quotes, quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def is_clean_record(record: Column, num_fields: int, amount_index: int) -> Column:
    """Check for a single line of `num_fields` minimally quoted fields with a plain or blank amount.

    Splitting such a record, normalizing its amount and rejoining it would be a no-op.
    """
    repeat_before = f"{{{amount_index}}}+"
    repeat_after = f"{{{num_fields - amount_index - 1}}}+"
    amount_pattern = r"(?:-?+[0-9.]++| *+)"
    return record.rlike(
        rf"\A(?:{_CLEAN_FIELD},){repeat_before}{amount_pattern}(?:,{_CLEAN_FIELD}){repeat_after}\z"
    )


def header_name(field: Column) -> Column:
    """Normalize a header field for column name matching: trim spaces and lowercase ASCII."""
    return translate(trim(field), ascii_uppercase, ascii_lowercase)


def plain_amount(text: Column) -> Column:
    """Normalize amounts like `($1,234.50)` or `-$1,234.50` to `-1234.50`. Leave other text as is."""
    is_formatted = text.rlike(rf"\A(?:-?{_MONEY}|\({_MONEY}\))\z")
    return when(is_formatted, translate(text, "($,)", "-")).otherwise(text)


def is_decimal(text: Column) -> Column:
    """Check for a number with optional sign, point, exponent and padding; no separators or symbols."""
    return text.rlike(_DECIMAL)


def parse_amount(text: Column) -> Column:
    """Parse a decimal number or NaN as a double. Anything else, such as `1,234.50`, yields null."""
    return when(is_decimal(text) | (trim(text) == "NaN"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Anything else yields null."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Anything after its closing quote is literal."""
    quoted, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    inner = substr(field, lit(2), length(field) - 2)
    return (
        when(~field.startswith('"'), field)
        .when(field.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(concat(replace(quoted, lit('""'), lit('"')), suffix))
    )
