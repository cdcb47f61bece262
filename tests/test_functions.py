from decimal import Decimal
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, struct

from quarterbook.functions import csv, fiscal, money, text
from quarterbook.functions.rows import fingerprint
from tests import naive


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_function_results(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_clean_integer(spark):
    valid = {
        "2023": 2023,
        "2023.000": 2023,
        " 7 ": 7,
        "007": 7,
        "+5.0": 5,
        "-1.0": -1,
        "7 .0": 7,
    }
    invalid = [
        "2023.5",
        "2023.",
        "7.0 ",
        "1e3",
        "1_000",
        "",
        "N/A",
        "2147483648",
        "7\n",
        "٣",
        None,
    ]
    assert_function_results(spark, fiscal.clean_integer, valid | dict.fromkeys(invalid))


def test_quarter_from_path(spark):
    cases = {
        "FY23_QTR2.csv": "2",
        "qtr2.csv": "",
        "QTR12": "1",
        "QTRx/QTR4/QTR1": "4",
        "QTR": "",
    }
    assert_function_results(spark, fiscal.quarter_from_path, cases)


def test_is_blank_matches_unicode_whitespace(spark):
    blank = [None, "", " \t\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]
    non_blank = [" x ", "~~", "\N{ZERO WIDTH SPACE}", "\x1c", "\x00", "é"]
    assert_function_results(
        spark,
        text.is_blank,
        dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False),
    )


def test_is_integer_text(spark):
    valid = ["007", " 7\t", "-1_000", "9" * 20_000, "1_" * 20_000 + "1"]
    invalid = ["12.0", "1__0", "_1", "1_", "+ 1", "\N{NO-BREAK SPACE}1", "", None]
    assert_function_results(
        spark,
        text.is_integer_text,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_to_cents_rounds_valid_amounts_and_nulls_invalid(spark):
    cases = {1.005: Decimal("1.01"), -0.125: Decimal("-0.13"), 0.004: Decimal("0.00")}
    invalid = [float("nan"), float("-inf"), 1e15, -1e15, None]
    assert_function_results(
        spark, money.to_cents, cases | dict.fromkeys(invalid), "double"
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(10**16), 10**16).map(lambda n: n / 100),
        min_size=200,
    )
)
def test_to_cents_matches_decimal_cast(spark, amounts):
    def pair_with_decimal_cast(amount):
        return struct(money.to_cents(amount), amount.try_cast("decimal(17,2)"))

    assert all(
        actual == expected
        for actual, expected in apply(spark, pair_with_decimal_cast, amounts, "double")
    )


def test_parse_amount_accepts_only_unformatted_numbers(spark):
    valid = {"1.20E+03": 1200.0, " -.5 ": -0.5, "7.": 7.0}
    invalid = ["1,234.50", "(12.00)", "$12.00", "Inf", "12d", "0x1p3", ".", " "]
    assert_function_results(spark, csv.parse_amount, valid | dict.fromkeys(invalid))


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("", "x")], "a string, b string"
    )
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 3


def test_plain_amount_normalizes_currency_formatting(spark):
    normalized = {
        "($1,234.50)": "-1234.50",
        "-$7": "-7",
        "1,234,567": "1234567",
        "(12.00)": "-12.00",
    }
    unchanged = ["$-7", "1,23", "(-7)", "(7", " $7", "1.20E+03", "$", None]
    assert_function_results(
        spark, csv.plain_amount, normalized | dict(zip(unchanged, unchanged))
    )


def is_one_record(text: str) -> bool:
    return len(naive.parse_csv(text)) == len(naive.parse_csv(f"x,{text},x")) == 1


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text('a ,,""\r\n\t\\#\x00', max_size=14), min_size=100, max_size=200)
)
def test_split_fields_matches_reference_parser(spark, records):
    records = list(filter(is_one_record, records))
    expected = [naive.parse_csv(record)[0] for record in records]
    assert apply(spark, csv.split_fields, records) == expected
    serialized = apply(spark, csv.join_fields, expected, "array<string>")
    assert apply(spark, csv.split_fields, serialized) == expected


def test_clean_records_round_trip_unchanged(spark):
    rng = Random(1)
    tokens = [*'a ,"\r\n$1.-(', '""', '","', '"a""b"', "", "", "1"]
    records = [
        ",".join("".join(rng.choices(tokens, k=rng.randint(0, 2))) for _ in range(3))
        for _ in range(20_000)
    ]
    clean_flags = apply(
        spark, lambda record: csv.is_clean_record(record, 3, 1), records
    )
    clean_records = [
        record for record, is_clean in zip(records, clean_flags) if is_clean
    ]
    assert {'",",1,a', '"a""b",,', ", ,$"} <= set(clean_records)
    fields = apply(spark, csv.split_fields, clean_records)
    amounts = [amount for _, amount, _ in fields]
    assert apply(spark, csv.plain_amount, amounts) == amounts
    assert apply(spark, csv.join_fields, fields, "array<string>") == clean_records
    assert not {"\r", "\n"} & set("".join(clean_records))


def test_parse_record_matches_reference_parser_on_special_characters(spark):
    rng, tokens = Random(1), [
        *'a ,,,"\t\\#\0\x1a\ufeff\u2028\x85\uffff',
        ',"',
        '",',
        '""',
        ',"\r",',
        ',"\r\n"',
    ]
    records = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(10_000)]
    records = list(filter(is_one_record, records))
    expected = [
        tuple(field or None for field in [*naive.parse_csv(record)[0], "", ""][:3])
        for record in records
    ]
    assert (
        apply(spark, lambda record: csv.parse_record(record, "xyz"), records)
        == expected
    )


def test_parse_record_preserves_bom_in_first_record_of_task(spark):
    parsed = apply(spark, lambda record: csv.parse_record(record, "xy"), ["\ufeffa,b"])
    assert parsed == [("\ufeffa", "b")]


def test_very_long_fields_do_not_overflow_the_stack(spark):
    record = '"' + 'a""b,' * 200_000 + '",x'
    field_counts = apply(
        spark, lambda v: size(csv.split_fields(v)), [record, '"a",' * 200_000]
    )
    assert field_counts == [2, 200_001]
    assert apply(spark, lambda v: csv.is_clean_record(v, 3, 2), [f"{record},1"]) == [
        True
    ]
