import re
from itertools import zip_longest

import pytest

from quarterbook.quality import queries, raw_files as checks
from quarterbook.quality.quarantine import quarantine_lines
from quarterbook.quality.repair import repair_files
from quarterbook.schema import LEDGER_COLUMNS
from quarterbook.sources.records import DecodedFolder
from tests import naive
from tests.support import (
    assert_same_rows,
    make_csv_file,
    measured,
    raw_files,
    read_files,
    write_files,
)


def get_rejection_reason(text: str, header: str) -> str | None:
    fields = naive.parse_csv(text)[0]
    if text.count('"') % 2:
        return "odd_quotes"
    if text.lstrip("\N{BYTE ORDER MARK}") == header:
        return "repeated_header"
    if len(fields) != 36:
        return "too_few_fields" if len(fields) < 36 else "too_many_fields"
    if fields[26] and not naive.DECIMAL_PATTERN.fullmatch(fields[26]):
        return "bad_amount"
    return "bad_year" if naive.clean_integer(fields[3]) is None else None


def split_clean_and_failed_lines(files: dict[str, bytes]) -> tuple[list, list]:
    clean, failed = [], []
    for name, body in naive.exclude_hidden_files(files).items():
        lines = naive.numbered_lines(body)
        for line_no, line in lines[1:]:
            text = line.decode("utf-8", "replace")
            if reason := get_rejection_reason(
                text, lines[0][1].decode("utf-8", "replace")
            ):
                failed.append((name, line_no, reason, text))
            else:
                clean.append(naive.parse_ledger_row(name, line))
    return clean, failed


def test_quarantines_malformed_lines(spark, archive):
    _, failed = split_clean_and_failed_lines(raw_files(archive))
    assert_same_rows(queries.quarantine_malformed_lines(spark, archive), failed)


def test_quarantine_across_input_splits(spark, awkward_archive, tmp_path, tiny_splits):
    files = raw_files(awkward_archive) | {"joined.csv": b"\xef\xbb\xbfA,B\n1\n" * 2}
    raw_dir = write_files(tmp_path / "raw", files)
    result = quarantine_lines(
        spark, raw_dir, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    clean, failed = split_clean_and_failed_lines(files)
    assert len({reason for _, _, reason, _ in failed}) == 6
    assert_same_rows(result.quarantine, failed)
    assert_same_rows(result.clean, clean)


def test_header_drift(spark, archive):
    expected = []
    for name, body in naive.exclude_hidden_files(raw_files(archive)).items():
        lines = naive.numbered_lines(body)
        header = (
            naive.parse_csv(lines[0][1].decode("utf-8", "replace"))[0] if lines else []
        )
        for position, (declared, actual) in enumerate(
            zip_longest(LEDGER_COLUMNS, header), 1
        ):
            if actual is None or declared is None:
                expected.append(
                    (
                        name,
                        position,
                        declared,
                        actual,
                        "missing" if declared else "extra",
                    )
                )
            elif (normalized := actual.strip(" ").lower()) != declared:
                drift = "moved" if normalized in LEDGER_COLUMNS else "renamed"
                expected.append((name, position, declared, actual, drift))
    assert_same_rows(queries.header_drift(spark, archive), expected)


def test_header_drift_handles_header_larger_than_read_buffer(spark, tmp_path):
    header = "\n" * 20_000 + ",".join(LEDGER_COLUMNS) + "," + "é" * 20_000
    raw_dir = write_files(tmp_path, {"a.csv": f"{header}\r\n1,2".encode()})
    assert_same_rows(
        checks.header_drift(spark, raw_dir),
        [("a.csv", 37, None, "é" * 20_000, "extra")],
    )


def damage(archive: str) -> list[tuple]:
    report = []
    for name, body in naive.exclude_hidden_files(raw_files(archive)).items():
        lines = [line for _, line in naive.numbered_lines(body)[1:]]
        invalid_utf8_count = sum(
            line.decode("utf-8", "ignore").encode() != line for line in lines
        )
        charset, rows = naive.decode(body)
        multiline_count = sum(
            bool({"\r", "\n"} & set("".join(row))) for row in rows[1:]
        )
        record_counts = (
            (None, None)
            if charset == "undecodable"
            else (len(rows[1:]), multiline_count)
        )
        report.append((name, charset, len(lines), invalid_utf8_count, *record_counts))
    return report


def test_damage_report(spark, archive):
    assert_same_rows(queries.csv_damage_report(spark, archive), damage(archive))


def test_damage_report_across_input_splits(
    spark, awkward_archive, tiny_splits, no_broadcasts
):
    assert_same_rows(
        queries.csv_damage_report(spark, awkward_archive), damage(awkward_archive)
    )


def test_finds_duplicate_files_in_folder(spark, tmp_path):
    files = {
        "a": b"same",
        "b": b"same",
        "_c": b"same",
        "d": b"size",
        "e": b"",
        "f": b"",
        "g": b"1",
    }
    digests = checks.hash_folder_files(spark, write_files(tmp_path, files))
    assert_same_rows(
        checks.find_duplicate_files(digests).select(
            "file_name", "copies", "kept_file", "redundant"
        ),
        [("a", 2, "b", True), ("b", 2, "b", False)],
    )


def expected_repair_results(
    files: dict[str, bytes],
) -> tuple[dict[str, list], list[tuple]]:
    """Return the expected repaired records per file and a (file name, reason) pair per reject."""
    repaired, rejects = {}, []
    pattern = r"\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"
    for name, body in naive.exclude_hidden_files(files).items():
        charset, rows = naive.decode(body)
        header = [field.strip(" ").lower() for field in rows[0]] if rows else []
        if not set(header) & set(LEDGER_COLUMNS):
            rejects.append(
                (name, charset if charset == "undecodable" else "no_ledger_columns")
            )
            continue
        repaired[name] = [[column.upper() for column in LEDGER_COLUMNS]]
        for fields in rows[1:]:
            if fields == rows[0] or len(fields) != len(header):
                rejects.append(
                    (name, "repeated_header" if fields == rows[0] else "wrong_width")
                )
                continue
            by_position = zip(LEDGER_COLUMNS, header, fields)
            row = {
                column: field
                for column, source, field in by_position
                if source not in LEDGER_COLUMNS
            }
            row |= dict(zip(header[::-1], fields[::-1]))
            if re.fullmatch(
                rf"-?{pattern}|\({pattern}\)", amount := row.get("posted_total_amt", "")
            ):
                row["posted_total_amt"] = re.sub("[$,)]", "", amount).replace("(", "-")
            repaired[name].append(
                [re.sub("\r\n|\r|\n", " ", row.get(c, "")) for c in LEDGER_COLUMNS]
            )
    return repaired, rejects


def test_production_reader_parses_repaired_records(spark, archive):
    expected = [
        naive.parse_ledger_row(
            name, ",".join('"' + f.replace('"', '""') + '"' for f in fields).encode()
        )
        for name, rows in expected_repair_results(raw_files(archive))[0].items()
        for fields in rows[1:]
    ]
    assert_same_rows(queries.repair_raw_files(spark, archive), expected)


def test_repair_preserves_record_order_across_input_splits(
    spark, awkward_archive, tmp_path, tiny_splits, no_broadcasts
):
    files = raw_files(awkward_archive) | {
        "moved": b'ROWID,x,Posted_Total_Amt ,rowid\nR,"a\r\nb","($1,234.50)",S'
    }
    raw_dir = write_files(tmp_path / "raw", files)
    rejects_df = repair_files(
        spark, raw_dir, f"{tmp_path}/repaired", f"{tmp_path}/rejects"
    )
    expected_files, expected_rejects = expected_repair_results(files)
    assert len({reason for _, reason in expected_rejects}) == 4
    assert_same_rows(rejects_df.select("file_name", "reason"), expected_rejects)
    written = read_files(tmp_path / "repaired")
    assert {
        name: naive.parse_csv(body.decode()) for name, body in written.items()
    } == expected_files
    assert read_files(raw_dir) == files


def test_repair_does_not_shuffle_records_when_broadcast_is_disabled(
    spark, tmp_path, no_broadcasts
):
    raw_dir = write_files(
        tmp_path / "raw", dict.fromkeys("ab", make_csv_file(*[{"rowid": "R"}] * 500))
    )
    with measured(spark) as metrics:
        repair_files(spark, raw_dir, f"{tmp_path}/repaired", f"{tmp_path}/rejects")
    assert max(row_count for row_count, _ in metrics.shuffles) < 20
    assert [
        body.count(b"\n") for body in read_files(tmp_path / "repaired").values()
    ] == [501, 501]


def test_repair_reads_each_record_once(spark, tmp_path, monkeypatch):
    records_read = spark.sparkContext.accumulator(0)
    records_with = DecodedFolder.records_with

    def count_batch_rows(batches):
        for batch in batches:
            records_read.add(len(batch))
            yield batch

    def records_with_spy(decoded, per_file):
        records = records_with(decoded, per_file)
        return records.mapInArrow(count_batch_rows, records.schema)

    monkeypatch.setattr(DecodedFolder, "records_with", records_with_spy)
    raw_dir = write_files(
        tmp_path / "raw", {"a": make_csv_file(*[{"rowid": "R"}] * 98) + b"short"}
    )
    rejects_df = repair_files(
        spark, raw_dir, f"{tmp_path}/repaired", f"{tmp_path}/rejects"
    )
    assert_same_rows(rejects_df.select("reason", "record"), [("wrong_width", "short")])
    assert records_read.value == 100


@pytest.mark.parametrize("batch_rows", [2, 1000])
def test_repair_of_empty_duplicate_and_malformed_records(
    spark, tmp_path, configure, batch_rows
):
    def record(first_field: str = "", amount: str = "") -> str:
        return ",".join([first_field, *[""] * 25, amount, *[""] * 9])

    # The malformed records are synthetic test data.
    header = ",".join(LEDGER_COLUMNS).upper()
    clean = [
        record(),
        record(),
        record('"é,"', "-1.5"),
        record('""""', " "),
        record("AGENCYNBR"),
    ]
    repairs = {
        record('"a"', '""'): record("a"),
        record('a"b', "$1"): record('"a""b"', "1"),
        record('"a\r\nb"', '"(1,000)"'): record('"a b"', "-1000"),
    }
    rejected = {
        header: "repeated_header",
        header.replace("ROWID", '"ROWID"'): "repeated_header",
        f"{record()},": "wrong_width",
        record()[1:]: "wrong_width",
    }
    body = "\n".join([header, *clean, "", *rejected, *repairs, *clean]).encode()
    raw_dir = write_files(
        tmp_path / "raw", {"a": body, "bare": header.encode(), "empty": b""}
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)

    rejects_df = repair_files(
        spark, raw_dir, f"{tmp_path}/repaired", f"{tmp_path}/rejects"
    )

    expected_csv = "\n".join([header, *clean, *repairs.values(), *clean, ""])
    assert read_files(tmp_path / "repaired") == {
        "a": expected_csv.encode(),
        "bare": f"{header}\n".encode(),
    }
    expected_rejects = [
        ("a", reason, body.index(f"\n{text}\n".encode()) + 1, text)
        for text, reason in rejected.items()
    ]
    assert_same_rows(
        rejects_df, [*expected_rejects, ("empty", "no_ledger_columns", None, None)]
    )
