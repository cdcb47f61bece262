import json
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from quarterbook.sources import catalog, queries
from quarterbook.sources.blocks import (
    BYTE_TEXT_ENCODING,
    iter_block_lines,
    iter_block_chunks,
)
from quarterbook.sources.inference import read_inferred_csv
from quarterbook.sources.ledger_csv import read_ledger_csv
from quarterbook.sources.listing import list_objects
from quarterbook.sources.records import decode_folder
from quarterbook.storage import TaskFolder
from tests import naive
from tests.support import (
    assert_same_rows,
    frame,
    raw_files,
    read_rows,
    records,
    write_files,
)


def test_catalog_entries(spark, archive):
    expected = {}
    for response in read_rows(archive, "catalog_history"):
        for index, entry in enumerate(naive.entries(response)):
            fields = entry if isinstance(entry, dict) else {}
            expected[response["dataset_id"], response["fetched_at"], index] = (
                *(
                    fields.get(name)
                    for name in ("resource_id", "name", "url", "last_modified")
                ),
                (fields.get("url") or "").lower().endswith(".csv"),
                entry,
            )
    rows = queries.catalog_resources(spark, archive).collect()
    assert len(rows) == len(expected)
    assert {
        row[:3]: (*row[3:-1], json.loads(row.attributes)) for row in rows
    } == expected


def make_responses_df(spark, *bodies: str):
    rows = [
        {"dataset_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(bodies)
    ]
    return frame(spark, rows, "catalog_responses")


def test_duplicate_json_keys_use_last_value(spark):
    entry = '{"url": "a.txt", "format": "CSV", "format": "csv", "url": "a.csv"}'
    body = f'{{"result": 1, "result": {{"resources": [{entry}, {json.dumps(entry)}]}}}}'
    actual = catalog.resource_entries(make_responses_df(spark, body)).collect()
    assert [(row.url, json.loads(row.attributes)) for row in actual] == [
        ("a.csv", json.loads(entry)),
        (None, entry),
    ]


def test_trailing_text_after_json_is_bad_envelope(spark):
    status_by_suffix = {" \n": "ok"} | dict.fromkeys(
        [',"x":1', "}]<html>", "]", ',{"seal":""}]', "{}"], "bad_envelope"
    )
    responses_df = make_responses_df(
        spark,
        *('{"result": {"resources": []}}' + suffix for suffix in status_by_suffix),
    )
    assert [
        row.response_status
        for row in catalog.with_response_status(responses_df).collect()
    ] == list(status_by_suffix.values())


def test_rejected_responses_are_reported(spark, awkward_archive, caplog, stored_report):
    queries.catalog_resources(spark, awkward_archive)
    assert "rejected catalog responses" in caplog.text
    assert "bad_envelope" in {
        row[-1] for row in stored_report("rejected_catalog_responses").collect()
    }


def test_reports_list_every_problem(spark, tmp_path, stored_report):
    assert catalog.warn_about_rejected(make_responses_df(spark, *["<html>"] * 25)) == 25
    assert_same_rows(
        stored_report("rejected_catalog_responses").select("dataset_id"), zip(range(25))
    )
    # Synthetic bytes that are invalid in every charset the reader tries.
    files = {f"{index}.csv": b"A\n\x81" for index in range(25)}
    assert (
        decode_folder(spark, write_files(tmp_path, files)).warn_about_undecodable()
        == 25
    )
    assert_same_rows(stored_report("undecodable_files"), zip(files))


def test_inventory_lists_every_file(spark, archive):
    expected = [(f"raw/{name}", len(body)) for name, body in raw_files(archive).items()]
    assert_same_rows(queries.file_inventory(spark, archive), expected)


def test_listing_walks_nested_and_hidden_folders(spark, tmp_path):
    write_files(tmp_path / "a b" / "_temporary" / "year=1", {".x": b"", "y[1]": b"12"})
    write_files(tmp_path / "empty", {})
    write_files(tmp_path, {"top": b"1"})
    assert_same_rows(
        list_objects(spark, str(tmp_path)).select("object_key", "size_bytes"),
        [
            ("a b/_temporary/year=1/.x", 0),
            ("a b/_temporary/year=1/y[1]", 2),
            ("top", 1),
        ],
    )


def test_production_reader(spark, archive):
    assert_same_rows(
        queries.read_ledger_csv(spark, archive), naive.ledger_rows(raw_files(archive))
    )


def test_production_reader_on_split_files(
    spark, awkward_archive, tmp_path, tiny_splits
):
    files = raw_files(awkward_archive)
    assert_same_rows(
        read_ledger_csv(spark, write_files(tmp_path, files)), naive.ledger_rows(files)
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_block_chunks_contain_complete_lines(tmp_path, size):
    # Synthetic bytes that put every type of line ending on every kind of boundary.
    body = b"A,B\r\n\r\r\n1\x85\xff\r2\n\n \r\nlast"
    folder = TaskFolder(f"file:{write_files(tmp_path, {'a': body})}")
    for start, end in combinations(range(len(body) + 1), 2):
        block = {"file_name": "a", "start": start, "end": end}
        chunks = (
            text.encode(BYTE_TEXT_ENCODING)
            for _, text in iter_block_chunks(block, folder, size)
        )
        lines = [line for chunk in chunks for line in chunk.splitlines(keepends=True)]
        assert lines == [
            line.encode(BYTE_TEXT_ENCODING)
            for _, line in iter_block_lines(block, folder)
        ]


def test_glob_pattern_filters_files(spark, tmp_path):
    folder = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b a.csv", "a.txt"], b"A\n1")
    )
    assert_same_rows(
        read_ledger_csv(spark, f"{folder}/a*.csv").select("source_file"), [("a.csv",)]
    )
    with pytest.raises(FileNotFoundError):
        read_ledger_csv(spark, f"{folder}/nowhere")


def test_file_with_cr_line_endings_is_split_across_partitions(
    spark, tmp_path, tiny_splits
):
    folder = write_files(tmp_path, {"a.bz2": b"A,B\r" + b"1,2\r" * 2000})
    for df in (
        read_ledger_csv(spark, folder),
        decode_folder(spark, folder).ledger_rows(),
    ):
        counts = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
        assert sum(counts) == 2000 and max(counts) < 500


@pytest.mark.parametrize("name", ["windows-1250", "windows-1252", "koi8-r"])
def test_code_page_decoding_matches_python(spark, tmp_path, name):
    single_byte_files = {str(byte): bytes([byte]) for byte in range(128, 256)}
    records_df = decode_folder(
        spark, write_files(tmp_path, single_byte_files), name
    ).records
    decoded = [
        (file, byte.decode(name, "ignore")) for file, byte in single_byte_files.items()
    ]
    assert_same_rows(
        records_df.select("file_name", "record"), [row for row in decoded if row[1]]
    )


@pytest.mark.parametrize("name", ["utf-8", "utf-16", "shift_jis", "cp037"])
def test_unsupported_code_pages_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="single-byte"):
        decode_folder(spark, str(tmp_path), name)


def test_bom_is_decoded_as_text_in_code_page_files(spark, tmp_path, tiny_splits):
    body = b'\xef\xbb\xbf"A\n' + b"x\n" * 600 + b'B",C\n1,2\n'
    files = {"marked": body, "code page": body + b"\xe9"}
    actual = records(
        decode_folder(spark, write_files(tmp_path, files)).records.orderBy("offset")
    )
    for name, body in files.items():
        assert [
            row["fields"] for row in actual if row["file_name"] == name
        ] == naive.decode(body)[1]


def expected_numbered_rows(archive: str) -> list[dict]:
    modified_at_by_file = {
        row["file_name"]: row["modified_at"] for row in read_rows(archive, "raw_files")
    }
    return [
        naive.parse_ledger_row(name, text)
        | {"line_no": line_no, "retrieved_at": modified_at_by_file[name]}
        for name, body in naive.exclude_hidden_files(raw_files(archive)).items()
        for line_no, text in naive.numbered_lines(body)[1:]
    ]


def test_numbered_lines(spark, archive):
    assert_same_rows(
        queries.read_numbered_lines(spark, archive), expected_numbered_rows(archive)
    )


def test_numbered_lines_of_split_files(
    spark, awkward_archive, tiny_splits, no_broadcasts
):
    df = queries.read_numbered_lines(spark, awkward_archive)
    assert_same_rows(df, expected_numbered_rows(awkward_archive))


def test_typed_reader(spark, archive):
    assert_same_rows(
        queries.read_typed_csv(spark, archive),
        naive.parse_typed_rows(raw_files(archive)),
    )


def expected_decoded_rows(archive: str) -> list[dict]:
    decoded = {
        name: naive.decode(body)
        for name, body in naive.exclude_hidden_files(raw_files(archive)).items()
    }
    return [
        {
            "source_file": name,
            "charset": charset,
            **naive.map_fields_by_position(fields),
        }
        for name, (charset, rows) in decoded.items()
        for fields in rows[1:]
    ]


def test_mixed_encoding_reader(spark, archive):
    assert_same_rows(
        queries.read_mixed_encoding(spark, archive), expected_decoded_rows(archive)
    )


def test_mixed_encoding_reader_on_split_files(
    spark, awkward_archive, tiny_splits, caplog
):
    df = queries.read_mixed_encoding(spark, awkward_archive)
    assert_same_rows(df, expected_decoded_rows(awkward_archive))
    assert "undecodable files: 1" in caplog.text


@pytest.mark.parametrize("alphabet", ['a,""\n\n\r ', "aaaa,\n\n" * 60 + '"'])
def test_quoted_fields_can_span_multiple_blocks(spark, tmp_path, tiny_splits, alphabet):
    rng = Random(7)
    texts = {f"{n}.csv": "".join(rng.choices(alphabet, k=6_000)) for n in range(6)}
    folder = write_files(
        tmp_path, {name: text.encode() for name, text in texts.items()}
    )
    actual = [
        (row["file_name"], row["is_header"], *naive.parse_csv(row["record"]))
        for row in records(decode_folder(spark, folder).records)
    ]
    assert sorted(actual) == sorted(
        (name, index == 0, fields)
        for name, text in texts.items()
        for index, fields in enumerate(naive.parse_csv(text))
    )


def test_inferred_types(spark, archive):
    expected = []
    for name, body in naive.exclude_hidden_files(raw_files(archive)).items():
        _, rows = naive.decode(body)
        for index, header in enumerate(rows[0] if rows else []):
            values = naive.column_values(rows, index)
            expected.append(
                (name, index + 1, header, naive.inferred_type(values), len(values))
            )
    assert_same_rows(queries.infer_file_types(spark, archive), expected)


def test_inferred_schema_is_merged_across_files(spark, tmp_path):
    files = {
        "a": b"Id,Amount,Note,Unused\n007,1,2,\n",
        "b": b"Id,Amount,Note,Unused\nN/A,1e1,x\n",
        "c": b"Key,Sum\n-3, .5\n",
    }
    df = read_inferred_csv(spark, write_files(tmp_path, files))
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,amount:double,note:string,unused:string>"
    )
    assert_same_rows(
        df, [(7, 1.0, "2", None), (None, 10.0, "x", None), (-3, 0.5, None, None)]
    )


def test_inferred_schema_includes_columns_missing_from_header(spark, tmp_path):
    df = read_inferred_csv(
        spark, write_files(tmp_path, {"a": b"A,B\n1,2\n", "b": b"A\n3,x,4\n"})
    )
    assert df.schema.simpleString() == "struct<a:bigint,b:string,column:bigint>"
    assert_same_rows(df, [(1, "2", None), (3, "x", 4)])


def test_read_inferred_csv_preserves_all_values(spark, sample_archive):
    parsed_files = [
        naive.decode(body)[1]
        for body in naive.exclude_hidden_files(raw_files(sample_archive)).values()
    ]
    table = queries.read_inferred_csv(spark, sample_archive).toArrow()
    assert table.num_rows == sum(len(rows[1:]) for rows in parsed_files)
    for index, column in enumerate(table.columns):
        convert = {"int64": int, "double": float, "string": str}[str(column.type)]
        raw_values = (
            value for rows in parsed_files for value in naive.column_values(rows, index)
        )
        assert sorted(column.drop_null().to_pylist()) == sorted(
            map(convert, raw_values)
        )
