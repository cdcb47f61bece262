"""Simple, unoptimized reference implementations of jobs that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from quarterbook.schema import LEDGER_COLUMNS, SILVER_SCHEMA

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
BIGINT_PATTERN = re.compile(r" *[+-]?[0-9]{1,18} *")
NULL_MARKERS = ("", "N/A", "NA", "NULL", "NaN")


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text into records, skipping blank lines."""
    records, fields, state = [], [""], "start"
    record_start = 0
    for index, char in enumerate(text):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char in "\r\n":
            if text[record_start:index].strip(" "):
                records.append(fields)
            fields = [""]
            state = "start"
            record_start = index + 1
        else:
            fields[-1] += char
            state = "plain"
    return [*records, fields] if text[record_start:].strip(" ") else records


def map_fields_by_position(fields: list[str]) -> dict:
    padded = fields + [""] * len(LEDGER_COLUMNS)
    return {name: field or None for name, field in zip(LEDGER_COLUMNS, padded)}


def exclude_hidden_files(files: dict[str, bytes]) -> dict[str, bytes]:
    return {name: content for name, content in files.items() if name[0] not in "_."}


def numbered_lines(content: bytes) -> list[tuple[int, bytes]]:
    """Return non-blank lines, including the header, with their 1-based line numbers."""
    lines = re.split(rb"\r\n|\r|\n", content.removeprefix(b"\xef\xbb\xbf"))
    return [
        (line_number, line)
        for line_number, line in enumerate(lines, 1)
        if line.strip(b" ")
    ]


def parse_ledger_row(file_name: str, line: bytes) -> dict:
    row = map_fields_by_position(parse_csv(line.decode("utf-8", "replace"))[0])
    amount = row["posted_total_amt"] or ""
    is_number = amount == "NaN" or DECIMAL_PATTERN.fullmatch(amount)
    return row | {
        "posted_total_amt": float(amount) if is_number else None,
        "source_file": file_name,
    }


def ledger_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        parse_ledger_row(name, line)
        for name, content in exclude_hidden_files(files).items()
        for _, line in numbered_lines(content)[1:]
    ]


def parse_typed_rows(files: dict[str, bytes]) -> list[dict]:
    rows = ledger_rows(
        {name: content for name, content in files.items() if name.endswith(".csv")}
    )
    return [
        row | {name: integer(row[name]) for name in ("deptid", "account")}
        for row in rows
    ]


def decode(content: bytes) -> tuple[str, list[list[str]]]:
    """Return a file's detected charset and parsed CSV records."""
    for charset, codec in (
        ("ascii", "ascii"),
        ("utf-8", "utf-8-sig"),
        ("windows-1250", "cp1250"),
    ):
        try:
            return charset, parse_csv(content.decode(codec))
        except UnicodeDecodeError:
            continue
    return "undecodable", []


def column_values(records: list[list[str]], index: int) -> list[str]:
    return [
        row[index]
        for row in records[1:]
        if index < len(row) and row[index] not in NULL_MARKERS
    ]


def inferred_type(values: list[str]) -> str:
    for type_name, pattern in (("bigint", BIGINT_PATTERN), ("double", DECIMAL_PATTERN)):
        if values and all(map(pattern.fullmatch, values)):
            return type_name
    return "string"


def integer(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def clean_integer(text: str | None) -> int | None:
    return integer(re.sub(r"\.0+\Z", "", text or "").strip(" "))


def round_to_cents(amount: float | None) -> Decimal | None:
    if amount is None or not math.isfinite(amount) or abs(amount) >= 1e15:
        return None
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def total(rows: list[dict]) -> Decimal:
    return sum(round_to_cents(row["posted_total_amt"]) or 0 for row in rows)


def is_served_year(year: int | None) -> bool:
    return year is not None and 2020 <= year <= 2050


def silver_row(row: dict) -> dict:
    quarter_match = re.search("QTR([0-9])", row["source_file"])
    cleaned = row | {
        "fiscal_year": clean_integer(row["fiscal_year"]),
        "accounting_period": clean_integer(row["accounting_period"]),
        "extracted_quarter": quarter_match[1] if quarter_match else "",
    }
    return {name: cleaned[name] for name in SILVER_SCHEMA.names}


def expected_silver_after_refresh(
    files: dict[str, bytes], existing_rows: list[dict]
) -> list[dict]:
    new_rows = [silver_row(row) for row in ledger_rows(files)]
    refreshed_years = {row["fiscal_year"] for row in new_rows}
    return new_rows + [
        row for row in existing_rows if row["fiscal_year"] not in refreshed_years
    ]


def entries(response: dict) -> list:
    try:
        resources = json.loads(response["body"])["result"]["resources"]
    except (TypeError, ValueError, KeyError):
        return []
    return (
        resources
        if response["http_status"] == 200 and isinstance(resources, list)
        else []
    )


def list_csv_resources(responses: list[dict]) -> list[dict]:
    """Return CSV resources in listing order, keeping only the last occurrence of each ID."""
    resources_by_id = {}
    for response in sorted(responses, key=lambda response: response["dataset_id"]):
        for entry in entries(response):
            if not isinstance(entry, dict) or entry.get("resource_id") is None:
                continue
            if (entry.get("url") or "").lower().endswith(".csv"):
                resources_by_id.pop(entry["resource_id"], None)
                resources_by_id[entry["resource_id"]] = entry
    return list(resources_by_id.values())


def landed(
    responses: list[dict], downloads: list[dict], state: list[dict]
) -> list[tuple]:
    """Return `(entry, content)` for each resource that should be ingested, in listing order."""
    last_modified_by_id = {item["resource_id"]: item["last_modified"] for item in state}
    content_by_url = {
        download["url"]: download["body"]
        for download in downloads
        if download["http_status"] == 200
    }
    return [
        (entry, content_by_url[entry["url"]])
        for entry in list_csv_resources(responses)
        if last_modified_by_id.get(entry["resource_id"], "absent")
        != entry.get("last_modified")
        and content_by_url.get(entry["url"]) is not None
        and entry.get("name") not in (None, "", ".", "..")
        and "/" not in entry["name"]
    ]


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def near(texts) -> list[tuple[str, str, int]]:
    """Return `(a, b, distance)` for all text pairs with `a < b` and Levenshtein distance <= 2."""
    # DuckDB computes edit distance over bytes, so map each character to a single byte first.
    translation_table = {
        ord(char): code for code, char in enumerate(set("".join(texts)), 1)
    }
    assert len(translation_table) < 128
    originals = {text.translate(translation_table): text for text in texts}
    pairs = duckdb.execute(
        "SELECT a, b, levenshtein(a, b) AS edits FROM unnest($1::TEXT[]) x(a) "
        "JOIN unnest($1::TEXT[]) y(b) ON a < b "
        "WHERE CASE WHEN abs(length(a) - length(b)) <= 2 THEN edits <= 2 END",
        [list(originals)],
    )
    return [
        (*sorted([originals[a], originals[b]]), distance)
        for a, b, distance in pairs.fetchall()
    ]


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to its component, given `(node, link_key)` pairs. None keys never match."""
    components = {node: {node} for node, _ in edges}
    for link_key, members in group_by(edges, lambda edge: edge[1]).items():
        if link_key is not None:
            merged = set().union(*(components[node] for node, _ in members))
            components.update(dict.fromkeys(merged, merged))
    return components
