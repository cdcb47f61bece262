"""Generate a small archive of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, conflicts and collisions are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from quarterbook.schema import LEDGER_COLUMNS
from tests import naive

BLANKS = [None, "", " ", "\t", "\N{NO-BREAK SPACE}\N{EM SPACE}"]
YEARS = ["2022", "2023", "2023.0", " 2024 ", "+2025.00", "02026", "2020", "2050"]
BAD_YEARS = [
    "2023.5",
    "2023.",
    "2023.0 ",
    "FY23",
    "2019",
    "2051",
    "2147483647",
    "99999999999",
]
PERIODS = [
    "1",
    "2.0",
    " 3",
    "07",
    "12",
    "12.00",
    "0",
    "998",
    "13",
    "-1.0",
    "1e1",
    "N/A",
    None,
]
AMOUNTS = [
    10.0,
    -10.0,
    25.5,
    -25.5,
    10.004,
    0.005,
    -0.005,
    1.005,
    9.995,
    0.0,
    731.2,
    64.0,
    8.25,
]
BAD_AMOUNTS = [None, float("nan"), float("inf"), -1e15, 999999999999999.0, 1e6, 1e300]
CODES = [
    "007",
    "7",
    " 7",
    "1_000",
    "1__0",
    "12.0",
    "14X",
    "N/A",
    "Unknown",
    "-3",
    "\N{SNOWMAN}",
]
NAMES = [
    "PARKS",
    "PARKS.",
    "Parks",
    "PARKS  DEPT",
    "PARK DEPT",
    'FUND "B", CAPITAL',
    " padded ",
    "two\nlines",
    "car\rriage",
    "back\\slash",
    "Škoda – Łódź",
    "Straße",
    "STRASSE 1",
    "\N{GRINNING FACE} PARKS",
    "\N{REPLACEMENT CHARACTER} PARKS",
]
FILES = [
    "A_FY23_QTR1.csv",
    "a_fy23_qtr2.csv",
    "B_FY24_QTR4.csv",
    "QTRx_QTR12.csv",
    "é annual.csv",
]
TIMES = [
    datetime(2022, 3, 1),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 9),
    datetime(2025, 6, 30),
]
RAW_NAMES = [
    "FY23_QTR1.csv",
    "FY23 QTR4.CSV",
    "fy24_qtr2 (final) [1].csv",
    "100%25 + more: FY22_QTR3.csv",
    "Łódź",
    "_hidden=1.csv",
    ".partial",
    *(f"GL_FY2{i % 7}_QTR{i % 5}_{i}.csv" for i in range(24)),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    ledger = [
        row
        for name in FILES
        for row in _random_file_rows(rng, name, rng.choice(TIMES), 150)
    ]
    extract_overrides = {
        "source_file": "extract.csv",
        "retrieved_at": TIMES[0],
        "pgmdescr": "LATE",
    }
    ledger += [{**row, "source_file": "copy.csv"} for row in ledger[:40]]
    ledger += [{**row, **extract_overrides} for row in ledger[:9]]
    silver = [
        naive.silver_row({**row, "source_file": "old_" + row["source_file"]})
        for row in ledger[::4]
    ]
    silver += [{**row, "fiscal_year": 2021} for row in silver[:20]]
    bodies = [_random_csv_file(rng) for _ in range(20)] + _EDGE_CASE_FILES
    return {
        "ledger_raw": ledger,
        "ledger_revisions": _random_revisions(rng, ledger),
        "silver_ledger": silver,
        "raw_files": [
            {"file_name": name, "modified_at": rng.choice(TIMES), "body": body}
            for name, body in [
                *zip(RAW_NAMES, bodies + bodies),
                *_MISLEADING_FILES.items(),
            ]
        ],
        "portal_files": [
            {
                "url": _resource_url(i),
                "http_status": rng.choice([200] * 9 + [404, None]),
                "body": rng.choice([*bodies, None]),
            }
            for i in range(36)
        ],
        "catalog_responses": [
            _random_catalog_response(rng, dataset_id, TIMES[-1])
            for dataset_id in range(14)
        ],
        "catalog_history": _add_duplicates(
            rng,
            [
                _random_catalog_response(
                    rng, dataset_id, TIMES[0] + timedelta(hours=10 * step)
                )
                for dataset_id in range(3)
                for step in range(8)
            ],
        ),
        "ingest_state": [_random_state_item(rng, i) for i in range(0, 60, 3)],
        "store_objects": [
            {"object_key": key, "size_bytes": size, "modified_at": TIMES[0]}
            for key, size in _OBJECT_SIZES.items()
        ],
    }


def _random_ledger_fields(rng: Random) -> dict:
    def sample_value(typical_values, edge_cases, edge_case_rate=0.15):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    row = {name: rng.choice(BLANKS) for name in LEDGER_COLUMNS}
    for name in ("agencyname", "funddescr", "classdescr", "deptdescr", "acctdescr"):
        row[name] = sample_value(NAMES, BLANKS)
    for name in ("agencynbr", "fund_code", "deptid"):
        row[name] = sample_value(["010"], ["020", "030", *CODES, *BLANKS], 0.2)
    for name in ("class_fld", "project_id", "activity"):
        row[name] = sample_value(CODES, BLANKS)
    return row | {
        "account": sample_value(["511000", "511000", "622000"], CODES + BLANKS),
        "ledger": sample_value(
            ["ACTUALS"], ["BUDGET", "BUDGET", "ENCUMBRANCE", "Actuals", None], 0.3
        ),
        "fiscal_year": sample_value(YEARS, BAD_YEARS + BLANKS),
        "accounting_period": rng.choice(PERIODS),
        "posted_total_amt": sample_value(AMOUNTS, BAD_AMOUNTS, 0.1),
        "projdescr": sample_value(BLANKS, NAMES, 0.01),
        "rowid": sample_value(
            [f"{prefix}{i}" for prefix in "Rr" for i in range(400)], BLANKS
        ),
    }


def _random_file_rows(
    rng: Random, file_name: str, retrieved_at: datetime, num_lines: int
) -> list[dict]:
    line_numbers = rng.sample(range(1, 2_000_000), num_lines)
    metadata = {"source_file": file_name, "retrieved_at": retrieved_at}
    return _add_duplicates(
        rng,
        [
            {**metadata, "line_no": n, **_random_ledger_fields(rng)}
            for n in line_numbers
        ],
    )


def _random_revisions(rng: Random, ledger: list[dict]) -> list[dict]:
    rows = _random_file_rows(rng, "new_FY25_QTR1.csv", TIMES[1], 30)
    for name in FILES[:4]:
        originals = list(
            {r["line_no"]: r for r in ledger if r["source_file"] == name}.values()
        )
        for retrieved_at in rng.sample(TIMES, 2):
            for i, row in enumerate(rng.sample(originals, 100)):
                updates = dict(
                    rng.sample(
                        list(_random_ledger_fields(rng).items()), rng.choice([0, 4])
                    )
                )
                line_no = row["line_no"] if i % 2 else -i
                rows.append(
                    {**row, **updates, "retrieved_at": retrieved_at, "line_no": line_no}
                )
    return _add_duplicates(rng, rows)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


_HEADER = ",".join(LEDGER_COLUMNS).upper()
_EDGE_CASE_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\n\r\n",
    _HEADER.encode(),
    b"<html>\n<body>Service unavailable</body>\n</html>\n",
    b"A,B\n1,undefined \x81 byte\n",
    b'\xef\xbb\xbf"A",B\n1,"cut off in \xc5\n',
]
# Plain-text files whose names make Spark decompress or skip them, and lines it drops or rejects.
UPLOAD_IN_PROGRESS = "FY23_QTR2.csv._COPYING_"
_MISLEADING_FILES = {
    "plain.csv.gz": b'  \nA,B\n\t\n\x1a\n1,"\n"a"b,"c" ,d"\n,,,2023\n',
    "plain.bz2": b"A,B\r" + b"1,2,3,2022\r" * 200,
    UPLOAD_IN_PROGRESS: b"A,B\n1,2,3,2024\n",
    "wide.csv": b"A,B\n" + b"," * 21_000 + b"\n",
}
_AMOUNT_TEXTS = [
    "1.50",
    "-2",
    " 3.25 ",
    "1.20E+03",
    ".5",
    "7.",
    "NaN",
    "",
    "1,234.50",
    "Inf",
    "1d",
]


def _random_csv_file(rng: Random) -> bytes:
    charset = rng.choice(["ascii", "utf-8", "utf-8-sig", "windows-1250"])
    quote_all = rng.random() < 0.3
    is_clean = rng.random() < 0.5

    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quoting = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"' if quote_all or needs_quoting else text
        )

    def generate_data_line() -> str:
        row = _random_ledger_fields(rng)
        row["posted_total_amt"] = rng.choice(_AMOUNT_TEXTS[: 8 if is_clean else None])
        num_fields = rng.choice([36] * 12 + [3, 35, 36 if is_clean else 38])
        return ",".join(
            map(
                format_field,
                ([row[name] for name in LEDGER_COLUMNS] + ["x", "y"])[:num_fields],
            )
        )

    header = rng.choice(
        [_HEADER] * 5
        + [_HEADER.lower().replace(",", ", "), _HEADER + ',"EXTRA, 1"', _HEADER[:-6]]
        + [
            _HEADER.replace("LEDGER,FISCAL_YEAR", "FISCAL_YEAR,BOOK"),
            ",,,2023" + "," * 32,
        ]
    )
    lines = [
        rng.choice([generate_data_line()] * 12 + ["", "  ", header]) for _ in range(20)
    ]
    line_ending = rng.choice(["\n", "\n", "\r\n", "\r"])
    text = line_ending.join([*rng.choice([[], [""]]), header, *lines]) + rng.choice(
        [line_ending, ""]
    )
    return text.encode(charset, errors="ignore")


def _resource_url(resource_index: int) -> str:
    return f"https://portal.example/{resource_index}.{'CSV' if resource_index % 7 == 0 else 'csv'}"


def _random_catalog_entry(rng: Random, resource_index: int) -> dict:
    entry = {
        "resource_id": f"id-{resource_index}",
        "name": rng.choice(
            [*RAW_NAMES, "new.csv", "../up.csv", "a/b.csv", "", ".", "..", None]
        ),
        "url": rng.choice(
            [_resource_url(rng.randrange(40))] * 9 + [_resource_url(1) + "?dl=1", None]
        ),
        "last_modified": rng.choice(
            ["2024-01-01T00:00:00", "2024-01-01T00:00:00.000", None]
        ),
        "extras": {"url": "nested.csv", "sizes": [1, 2.5, None], "note": 'say "é"\n'},
    }
    return {key: value for key, value in entry.items() if rng.random() > 0.04}


def _random_catalog_response(
    rng: Random, dataset_id: int, fetched_at: datetime
) -> dict:
    entries = [
        _random_catalog_entry(rng, rng.randrange(60))
        for _ in range(rng.choice([0, 6, 9, 14]))
    ]
    body = json.dumps(
        {"result": {"resources": entries + rng.choice([[], [None, 3, "x"]])}}
    )
    malformed_bodies = [None, "<html>", body[:-2], body + " more"]
    malformed_bodies += [f"[{body}]", '{"result": {"resources": {}}}']
    return {
        "dataset_id": dataset_id,
        "fetched_at": fetched_at,
        "http_status": rng.choice([200] * 12 + [503, None]),
        "body": rng.choice([body] * 20 + malformed_bodies),
    }


def _random_state_item(rng: Random, resource_index: int) -> dict:
    entry = _random_catalog_entry(rng, resource_index)
    return {
        "resource_id": f"id-{resource_index}",
        "resource_name": entry.get("name"),
        "url": entry.get("url"),
        "last_modified": entry.get("last_modified"),
        "attributes": json.dumps(entry),
        "retrieved_at": "2024-02-15T06:00:00+00:00",
    }


_OBJECT_SIZES = {
    "silver/FISCAL_YEAR=2023/a.parquet": 2**30,
    "silver/FISCAL_YEAR=02023/empty.parquet": 0,
    "silver/FISCAL_YEAR=2019/a.parquet": 2**30 - 2**27 + 1,
    "silver/FISCAL_YEAR=2019/b.parquet": 2**27,
    "silver/FISCAL_YEAR=2019/_b.parquet": 5,
    "silver/FISCAL_YEAR=2019/.parquet": 5,
    "silver/FISCAL_YEAR=2019/deeper/c.parquet": 5,
    "silver/fiscal_year=2019/d.parquet": 5,
    "silver/FISCAL_YEAR=2023.0/a.parquet": 7,
    "silver/FISCAL_YEAR=99999999999/a.parquet": 7,
    "silver/FISCAL_YEAR=__HIVE_DEFAULT_PARTITION__/a.parquet": 7,
    "old/silver/FISCAL_YEAR=2023/a.parquet": 9,
}
