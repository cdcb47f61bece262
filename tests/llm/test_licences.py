import hashlib
import textwrap
from pathlib import Path

import pytest

from quarterbook.llm.licence_texts import (
    FULL_TEXT_DIGESTS,
    FULL_TEXTS,
    RIGHTS_RESERVED,
    TERMS_DIGESTS,
)
from quarterbook.llm.licences import read_catalogue, scan_licences
from tests.llm.corpora import EDGE_CASE_ROWS, table
from tests.support import physical_plan, records, write_files

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def read_system_licence(licence: str) -> str:
    names = [licence, licence.removesuffix(".0"), licence.removesuffix("-1.0-Perl")]
    for path in (SYSTEM_LICENCES / name for name in names):
        if path.exists():
            return path.read_text()
    pytest.skip(f"this system has no copy of {licence}")


def run_licence_scan(spark, texts: list[str], catalogue=None) -> list[tuple]:
    result_df = scan_licences(table(spark, list(enumerate(texts))), catalogue).orderBy(
        "doc_id"
    )
    return [(row["licence"], row["notices"]) for row in records(result_df)]


def test_digest_ignores_only_cosmetic_changes(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictitious.
    equivalent = {
        f"MIT License\n\nCopyright (c) 2021 A. Nobody\n\n{mit}".replace(
            "\n", "\r\n"
        ): "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 37), " * "): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        mit.replace("above copyright", "above\ncopyright"): "MIT",
        f"© 1999 Example Ltd\nAll rights reserved.\n{bsd}": "BSD-3-Clause",
        bsd.replace("HOLDER", "OWNER"): "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) "): "BSD-3-Clause",
        **{text: licence for licence, text in FULL_TEXTS.items()},
    }
    altered = [
        mit.replace("free of charge", "for a fee"),
        mit + " Not for evil.",
        mit[:-40],
    ]
    expected = [(licence, [licence]) for licence in equivalent.values()] + [
        (None, [])
    ] * len(altered)
    assert run_licence_scan(spark, [*equivalent, *altered]) == expected


def test_matches_long_licences_with_and_without_appendix(spark):
    end_marker = "END OF TERMS AND CONDITIONS"
    apache = read_system_licence("Apache-2.0")
    placeholder = "[yyyy] [name of copyright owner]"
    expected = {
        **{read_system_licence(licence): licence for licence in FULL_TEXT_DIGESTS},
        **{
            read_system_licence(licence).partition(end_marker)[0] + end_marker: licence
            for licence in TERMS_DIGESTS
        },
        # The copyright holder and the altered terms are fictitious.
        apache.replace(placeholder, "2021 A. Nobody"): "Apache-2.0",
        apache.replace(placeholder, "{yyyy} {name of copyright owner}"): "Apache-2.0",
        apache.replace("irrevocable", "revocable"): None,
    }
    assert [licence for licence, _ in run_licence_scan(spark, list(expected))] == list(
        expected.values()
    )


def test_detects_notices_in_lines_and_paragraphs(spark):
    texts = [
        "Some prose.\nReleased under the MIT licence!\nAll rights reserved.\nMore prose.",
        f"{FULL_TEXTS['MPL-2.0']}\n\nint main() {{}}",
        "This is not released under the MIT License.",
    ]
    assert run_licence_scan(spark, texts) == [
        (None, [RIGHTS_RESERVED, "MIT"]),
        (None, ["MPL-2.0"]),
        (None, []),
    ]


def test_custom_catalogue_breaks_ties_with_broadcast_disabled(
    spark, tmp_path, no_broadcasts
):
    files = {
        "B.txt": b"Do as you like.",
        "A.txt": b"do as you like",
        "Blank.txt": b"...",
    }
    catalogue = read_catalogue(spark, write_files(tmp_path, files))
    assert run_licence_scan(spark, ["DO AS\nYOU LIKE", ""], catalogue) == [
        ("A", ["A", "B"]),
        (None, []),
    ]


def test_handles_edge_case_rows(spark):
    result_df = scan_licences(table(spark, EDGE_CASE_ROWS, clashing=True))
    assert "Python" not in physical_plan(result_df)
    normalized = {
        (doc_id, "".join(filter(str.isalnum, (text or "").lower())))
        for doc_id, text in EDGE_CASE_ROWS
    }
    expected = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in normalized
    }
    actual = records(result_df)
    assert len(actual) == len(expected)
    assert {(row["doc_id"], row["digest"]) for row in actual} == expected
    assert not any(row["licence"] or row["notices"] for row in actual)


def test_empty_table(spark):
    assert run_licence_scan(spark, []) == []
