from collections import Counter

import pytest
from pyspark.sql.functions import lit

from quarterbook.dimensions import queries, star
from quarterbook.schema import DIMENSION_PAIRS
from quarterbook.sources.archive import load
from tests import naive
from tests.support import assert_same_rows, frame, line, read_rows


def blank_to_none(text: str | None) -> str | None:
    return text if text and text.strip() else None


def test_similar_descriptions(spark, archive):
    rows, expected = read_rows(archive), []
    for _, desc_col in DIMENSION_PAIRS:
        counts = Counter(
            " ".join(row[desc_col].upper().split())
            for row in rows
            if blank_to_none(row[desc_col])
        )
        expected += [
            (desc_col, a, b, distance, counts[a], counts[b])
            for a, b, distance in naive.near(counts)
        ]
    assert_same_rows(queries.similar_descriptions(spark, archive), expected)


def test_code_identity_clusters(spark, archive):
    expected = []
    for code_col, desc_col in (("agencynbr", "agencyname"), ("deptid", "deptdescr")):
        edges = {
            (
                row[code_col],
                "".join(filter(str.isalnum, (row[desc_col] or "").upper())) or None,
            )
            for row in read_rows(archive)
            if (row[code_col] or "").isdigit()
        }
        components = naive.connected_components(list(edges))
        expected += [
            (code_col, code, min(component), len(component))
            for code, component in components.items()
        ]
    assert_same_rows(queries.code_identity_clusters(spark, archive), expected)


def test_star_schema_dimension_members(spark, archive):
    ledger_rows, expected = read_rows(archive), []
    for code_col, desc_col in DIMENSION_PAIRS:
        for code, rows in naive.group_by(
            ledger_rows, lambda row, code_col=code_col: blank_to_none(row[code_col])
        ).items():
            desc_counts = Counter(
                row[desc_col] for row in rows if code and blank_to_none(row[desc_col])
            )
            description = max(sorted(desc_counts), key=desc_counts.get, default=None)
            expected.append((code_col, code, description, len(rows), naive.total(rows)))
    members_df = queries.build_star_schema(spark, archive)
    assert_same_rows(members_df.drop("member_key"), expected)
    assert members_df.select("code_column", "member_key").distinct().count() == len(
        expected
    )


def test_joining_facts_to_dimensions_reconstructs_ledger(
    spark, awkward_archive, tmp_path
):
    star.build_star(load(spark, awkward_archive), str(tmp_path))
    fact_df = spark.read.parquet(f"{tmp_path}/fact_ledger")
    assert not {desc_col for _, desc_col in DIMENSION_PAIRS} & set(fact_df.columns)
    for code_col, dim_name in star.DIMENSION_NAMES.items():
        dim_df = spark.read.parquet(f"{tmp_path}/dim_{dim_name}").select(
            "member_key", "code"
        )
        fact_df = fact_df.join(
            dim_df.toDF(f"{dim_name}_key", code_col), f"{dim_name}_key"
        ).drop(f"{dim_name}_key")
    rows = read_rows(awkward_archive)
    assert_same_rows(
        fact_df,
        [r | {c: blank_to_none(r[c]) for c in star.DIMENSION_NAMES} for r in rows],
    )


def test_surrogate_key_collision_retries_with_new_seed(spark, tmp_path, monkeypatch):
    original_key = star._key
    monkeypatch.setattr(
        star, "_key", lambda code, seed: original_key(code if seed else lit("x"), seed)
    )
    members_df = star.build_star(
        frame(spark, [line(1), line(2, account="2")]), str(tmp_path)
    )
    assert (
        members_df.filter("code_column = 'account'")
        .select("member_key")
        .distinct()
        .count()
        == 2
    )


def test_missing_dimension_member_blocks_publishing(spark, tmp_path, monkeypatch):
    original_members = star._members
    monkeypatch.setattr(
        star,
        "_members",
        lambda ledger_df: original_members(ledger_df).filter("code IS NULL"),
    )
    with pytest.raises(RuntimeError, match="exactly one member"):
        star.build_star(frame(spark, [line()]), str(tmp_path))
    assert not (tmp_path / "fact_ledger").exists()
