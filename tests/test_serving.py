import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.plans import serving
from quarterbook.session import create_scratch_folder
from quarterbook.sinks.exports import export_csv
from quarterbook.sinks.swaps import UnfinishedSwapError
from quarterbook.sinks.tables import replace_partitions, replace_table
from tests.support import assert_same_rows, list_data_files, frame


def make_years_df(spark, *years):
    return frame(
        spark, [{"fiscal_year": year, "rowid": "R"} for year in years], "silver_ledger"
    )


@pytest.fixture
def silver(spark, tmp_path) -> str:
    path = str(tmp_path / "it's silver")
    replace_table(
        make_years_df(spark, None, 2019, 2020, 2021, 2050, 2051), path, "fiscal_year"
    )
    return path


@pytest.fixture
def database() -> str:
    return f"db_{uuid.uuid4().hex}"


def stored_bytes(silver: str, *years: int) -> int:
    files = (
        path for year in years for path in Path(silver).glob(f"*={year}/*.parquet")
    )
    return sum(path.stat().st_size for path in files)


def column_bytes(silver: str, column: str, *years: int) -> int:
    sql = "SELECT sum(total_compressed_size) FROM parquet_metadata(?) WHERE path_in_schema LIKE ?"
    return sum(
        duckdb.execute(sql, [f"{silver}/*={year}/*.parquet", column]).fetchone()[0]
        for year in years
    )


def test_read_years_prunes_other_partitions(spark, silver):
    df = serving.read_years(spark, silver, 2019, 2020)
    for name in list_data_files(silver):
        if not name.startswith("fiscal_year=2020"):
            (Path(silver) / name).write_bytes(b"spoiled on purpose")
    assert_same_rows(df.select("fiscal_year", "rowid"), [(2020, "R")])


def test_publish_table_syncs_served_year_partitions(spark, silver, database):
    table = serving.publish_table(spark, silver, database)
    assert_same_rows(
        spark.table(table).select("fiscal_year"), [(2020,), (2021,), (2050,)]
    )

    replace_partitions(
        make_years_df(spark, 2020, 2020, 2030), silver, "fiscal_year", also=[2050]
    )
    assert serving.publish_table(spark, silver, database) == table
    assert_same_rows(
        spark.table(table).select("fiscal_year"), [(2020,), (2020,), (2021,), (2030,)]
    )

    files = list_data_files(silver)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"DROP DATABASE {database}")
    assert list_data_files(silver) == files


def test_publish_table_rejects_existing_managed_table(spark, silver, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(1).write.saveAsTable(f"{database}.general_ledger")
    with pytest.raises(ValueError, match="not an external table"):
        serving.publish_table(spark, silver, database)


def test_scan_size_counts_every_scan_after_pruning(spark, silver, database):
    table = serving.publish_table(spark, silver, database)
    year_query = f"SELECT rowid FROM {table} WHERE fiscal_year = "
    cases = {
        f"SELECT * FROM {table}": (2020, 2021, 2050),
        f"{year_query} 2021": (2021,),
        f"{year_query} 2019": (),
        f"{year_query} 2020 UNION ALL {year_query} 2050": (2020, 2050),
        f"SELECT (SELECT max(rowid) FROM ({year_query} 2021))": (2021,),
        f"{year_query} 2020 AND rowid IN ({year_query} 2021)": (2020, 2021),
    }
    for sql, years in cases.items():
        assert serving.file_bytes(spark.sql(sql)) == stored_bytes(silver, *years), sql
        column = "%" if "*" in sql else "rowid"
        assert serving.scan_bytes(spark.sql(sql)) == column_bytes(
            silver, column, *years
        ), sql


def test_scan_limit_accounts_for_column_pruning(spark, silver, database, tmp_path):
    table = serving.publish_table(spark, silver, database)
    limit = column_bytes(silver, "rowid", 2020, 2021, 2050)
    for expr in ("rowid", "count(*)"):
        serving.run_query(
            spark, f"SELECT {expr} FROM {table}", str(tmp_path), scan_limit=limit
        )
    with pytest.raises(serving.QueryRejectedError, match="fewer columns"):
        serving.run_query(
            spark, f"SELECT * FROM {table}", str(tmp_path), scan_limit=limit
        )


@pytest.mark.parametrize("move", range(2, 7))
def test_table_with_unfinished_swap_is_not_served(
    spark, silver, database, stopped_at_move, move
):
    with stopped_at_move(move):
        replace_partitions(make_years_df(spark, 2020, 2021), silver, "fiscal_year")
    with pytest.raises(UnfinishedSwapError):
        serving.read_years(spark, silver, 2020, 2021)
    with pytest.raises(UnfinishedSwapError):
        serving.publish_table(spark, silver, database)


def test_query_over_scan_limit_is_rejected_before_execution(
    spark, silver, database, tmp_path
):
    table = serving.publish_table(spark, silver, database)
    sql = f"SELECT rowid FROM {table} WHERE fiscal_year > :y;"
    results_dir = tmp_path / "results"
    limit = column_bytes(silver, "rowid", 2050)
    with pytest.raises(serving.QueryRejectedError, match="would scan"):
        serving.run_query(spark, sql, str(results_dir), {"y": 2020}, limit)
    assert not results_dir.exists()

    result = serving.run_query(spark, sql, str(results_dir), {"y": 2021}, limit)
    assert [path.read_text() for path in Path(result.path).glob("*.csv")] == [
        "rowid\nR\n"
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE {}",
        "USE default",
        "RESET",
        "WITH t AS (SELECT * FROM {0}) INSERT INTO {0} SELECT * FROM t",
        "SELECT 1; DROP TABLE {}",
        "EXECUTE IMMEDIATE 'DROP TABLE {}'",
    ],
)
def test_non_query_statements_are_rejected(
    spark, silver, database, tmp_path, statement
):
    table = serving.publish_table(spark, silver, database)
    with pytest.raises(serving.QueryRejectedError):
        serving.run_query(spark, statement.format(table), str(tmp_path))
    assert spark.table(table).count() == 3


def test_parameter_binding_prevents_sql_injection(spark, tmp_path):
    payload = "x' OR 1=1 --"
    result = serving.run_query(
        spark, "SELECT :v AS v -- note", str(tmp_path), {"v": payload}
    )
    assert_same_rows(result.rows, [(payload,)])


def test_export_supports_arbitrary_result_schemas(spark, tmp_path):
    sql = "SELECT 1 AS n, 2 AS N, array(1.5) AS `a.b`, timestamp_ntz'2024-01-02 03:04:05.678901' t"
    df = serving.run_query(spark, sql, str(tmp_path)).rows
    assert df.columns == ["n", "N_2", "a.b", "t"]
    assert_same_rows(df, [(1, 2, "[1.5]", datetime(2024, 1, 2, 3, 4, 5, 678901))])


TEXTS = st.none() | st.text('a ,"\\\r\n\té#', max_size=5)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=100, max_size=200))
def test_csv_export_round_trip_is_lossless(spark, values):
    df = spark.createDataFrame(values, "a string, b string")
    assert_same_rows(export_csv(df, create_scratch_folder(spark, "export")), values)


def test_single_column_export_preserves_null_and_blank_rows(spark, tmp_path):
    values = [(None,), ("",), (" ",), ("x",), (None,), (r"\N",), (r"\\N",)]
    assert_same_rows(
        export_csv(spark.createDataFrame(values, "a string"), str(tmp_path)), values
    )
    assert {path.read_text().split("\n")[0] for path in tmp_path.glob("*.csv")} == {"a"}
