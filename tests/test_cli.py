from quarterbook.cli import EXIT_INCOMPLETE, main
from quarterbook.named_queries import all_queries
from quarterbook.plans.store import Store
from tests.support import (
    assert_same_rows,
    make_csv_file,
    line,
    make_catalog_and_portal,
    write_files,
)


def prepare_offline_args(spark, directory, files: dict[str, bytes]) -> list[str]:
    responses_df, portal = make_catalog_and_portal(spark, files)
    responses_df.write.parquet(f"{directory}/catalog")
    portal.answers.write.parquet(f"{directory}/portal")
    return [
        "--saved-catalog",
        f"{directory}/catalog",
        "--saved-portal",
        f"{directory}/portal",
    ]


def test_end_to_end_from_catalog_to_query_export(spark, tmp_path, capsys):
    store = Store(f"{tmp_path}/store")
    files = {
        "FY23_QTR1.csv": make_csv_file(line(1), line(2)),
        "FY23_QTR2.csv": make_csv_file(line(3)),
    }
    silver_args = ["--silver", store.silver]
    assert (
        main(
            [
                "refresh",
                "--store",
                store.root,
                *prepare_offline_args(spark, tmp_path, files),
            ]
        )
        == 0
    )
    assert main(["compact", *silver_args]) == 0
    assert (
        main(["quality", "--path", store.silver, "--pair", "account", "acctdescr"]) == 0
    )
    assert "empty_column" in capsys.readouterr().out

    query = "SELECT count(rowid) AS n FROM general_ledger WHERE fiscal_year = :year"
    sql_args = [
        "sql",
        query,
        "--set",
        "year",
        "2023",
        *silver_args,
        "--results",
        store.results,
    ]
    assert main([*sql_args, "--scan-limit", "10"]) == 1
    assert main(sql_args) == 0
    assert [
        path.read_text() for path in tmp_path.glob("store/query-results/*/*.csv")
    ] == ["n\n3\n"]
    spark.catalog.setCurrentDatabase("default")


def test_exit_code_reports_failed_resources(spark, tmp_path):
    store = Store(f"{tmp_path}/store")
    offline_args = prepare_offline_args(
        spark, tmp_path, {"../escape.csv": b"x", "fine.csv": make_csv_file(line())}
    )
    ingest_args = ["ingest", "--state", store.state, "--raw", store.raw, *offline_args]
    assert main([*ingest_args, "--dry-run"]) == 0
    assert not (tmp_path / "store").exists()
    assert main(ingest_args) == EXIT_INCOMPLETE


def test_commands_process_raw_directory(spark, tmp_path):
    files = {"a.csv": make_csv_file(line(1), line(2, fiscal_year="FY23"))}
    raw_args = ["--raw", write_files(tmp_path / "raw", files)]
    main(
        [
            "transform",
            *raw_args,
            "--silver",
            f"{tmp_path}/batch",
            "--manifest",
            f"{tmp_path}/list.txt",
        ]
    )
    main(["stream", *raw_args, "--silver", f"{tmp_path}/streamed"])
    main(["check-raw", *raw_args, "--reports", f"{tmp_path}/reports"])
    read_parquet = spark.read.parquet
    assert_same_rows(
        read_parquet(f"{tmp_path}/streamed"), read_parquet(f"{tmp_path}/batch")
    )
    quarantine_df = read_parquet(f"{tmp_path}/reports/quarantine").drop("line_text")
    assert_same_rows(quarantine_df, [("a.csv", 3, "bad_year")])

    archive_args = ["--archive", f"{tmp_path}/archive"]
    main(["load", *raw_args, *archive_args])
    main(
        [
            "query",
            "monetary_unit_sample",
            *archive_args,
            "--output",
            f"{tmp_path}/sample",
        ]
    )
    assert_same_rows(
        read_parquet(f"{tmp_path}/sample").select("line_no", "hits"), [(2, 200)]
    )


def test_named_queries_can_be_listed_and_exported(
    spark, awkward_archive, tmp_path, capsys
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "schema_profile",
            "--archive",
            awkward_archive,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 36
