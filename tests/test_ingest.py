import io
import json
from pathlib import Path
from urllib.error import HTTPError
from urllib.request import urlopen

import pytest

from quarterbook.named_queries import result_sql
from quarterbook.plans import ingest as job
from quarterbook.plans import queries
from quarterbook.plans.ingest import ingest, open_state
from quarterbook.plans.restore import load_archived_publisher, restore_store
from quarterbook.plans.store import Store
from quarterbook.sinks.landing import land_files
from quarterbook.sources.portal import WebClient, WebPortal
from quarterbook.storage import Location
from tests import naive
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_catalog_and_portal,
    raw_files,
    read_files,
    read_rows,
    records,
    run_sql,
    write_files,
)

RUN_TIME = "2026-05-15T06:00:00+00:00"


def expected_store_contents(archive: str) -> tuple[dict, dict]:
    """Return the expected raw files and state after one uninterrupted ingest."""
    state_rows = read_rows(archive, "ingest_state")
    files = raw_files(archive)
    state = {row["resource_id"]: parsed(row) for row in state_rows}
    responses = read_rows(archive, "catalog_responses")
    portal_files = read_rows(archive, "portal_files")
    for entry, body in naive.landed(responses, portal_files, state_rows):
        files[entry["name"]] = body
        state[entry["resource_id"]] = {
            "resource_id": entry["resource_id"],
            "resource_name": entry["name"],
            "url": entry["url"],
            "last_modified": entry.get("last_modified"),
            "attributes": entry,
            "retrieved_at": RUN_TIME,
        }
    return files, state


def read_store_contents(spark, store: Store) -> tuple[dict, dict]:
    state_rows = records(open_state(spark, store.state).latest())
    assert len({row["resource_id"] for row in state_rows}) == len(state_rows)
    return read_files(store.raw), {
        row["resource_id"]: parsed(row) for row in state_rows
    }


def parsed(state_row: dict) -> dict:
    return state_row | {"attributes": json.loads(state_row["attributes"] or "null")}


def test_ingest_lands_files_and_updates_state_idempotently(spark, archive):
    store = restore_store(spark, archive, raw=True, state=True)
    publisher = load_archived_publisher(spark, archive)
    report = ingest(*publisher, store.state, store.raw, RUN_TIME)
    assert read_store_contents(spark, store) == expected_store_contents(archive)
    assert (
        report.new_count + report.updated_count + report.unchanged_count
        == report.total_count
    )

    rerun_report = ingest(*publisher, store.state, store.raw)
    assert rerun_report.outcomes.filter("outcome = 'landed'").isEmpty()
    assert rerun_report.failed_count == report.failed_count
    assert read_store_contents(spark, store) == expected_store_contents(archive)


def land_some_then_stop(copies, incoming, folder):
    land_files(copies.limit(3), incoming, folder)
    raise SimulatedCrash


def stop(*_):
    raise SimulatedCrash


@pytest.mark.parametrize(
    "owner, step, replacement",
    [
        (job, "land_files", stop),
        (job, "land_files", land_some_then_stop),
        (job, "upsert_state", stop),
        (Location, "write_text", stop),
    ],
    ids=["after downloading", "while landing", "before recording", "while recording"],
)
def test_restart_after_crash_matches_uninterrupted_run(
    spark, awkward_archive, monkeypatch, owner, step, replacement
):
    store = restore_store(spark, awkward_archive, raw=True, state=True)
    publisher = load_archived_publisher(spark, awkward_archive)
    old_files, old_state = read_store_contents(spark, store)
    new_files, new_state = expected_store_contents(awkward_archive)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, replacement)
        ingest(*publisher, store.state, store.raw, RUN_TIME)
    files, state = read_store_contents(spark, store)
    assert state == old_state
    assert all(
        body in (old_files.get(name), new_files[name]) for name, body in files.items()
    )

    ingest(*publisher, store.state, store.raw, RUN_TIME)
    assert read_store_contents(spark, store) == (new_files, new_state)


def test_land_files_is_idempotent_on_task_retry(spark, tmp_path):
    incoming_dir = write_files(tmp_path / "incoming", {"copy": b"new"})
    raw_dir = write_files(tmp_path / "raw", {"a.csv": b"old"})
    staged_df = spark.createDataFrame(
        [("copy", "a.csv")], "copy_name string, file_name string"
    )
    land_files(staged_df, incoming_dir, raw_dir)
    land_files(staged_df, incoming_dir, raw_dir)
    assert read_files(raw_dir) == {"a.csv": b"new"}


def test_rejects_state_path_inside_raw_directory(spark, awkward_archive, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        ingest(
            *load_archived_publisher(spark, awkward_archive),
            f"{tmp_path}/state",
            str(tmp_path),
        )


def unreliable_open(url: str, timeout: float):
    """Open local files, simulating HTTP 503 for busy.csv and a truncated response for cut.csv."""
    if url.endswith("busy.csv"):
        raise HTTPError(url, 503, "Service Unavailable", {}, None)
    if url.endswith("cut.csv"):
        response = io.BytesIO(b"half")
        response.headers = {"Content-Length": "8"}
        return response
    return urlopen(url, timeout=timeout)


def publish(folder: Path, file_names: list[str]) -> str:
    site_dir = write_files(folder, {"good file.csv": b"a,b\r\n\x8a\n"})
    entries = [
        {"resource_id": n, "name": n, "url": f"file://{site_dir}/{n}"}
        for n in file_names
    ]
    (folder / "catalog.json").write_text(json.dumps({"result": {"resources": entries}}))
    return f"file://{site_dir}/catalog.json"


def test_failed_downloads_are_reported_without_changing_files_or_state(
    spark, tmp_path, stored_report
):
    catalog_url = publish(
        tmp_path / "site", ["good file.csv", "busy.csv", "cut.csv", "gone.csv"]
    )
    store = Store(str(tmp_path / "my store"))
    write_files(Path(store.raw), {"cut.csv": b"earlier version"})
    portal = WebPortal(WebClient(schemes=("file",), opener=unreliable_open))

    responses_df = portal.catalog(
        spark, [catalog_url, "file:///busy.csv", "file:///nowhere"]
    )
    report = ingest(responses_df, portal, store.state, store.raw)

    assert [row.http_status for row in sorted(responses_df.collect())] == [
        200,
        503,
        None,
    ]
    assert (report.new_count, report.failed_count, report.rejected_responses) == (
        4,
        3,
        2,
    )
    files, state = read_store_contents(spark, store)
    assert files == {"good file.csv": b"a,b\r\n\x8a\n", "cut.csv": b"earlier version"}
    assert list(state) == ["good file.csv"]
    errors = dict(
        stored_report("failed_resources").select("resource_id", "error").collect()
    )
    assert len(errors) == 3 and "ended after 4 of 8 bytes" in errors["cut.csv"]


def test_local_file_urls_in_catalog_are_rejected_by_default(spark, tmp_path):
    catalog_url = publish(tmp_path / "site", ["good file.csv"])
    responses_df = WebPortal(WebClient(schemes=("file",))).catalog(spark, [catalog_url])
    store = Store(str(tmp_path / "store"))
    assert ingest(responses_df, WebPortal(), store.state, store.raw).failed_count == 1
    assert read_files(store.raw) == {}


def test_report_includes_every_failed_resource(spark, tmp_path, stored_report):
    files = {f"../{i}.csv": b"A" for i in range(25)}
    store = Store(str(tmp_path))
    assert (
        ingest(
            *make_catalog_and_portal(spark, files), store.state, store.raw
        ).failed_count
        == 25
    )
    assert_same_rows(
        stored_report("failed_resources").select("resource_name"), zip(files)
    )


def test_ingest_problem_report(spark, archive):
    datasets = run_sql(result_sql(queries.change_summary), archive).to_pylist()
    expected = [
        ("catalog", str(row["dataset_id"]), None, row["response_status"])
        for row in datasets
    ]

    tables = [
        read_rows(archive, name)
        for name in ("catalog_responses", "portal_files", "ingest_state")
    ]
    resource_id_by_file = {
        entry["name"]: entry["resource_id"] for entry, _ in naive.landed(*tables)
    }
    response_by_url = {
        row["url"]: (row["http_status"], row["body"]) for row in tables[1]
    }
    for row in run_sql(result_sql(queries.classify_changes), archive).to_pylist():
        name, (status, body) = row["resource_name"], response_by_url.get(
            row["url"], (None, None)
        )
        reasons = {
            "bad_name": name in (None, "", ".", "..") or "/" in name,
            "no_answer": status is None,
            "http_error": status != 200,
            "no_body": body is None,
            "overwritten": resource_id_by_file.get(name) != row["resource_id"],
        }
        if row["change_status"] != "unchanged":
            expected.append(
                (
                    "fetch",
                    row["resource_id"],
                    name,
                    next(filter(reasons.get, reasons), "ok"),
                )
            )

    for name, body in expected_store_contents(archive)[0].items():
        charset, rows = naive.decode(body)
        reasons = {
            "hidden": name[0] in "_.",
            "undecodable": charset == "undecodable",
            "no_records": not rows[1:],
        }
        expected.append(("read", name, name, next(filter(reasons.get, reasons), "ok")))
    assert_same_rows(
        queries.ingest_problem_report(spark, archive),
        [row for row in expected if row[3] != "ok"],
    )
