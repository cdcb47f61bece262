from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from quarterbook.plans import maintenance
from quarterbook.schema import columns
from quarterbook.session import materialize, create_scratch_folder, scratch_scope
from quarterbook.sinks import swaps
from quarterbook.sinks.landing import unpack_files
from quarterbook.sinks.snapshots import SnapshotStore
from quarterbook.sinks.tables import (
    read_for_update,
    read_table,
    replace_partitions,
    replace_table,
)
from quarterbook.sources.archive import load
from quarterbook.sources.listing import list_objects
from quarterbook.storage import CHUNK_BYTES, Location
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    local,
    read_files,
    records,
)

SCHEMA = columns(value="string", year="integer")
OLD = [("old", None), ("old", 1), ("old", 2), ("old", 3)]
NEW = [("new", None), ("new", 1), ("new", 4)]


@pytest.fixture
def table(spark, tmp_path) -> str:
    """Write a partitioned table that simulates a previous Spark application's output."""
    spark.createDataFrame(OLD, SCHEMA).write.parquet(str(tmp_path), "append", "year")
    return str(tmp_path)


def test_partitions_are_replaced_added_emptied_or_kept(spark, table):
    original_files = list_data_files(table)
    result_df = replace_partitions(
        spark.createDataFrame(NEW, SCHEMA), table, "year", also=[2]
    )
    assert_same_rows(result_df, [*NEW, ("old", 3)])
    assert_same_rows(spark.read.parquet(table), result_df)
    assert {Path(name).name for name in original_files} < {
        p.name for p in Path(table).rglob("*.parquet")
    }


def test_replace_table_can_overwrite_its_source(spark, table):
    updated_df = spark.read.parquet(table).withColumn("value", lit("OLD"))
    assert_same_rows(
        replace_table(updated_df, table, "year"), [("OLD", year) for _, year in OLD]
    )


@pytest.mark.parametrize("move", range(1, 9))
def test_interrupted_swap_recovers_to_old_or_new_table(
    spark, table, stopped_at_move, move
):
    with stopped_at_move(move):
        replace_partitions(spark.createDataFrame(NEW, SCHEMA), table, "year", also=[2])
    if move > 1:
        with pytest.raises(swaps.UnfinishedSwapError):
            read_table(spark, table, SCHEMA)
    expected = OLD if move == 1 else [*NEW, ("old", 3)]
    assert_same_rows(read_for_update(spark, table, SCHEMA), expected)


def test_large_swaps_move_files_on_executors(spark, tmp_path, monkeypatch):
    driver_moves = []
    original_move_to = Location.move_to
    monkeypatch.setattr(
        Location, "move_to", lambda *args: driver_moves.append(original_move_to(*args))
    )
    for start in (0, 100):
        df = spark.range(start, start + 100, numPartitions=swaps.MAX_DIRECT_MOVES + 1)
        assert_same_rows(replace_table(df, str(tmp_path)), df)
    assert len(driver_moves) == 4
    assert len(list(tmp_path.rglob("*.parquet"))) == swaps.MAX_DIRECT_MOVES + 1


def test_partitions_are_swapped_without_atomic_folder_rename(spark, table, monkeypatch):
    monkeypatch.setattr(Location, "renames_folders_at_once", lambda _: False)
    result_df = replace_partitions(
        spark.createDataFrame(NEW, SCHEMA), table, "year", also=[2]
    )
    assert_same_rows(result_df, [*NEW, ("old", 3)])


def test_vacuum_deletes_only_replaced_files_from_current_application(spark, table):
    def list_parquet_files() -> set[str]:
        return {
            f"{path.parent.name}/{path.name}" for path in Path(table).rglob("*.parquet")
        }

    original_files = list_parquet_files()
    for _ in range(3):
        replace_partitions(spark.createDataFrame(NEW, SCHEMA), table, "year")
        assert original_files < list_parquet_files() and len(
            list_parquet_files()
        ) == len(OLD + NEW)
    (Path(table) / "year=1" / "_somebody's note").touch()
    replace_partitions(spark.createDataFrame(NEW, SCHEMA), table, "year")
    assert list(Path(table).rglob("_somebody's note"))


def test_crash_during_vacuum_loses_no_data(spark, tmp_path, monkeypatch):
    def simulate_crash(_):
        raise SimulatedCrash

    replace_table(spark.createDataFrame(OLD, SCHEMA), str(tmp_path), "year")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "delete_own", simulate_crash)
        replace_table(spark.createDataFrame(NEW, SCHEMA), str(tmp_path), "year")
    for _ in range(2):
        assert_same_rows(read_table(spark, str(tmp_path), SCHEMA), NEW)
        swaps.vacuum_table(Location(spark, str(tmp_path)))
        assert len(list(tmp_path.rglob("*.parquet"))) == len(NEW)


def test_failed_check_leaves_table_unchanged(spark, table):
    def fail_check(df):
        raise RuntimeError(f"{df.count()} rows")

    with pytest.raises(RuntimeError, match="3 rows"):
        replace_partitions(
            spark.createDataFrame(NEW, SCHEMA), table, "year", check=fail_check
        )
    assert_same_rows(read_for_update(spark, table, SCHEMA), OLD)


def test_replace_table_rejects_streaming_sink(spark, table):
    (Path(table) / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="belongs to a stream"):
        replace_table(spark.createDataFrame(NEW, SCHEMA), table, "year")


def test_snapshot_writes_are_idempotent_and_atomic(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path / "new"), SCHEMA)
    assert_same_rows(snapshots.latest(), [])
    snapshots.write(spark.createDataFrame(OLD, SCHEMA))
    for _ in range(2):
        snapshots.write(spark.createDataFrame(NEW, SCHEMA), version=1)
    failing_df = snapshots.latest().withColumn(
        "value", raise_error("midway").cast("string")
    )
    with pytest.raises(Exception, match="midway"):
        snapshots.write(failing_df)
    assert snapshots.versions() == [0, 1]
    assert_same_rows(snapshots.latest(), NEW)
    assert_same_rows(snapshots.latest(before=1), OLD)
    assert_same_rows(snapshots.history(), OLD + NEW)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        folder = local(create_scratch_folder(spark, "batch"))
        assert folder.is_dir()
    assert not folder.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "rows"
        )


@pytest.fixture
def fragmented(spark, sample_archive, tmp_path) -> str:
    df = load(spark, sample_archive, "silver_ledger").withColumn("extra", lit(1))
    df.repartition(6).write.parquet(str(tmp_path / "silver"), partitionBy="fiscal_year")
    return str(tmp_path / "silver")


def test_scan_sizes_match_files_on_disk(spark, fragmented, tmp_path):
    partition_stats = maintenance.scan_sizes(
        list_objects(spark, str(tmp_path))
    ).collect()
    file_sizes = [
        (Path(fragmented) / name).stat().st_size for name in list_data_files(fragmented)
    ]
    assert sum(row.file_count for row in partition_stats) == len(file_sizes)
    assert sum(row.total_bytes for row in partition_stats) == sum(file_sizes)


def test_compaction_meets_target_file_count_and_preserves_rows(spark, fragmented):
    expected_rows = records(spark.read.parquet(fragmented))
    partition_sizes = Counter()
    for name in list_data_files(fragmented):
        partition_sizes[Path(name).parent] += (Path(fragmented) / name).stat().st_size

    report = maintenance.compact(spark, fragmented, file_bytes=40_000).collect()

    file_counts = Counter(Path(name).parent for name in list_data_files(fragmented))
    assert all(
        1 <= file_counts[partition] <= -(-size // 40_000)
        for partition, size in partition_sizes.items()
    )
    assert max(file_counts.values()) > 1
    assert sum(row.files_after for row in report) == file_counts.total()
    assert_same_rows(
        spark.read.parquet(fragmented).select(*expected_rows[0]), expected_rows
    )


def test_compaction_of_empty_table_is_noop(spark, tmp_path):
    assert_same_rows(maintenance.compact(spark, str(tmp_path)), [])


def test_compaction_skips_already_compacted_partitions(spark, fragmented):
    maintenance.compact(spark, fragmented)
    compacted_files = list_data_files(fragmented)
    maintenance.compact(spark, fragmented)
    assert list_data_files(fragmented) == compacted_files


def test_compaction_recovers_from_crash(spark, fragmented, stopped_at_move):
    expected_rows = records(spark.read.parquet(fragmented))
    with stopped_at_move(5):
        maintenance.compact(spark, fragmented)
    assert {
        row.files_after for row in maintenance.compact(spark, fragmented).collect()
    } == {1}
    assert_same_rows(spark.read.parquet(fragmented), expected_rows)


def test_compaction_keeps_original_files_on_data_mismatch(
    spark, fragmented, monkeypatch
):
    def replace_with_corrupt_rows(df, *args, **kwargs):
        return replace_partitions(df.withColumn("rowid", lit("?")), *args, **kwargs)

    original_files = list_data_files(fragmented)
    monkeypatch.setattr(maintenance, "replace_partitions", replace_with_corrupt_rows)
    with pytest.raises(RuntimeError, match="would change"):
        maintenance.compact(spark, fragmented)
    assert list_data_files(fragmented) == original_files


def test_unpack_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    bodies = {
        "empty": b"",
        "exact": b"x" * CHUNK_BYTES,
        "large": bytes(range(251)) * 50_000,
    }
    bodies |= {f"small-{n}": bytes([n]) * 100_000 for n in range(100)}
    files_df = spark.createDataFrame(
        list(bodies.items()), "file_name string, body binary"
    ).coalesce(1)
    original_map_in_arrow = type(files_df).mapInArrow
    max_batch_bytes = 6 * CHUNK_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(batch.nbytes)
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_with_size_check)
    unpack_files(files_df, f"{tmp_path}/raw")
    assert read_files(tmp_path / "raw") == bodies
