"""Replace a table's files with staged ones, without losing data if interrupted.

New files are written under `_staging` inside the table's folder and then swapped in, and the old
ones move to `_replaced`. Readers ignore both, so the folder remains an ordinary table. Concurrent
writers to the same table are not supported.

An application only deletes files that it wrote. Its replaced and orphaned files are removed by its
next swap or by `vacuum_table`. Files from earlier applications are left for the storage owner to
expire.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from quarterbook.operators.file_tasks import run_file_tasks
from quarterbook.session import materialize, scratch_scope, get_shuffle_partitions
from quarterbook.sources.listing import list_visible_entries
from quarterbook.storage import Location, TaskFolder

# Above this many files per folder, moves run on the executors instead of the driver.
MAX_DIRECT_MOVES = 32

_STAGING, _REPLACED = "_staging", "_replaced"
_DECIDED, _DONE = "_decided.json", "_done.json"
_PARTITIONS, _VISIBLE = "[!_.]*=*", "[!_.]*"
# Each partition folder is swapped separately. All other entries form one more part with this name.
_UNPARTITIONED = "unpartitioned"
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class UnfinishedSwapError(RuntimeError):
    """Raised when a table is partially swapped and a read would miss rows."""


@dataclass
class _TrackedWrites:
    """This application's writes to one table. Spark includes the write ID in each file name."""

    runs: list[str] = field(default_factory=list)
    write_ids: set[str] = field(default_factory=set)


_writes_by_table: dict[str, _TrackedWrites] = defaultdict(_TrackedWrites)


@contextmanager
def staged_swap(
    spark: SparkSession, path: str, only: set[str] | None = None
) -> Iterator[str]:
    """Yield a staging folder whose contents replace those of `path` if the block succeeds.

    If `only` is given, existing partitions are kept unless they are listed in it or also staged.
    """
    table = Location(spark, path)
    if (table / "_spark_metadata").exists():
        raise ValueError(
            f"{table} belongs to a stream, whose log would not know the new files"
        )
    finish_interrupted_swaps(table)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging = table / f"{_STAGING}/{run_id}"
    tracked_writes = _writes_by_table[table.uri]
    tracked_writes.runs.append(run_id)
    yield staging.uri

    new_parts = staging.names(_PARTITIONS)
    tracked_writes.write_ids.add(
        _get_or_create_write_id(staging / new_parts[0] if new_parts else staging)
    )
    old_parts = table.names(_PARTITIONS)
    if only is None:
        new_parts.append(_UNPARTITIONED)
        old_parts += [_UNPARTITIONED] if table.count(_VISIBLE) > len(old_parts) else []
    else:
        old_parts = sorted(only.union(new_parts).intersection(old_parts))
    # Once the manifest is renamed into place, the swap is committed and any writer can complete it.
    temp_manifest = staging / f"{_DECIDED}.draft"
    temp_manifest.write_text(json.dumps([old_parts, new_parts]))
    temp_manifest.move_to(staging / _DECIDED)
    vacuum_table(table)


def finish_interrupted_swaps(table: Location) -> None:
    """Complete all committed swaps, ignoring uncommitted staging folders."""
    for run_id in _list_committed_runs(table):
        _swap(table, run_id)


def check_no_unfinished_swaps(table: Location) -> None:
    """Raise if a swap is pending. Readers must not complete it, as its writer may be active."""
    if _list_committed_runs(table):
        raise UnfinishedSwapError(
            f"{table} is being rewritten, or its writer stopped; wait for it, or run it again"
        )


def vacuum_table(table: Location) -> None:
    """Complete committed swaps, then delete this application's replaced and orphaned files.

    Live files are never deleted, so this is safe to interrupt and rerun.
    """
    finish_interrupted_swaps(table)
    tracked_writes = _writes_by_table[table.uri]
    for run_id in tracked_writes.runs:
        replaced = table / f"{_REPLACED}/{run_id}"
        for part in (replaced / name for name in replaced.names()):
            write_id = _get_or_create_write_id(part)
            if write_id in tracked_writes.write_ids and part.count(
                f"*{write_id}*"
            ) == part.count("*"):
                part.delete_own()
        if not replaced.names():
            replaced.delete_own()
        (table / f"{_STAGING}/{run_id}").delete_own()
    tracked_writes.runs.clear()


def _list_committed_runs(table: Location) -> list[str]:
    run_ids = (table / _STAGING).names()
    return [
        run_id
        for run_id in run_ids
        if (table / f"{_STAGING}/{run_id}/{_DECIDED}").exists()
    ]


def _get_or_create_write_id(folder: Location) -> str:
    """Return the write ID of any data file in `folder`, or a new ID that matches no file."""
    match = _WRITE_ID_PATTERN.search(folder.any_name("part-*") or "")
    return match[0] if match else str(uuid.uuid4())


def _swap(table: Location, run_id: str) -> None:
    staging = table / f"{_STAGING}/{run_id}"
    replaced = table / f"{_REPLACED}/{run_id}"
    old_parts, new_parts = json.loads((staging / _DECIDED).read_text())
    for part in sorted({*old_parts, *new_parts}):
        live, staged = (
            (table, staging)
            if part == _UNPARTITIONED
            else (table / part, staging / part)
        )
        is_atomic_rename = part != _UNPARTITIONED and table.renames_folders_at_once()
        move = _rename if is_atomic_rename else _move_entries
        # A retry must not mistake new files for old ones. An atomic rename needs no separate marker.
        backup_marker = (
            replaced / part
            if is_atomic_rename
            else staging / f"_vacated-{part.replace('=', '-')}"
        )
        if part in old_parts and not backup_marker.exists():
            move(live, replaced / part)
            if not is_atomic_rename:
                backup_marker.write_text("")
        if staged.exists():
            move(staged, live)
    (staging / _DECIDED).move_to(staging / _DONE)


def _rename(source: Location, target: Location) -> None:
    target.parent.make_folder()
    source.move_to(target)


def _move_entries(source: Location, target: Location) -> None:
    """Move all visible entries except partition folders. On an object store each move is a copy."""
    num_entries = source.count(_VISIBLE) - source.count(_PARTITIONS)
    target.make_folder()
    if num_entries <= MAX_DIRECT_MOVES:
        for name in sorted(
            set(source.names(_VISIBLE)).difference(source.names(_PARTITIONS))
        ):
            if source.renames_folders_at_once() or not (source / name).is_folder():
                (source / name).move_to(target / name)
            else:
                _move_entries(source / name, target / name)
        return
    with scratch_scope():
        entries_df = materialize(list_visible_entries(source.spark, source.uri))
        moves_df = entries_df.filter("NOT contains(name, '=')").repartition(
            get_shuffle_partitions(source.spark)
        )
        run_file_tasks(
            moves_df, _move_entry, moves_df.schema, source.uri, target.uri
        ).count()


def _move_entry(entry: dict, source: TaskFolder, target: TaskFolder) -> Iterable[dict]:
    name = entry["name"]
    if source.has(f".{name}.crc"):
        source.move_once(f".{name}.crc", target, f".{name}.crc")
    source.move_once(name, target, name)
    yield entry
