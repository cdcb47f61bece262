"""Remove near-duplicates of earlier lines in a corpus using an exact similarity join.

Lines with identical token sets are deduplicated first. The rest are bucketed by prefix token. One
earlier match is enough to mark a line as a duplicate, so each line is first compared only with its
best candidate, which removes large near-duplicate clusters in linear time. Lines that remain
unmatched are then compared with all their candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quarterbook.llm.arrays import mix64, concat_ranges, run_offsets
from quarterbook.llm.frames import (
    chunks,
    count_hash_slots,
    first_occurrences,
    document_identity,
    map_groups,
    broadcast_with_classes,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.set_filters import (
    SUMMARY_SCHEMA,
    are_similar,
    summarize_lines,
    filter_candidate_pairs,
    tokenize,
)
from quarterbook.llm.tiles import assign_tiles
from quarterbook.llm.words import unflatten_bytes, flat_bytes
from quarterbook.operators.lookup import LookupTable, lookup
from quarterbook.session import (
    use_default_settings,
    keeping_only_result,
    materialize,
    get_shuffle_partitions,
    cap_size_settings,
)

_TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ENTRY_SCHEMA = "node long, size int, low long, high long, place int"
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["tile", "node", "size", "low", "high", "place"],
        "formats": ["<i8", "<i8", "<i4", "<i8", "<i8", "<i4"],
    }
)
# Text chunk size, small enough for the derived arrays to fit in the CPU cache.
_TEXT_BYTES = 1 << 18
# Approximate number of entries per buffer flush and per shard.
_SHARD_ENTRIES = 1 << 17
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
# Hashes are unique, so Parquet would build dictionaries only to fall back to plain encoding.
_NO_PARQUET_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}


def dedupe_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Remove near-duplicate lines from `text`, and add `n_lines` (original count) and `n_removed`.

    Texts are split on line feeds. A line's tokens are its distinct lowercased runs of letters,
    digits and non-ASCII characters. A line is removed if its Jaccard similarity to any earlier
    line, removed or not, meets the threshold; see `first_lines` for the options. Documents are
    ordered by key, nulls last, with ties broken by a hash of the text.

    Lines without tokens are always kept, so null and empty texts are unchanged. Lines and texts
    are never truncated. All rows are preserved; rows with the same key and text are treated as one
    document and get the same result. Existing `n_lines` and `n_removed` columns are overwritten.
    """
    joined = _with_first_lines(docs, key, text, options)
    n_lines = coalesce(size("lines"), lit(0)).cast("long")
    row = (
        col("row")
        .withField(text, array_join("remaining", "\n"))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - coalesce(size("remaining"), lit(0)))
    )
    return joined.select(row.alias("row")).select("row.*")


def drop_duplicate_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Like `dedupe_lines`, but add no columns and drop documents that lose all their tokens."""
    joined = _with_first_lines(docs, key, text, options)
    has_only_duplicates = isnull("firsts") & to_valid_utf8(f"row.{text}").rlike(
        _TOKEN
    ).eqNullSafe(True)
    row = col("row").withField(text, array_join("remaining", "\n"))
    return joined.filter(~has_only_duplicates).select(row.alias("row")).select("row.*")


@keeping_only_result
def first_lines(
    texts: DataFrame,
    *,
    threshold: float = 0.8,
    tile_rows: int = 4096,
    rarity_slots: int = 1 << 20,
) -> DataFrame:
    """Return `firsts` for each document: the indices of lines that match no earlier line.

    `texts` has the columns `document` and `text`. Token frequencies are counted across all texts
    in `rarity_slots` hashed counters, and each task compares about `tile_rows` lines of a bucket
    at a time. Neither setting affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(10_000)
    token_sets = _find_distinct_token_sets(
        texts, _compute_log_token_counts(texts, rarity_slots), threshold
    )
    with cap_size_settings(texts.sparkSession, _SMALL_ARROW_BATCH_CONF):
        candidates = materialize(
            _find_candidate_entries(
                _pack_prefix_entries(token_sets, tile_rows, rarity_slots), threshold
            )
        )
    line_lookup = _build_line_lookup(
        token_sets.join(candidates.select("node").distinct(), "node"), texts
    )
    best_pairs = (
        candidates.groupBy("node")
        .agg(min_by("earlier", "differing").alias("earlier"))
        .dropna()
    )
    duplicates = _verify_pairs(best_pairs, line_lookup, threshold)
    remaining_pairs = _find_all_candidate_pairs(
        candidates, duplicates, threshold, tile_rows
    )
    duplicates = duplicates.union(
        _verify_pairs(remaining_pairs, line_lookup, threshold)
    )
    unique_lines = token_sets.join(duplicates, "node", "anti")
    return unique_lines.groupBy("document").agg(collect_list("line_no").alias("firsts"))


def _with_first_lines(docs: DataFrame, key: str, text: str, options: dict) -> DataFrame:
    """Return each input `row` with its `lines`, `firsts` and deduplicated `remaining` lines."""
    document_id = document_identity(key, text).alias("document")
    unique_lines = first_lines(
        docs.select(document_id, to_valid_utf8(text).alias("text")), **options
    )

    def has_no_tokens(line: Column) -> Column:
        # Short-circuit on the first character, which avoids decoding the rest of most lines.
        return ~(line.substr(1, 1).rlike(_TOKEN) | line.rlike(_TOKEN))

    tokenless_indices = transform(
        "lines", lambda line, index: when(has_no_tokens(line), index)
    )
    retained_indices = concat(
        coalesce("firsts", array()), array_compact(tokenless_indices)
    )
    remaining_lines = transform(
        sort_array(retained_indices), lambda index: col("lines")[index]
    )
    rows = docs.select(document_id, struct("*").alias("row"))
    return (
        lookup(rows, unique_lines, ["document"], "left")
        .withColumn("lines", split(to_valid_utf8(f"row.{text}"), "\n"))
        .withColumn("remaining", remaining_lines)
    )


def _compute_log_token_counts(texts: DataFrame, n_slots: int) -> np.ndarray:
    """Return the token count of each hash slot, quantized to a 12-bit log scale."""

    def hash_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in chunks(batch["text"], _TEXT_BYTES):
            yield tokenize(batch["text"][chunk]).hashes()

    return (
        64 * np.log2(1 + count_hash_slots(texts.select("text"), hash_tokens, n_slots))
    ).astype(np.uint16)


def _find_distinct_token_sets(
    texts: DataFrame, log_counts: np.ndarray, threshold: Fraction
) -> DataFrame:
    broadcast_counts = broadcast_with_classes(texts.sparkSession, log_counts)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], _TEXT_BYTES)
        )
        for sub_batch in sub_batches:
            doc_indices, summary = summarize_lines(
                sub_batch["text"], broadcast_counts.value, threshold
            )
            yield pa.record_batch(
                {"document": sub_batch["document"].take(doc_indices), **summary}
            )

    document_type = texts.schema["document"].dataType.simpleString()
    summaries = texts.mapInArrow(
        summarize, f"document {document_type}, {SUMMARY_SCHEMA}"
    )
    with use_default_settings(texts.sparkSession, _NO_PARQUET_DICTIONARY_CONF):
        return first_occurrences(
            summaries, ["digest_a", "digest_b"], ["document", "line_no"]
        )


def _pack_prefix_entries(
    token_sets: DataFrame, tile_rows: int, n_slots: int
) -> DataFrame:
    """Pack one `_ENTRY_DTYPE` record per prefix token of each set into binary `entries` by `shard`.

    Each line has many prefix tokens, so packing many entries into a row reduces Spark's per-row
    overhead. Entries are sharded by tile: a whole bucket, or one salted partition of a skewed one.
    """
    spark = token_sets.sparkSession
    slot_counts = count_hash_slots(
        token_sets.select("prefix"),
        lambda batch: [batch[0].flatten().to_numpy()],
        n_slots,
    )
    n_shards = max(
        int(slot_counts.sum()) // _SHARD_ENTRIES, get_shuffle_partitions(spark)
    )
    # Subtract the median count to correct for other buckets that hash to the same slot.
    broadcast_salt_counts = broadcast_with_classes(
        spark,
        np.ceil((slot_counts - np.median(slot_counts)) / tile_rows).astype(np.int32),
    )

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        prefix_lengths = pc.list_value_length(batch["prefix"]).to_numpy()
        buckets = batch["prefix"].flatten().to_numpy()
        entries = np.empty(len(buckets), _ENTRY_DTYPE)
        for name in ("node", "size", "low", "high"):
            entries[name] = np.repeat(batch[name].to_numpy(), prefix_lengths)
        entries["tile"], entries["place"] = buckets, concat_ranges(0, prefix_lengths)
        salt_counts = broadcast_salt_counts.value.take(buckets % n_slots)
        skewed_rows = np.flatnonzero(salt_counts > 1)
        entries["tile"][skewed_rows] += (
            _hash_partition(entries["node"][skewed_rows], salt_counts[skewed_rows]) + 1
        ) << 32
        return entries

    def pack_by_shard(entries: np.ndarray) -> pa.RecordBatch:
        shard_ids = _hash_partition(entries["tile"], n_shards)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        offsets = run_offsets(shard_ids.take(order))
        payloads = unflatten_bytes(
            entries.take(order).view(np.uint8), offsets * _ENTRY_DTYPE.itemsize
        )
        return pa.record_batch(
            {
                "shard": shard_ids[order[offsets[:-1]]],
                "entries": payloads.cast(pa.binary()),
            }
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(build_entries(batch))
            if sum(map(len, buffer)) >= _SHARD_ENTRIES:
                yield pack_by_shard(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield pack_by_shard(np.concatenate(buffer))

    summaries = token_sets.select("node", "size", "low", "high", "prefix")
    return summaries.mapInArrow(pack_batches, "shard long, entries binary")


def _hash_partition(values: np.ndarray, n_partitions: np.ndarray | int) -> np.ndarray:
    """Return the hash partition index of each value."""
    return (mix64(values.astype(np.uint64)) >> 1).view(np.int64) % n_partitions


def _find_candidate_entries(
    packed_entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the entries that may have a match, with one `earlier` candidate if any was found.

    `is_probe` flags entries that may match an earlier line. Lines in a salted bucket are compared
    with only part of that bucket, so they all remain probes.
    """

    def probe_tiles(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        tile_ids = tiles["tile"].to_numpy()
        node_ids = tiles["node"].to_numpy()
        all_rows = np.arange(len(tiles))
        earlier_nodes = np.full(len(tiles), -1)
        best_distances = np.full(len(tiles), 255, np.int32)
        is_salted = tile_ids >> 32 > 0
        has_candidate = np.zeros(len(tiles), bool)
        for probe_rows, candidate_rows, distances in filter_candidate_pairs(
            tiles, all_rows, all_rows, threshold, every=False
        ):
            has_candidate[probe_rows] = True
            descending_order = np.argsort(distances)[::-1]
            selected = descending_order[
                (node_ids[candidate_rows] < node_ids[probe_rows])[descending_order]
            ]
            (
                earlier_nodes[probe_rows[selected]],
                best_distances[probe_rows[selected]],
            ) = (node_ids[candidate_rows[selected]], distances[selected])
        candidates = (
            tiles.drop_columns("tile")
            .append_column("bucket", pa.array(tile_ids.astype(np.int32)))
            .append_column("is_probe", pa.array(is_salted | (earlier_nodes >= 0)))
            .append_column("earlier", pa.array(earlier_nodes, mask=earlier_nodes < 0))
            .append_column("differing", pa.array(best_distances))
        )
        yield from candidates.filter(is_salted | has_candidate).to_batches()

    def probe_shards(shards: pa.Table) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(run_offsets(shards["shard"].to_numpy())):
            entries = flat_bytes(shards["entries"][start:stop].combine_chunks())[
                0
            ].view(_ENTRY_DTYPE)
            entries = entries.take(np.argsort(entries["tile"]))
            yield from probe_tiles(
                pa.table({name: entries[name] for name in _ENTRY_DTYPE.names})
            )

    schema = (
        f"{_ENTRY_SCHEMA}, bucket int, is_probe boolean, earlier long, differing int"
    )
    return map_groups(packed_entries, "shard", probe_shards, schema)


def _find_all_candidate_pairs(
    candidates: DataFrame, duplicates: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Pair each line not yet in `duplicates` with every `earlier` line that passes the filters."""

    def probe_tiles(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        node_ids = tiles["node"].to_numpy()
        rows_by_role = (
            np.flatnonzero(tiles[role]) for role in ("is_probe", "is_member")
        )
        for probe_rows, candidate_rows, _ in filter_candidate_pairs(
            tiles, *rows_by_role, threshold, every=True
        ):
            pairs = pa.record_batch(
                {"node": node_ids[probe_rows], "earlier": node_ids[candidate_rows]}
            )
            yield pairs.filter(node_ids[candidate_rows] < node_ids[probe_rows])

    entries = (
        candidates.join(duplicates.withColumn("is_matched", lit(True)), "node", "left")
        .withColumns(
            {"is_probe": col("is_probe") & isnull("is_matched"), "is_member": lit(True)}
        )
        .drop("earlier", "differing", "is_matched")
    )
    tiled_entries = assign_tiles(entries, tile_rows)
    return map_groups(
        tiled_entries, "tile", probe_tiles, "node long, earlier long"
    ).distinct()


def _build_line_lookup(token_sets: DataFrame, texts: DataFrame) -> LookupTable:
    """Build a lookup from each `node` in `token_sets` to its `line` in the source document."""

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", lines[ref.line_no])
        )

    line_refs = token_sets.groupBy("document").agg(
        collect_list(struct("node", "line_no")).alias("wanted")
    )
    exploded_lines = inline(transform(array(split("text", "\n")), extract_lines)[0])
    lines = lookup(texts, line_refs, ["document"]).select(exploded_lines)
    return LookupTable(lines.select("node", "line").distinct())


@keeping_only_result
def _verify_pairs(
    pairs: DataFrame, line_lookup: LookupTable, threshold: Fraction
) -> DataFrame:
    """Return the later `node` of each pair whose Jaccard similarity meets the threshold."""

    def compare_lines(lines: pa.Array, earlier_lines: pa.Array) -> list:
        return [are_similar(lines, earlier_lines, threshold)]

    pairs = materialize(pairs.select("node", "earlier")).toDF("later", "node")
    with_earlier_line = (
        line_lookup.join_to(pairs, ["node"])
        .select("later", "line")
        .toDF("node", "other")
    )
    line_pairs = line_lookup.join_to(with_earlier_line, ["node"])
    compared_pairs = with_arrow_columns(
        line_pairs, [col("line"), col("other")], compare_lines, "is_similar boolean"
    )
    return compared_pairs.filter("is_similar").select("node").distinct()
