"""Find benchmark passages in training documents using an FM-index over each corpus shard.

A shard is a few megabytes of whole documents, batched as a task reads them. The corpus is never
shuffled, so even a passage that appears in a third of all documents causes no shuffle skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from quarterbook.llm.arrays import (
    to_list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
)
from quarterbook.llm.fm_index import FMIndex
from quarterbook.llm.frames import (
    broadcast_with_classes,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.words import Words, distinct
from quarterbook.session import materialize

_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
# FM-index symbols: 0 terminates the shard, 1 terminates a document, and words start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A phrase is an
    n-gram of `window` words from a benchmark item, or the whole item if it is shorter. `n_hit`
    counts the document's words covered by a phrase match. `spans` holds the merged runs of matched
    words, with `start` and exclusive `end` in code points; `item_ids` holds the matched keys as
    sorted distinct strings. The benchmark is measured and broadcast in blocks of about
    `block_bytes`, with one pass over the corpus per block.

    Null and empty texts have no words in either input, and long texts are not truncated. Items with
    a null key still match but are omitted from `item_ids`. All input rows are preserved, including
    duplicates. Existing columns with the same names as the added ones are overwritten.
    """
    items_df = benchmark.select(
        col(item_key).cast("string").alias("key"),
        to_valid_utf8(item_text).alias("text"),
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "key", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    annotated_df = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "spans": array().cast(_SPANS_SCHEMA),
        }
    )
    for block in range(num_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("key", "text"), lit(num_blocks)) == block
        ).toArrow()
        annotated_df = materialize(annotated_df) if block else annotated_df
        annotated_df = _add_hits(
            annotated_df, _Phrases.of(block_items, window), text, shard_bytes
        )
    hit_count = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    return annotated_df.withColumns(
        {"n_hit": hit_count, "item_ids": sort_array("item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Return rows with no `find_contamination` match, unchanged. Rows with null text are kept."""
    nested_df = docs.select(struct("*").alias("row"))
    annotated_df = find_contamination(
        nested_df, benchmark, text=f"row.{text}", **options
    )
    return annotated_df.filter("n_hit = 0").select("row.*")


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Remove the spans from the text, for corpora whose documents are too long to drop."""
    starts = concat(array(lit(0)), col(spans)["end"])
    ends = concat(col(spans)["start"], array(length(text)))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(isnotnull(text), array_join(clean_segments, ""))


@dataclass
class _Phrases:
    """Search phrases for one benchmark block, stored as ranges over the items' word IDs."""

    keys: pa.Array
    vocabulary: pa.Array
    word_numbers: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()))
        word_counts = words.counts()
        phrase_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        return cls(
            items["key"].combine_chunks(),
            *distinct(words.spellings()),
            lengths_to_run_ids(phrase_counts),
            concat_ranges(words.offsets()[:-1], phrase_counts),
            np.repeat(np.minimum(word_counts, window), phrase_counts),
        )


def _add_hits(
    docs: DataFrame, phrases: _Phrases, text: str, shard_bytes: int
) -> DataFrame:
    broadcast_phrases = broadcast_with_classes(docs.sparkSession, phrases)

    def search_shard(
        texts: pa.Array, existing_items: pa.Array, existing_spans: pa.Array
    ) -> tuple:
        words = Words.of(pc.ascii_lower(texts))
        starts, lengths, matches = _find_occurrences(words, broadcast_phrases.value)
        spans = _merge_spans(words, starts, lengths, existing_spans)
        return words.counts(), _merge_items(matches, existing_items), spans

    inputs = [to_valid_utf8(text), col("item_ids"), col("spans")]
    schema = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"
    return with_arrow_columns(docs, inputs, search_shard, schema, shard_bytes)


def _find_occurrences(
    words: Words, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return each occurrence's first word index and length, and the matched document-item pairs."""
    vocabulary, word_ids = distinct(words.spellings())
    doc_ends = words.offsets()[1:]
    index = FMIndex(
        np.append(np.insert(word_ids + _FIRST_WORD, doc_ends, _DOCUMENT_END), 0)
    )

    benchmark_word_ids = (
        pc.index_in(vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    shared_word_ids = np.flatnonzero(benchmark_word_ids >= 0)
    word_to_symbol = np.zeros(len(phrases.vocabulary), np.int64)
    word_to_symbol[benchmark_word_ids[shared_word_ids]] = shared_word_ids + _FIRST_WORD
    symbols = word_to_symbol[phrases.word_numbers]
    missing_cumsum = np.append(0, np.cumsum(symbols == 0))
    candidates = np.flatnonzero(
        missing_cumsum[phrases.starts + phrases.lengths]
        == missing_cumsum[phrases.starts]
    )
    start_rows, counts = index.search(
        symbols, phrases.starts[candidates], phrases.lengths[candidates]
    )

    # Duplicate phrases share the same index rows and length, so locate them only once.
    results = np.stack(
        [start_rows, phrases.lengths[candidates], counts, phrases.items[candidates]]
    )
    start_rows, lengths, counts, items = np.unique(results[:, counts > 0], axis=1)
    item_offsets = run_offsets(start_rows, lengths)
    start_rows, lengths, counts = (
        values[item_offsets[:-1]] for values in (start_rows, lengths, counts)
    )
    positions = index.locate(concat_ranges(start_rows, counts))
    phrase_ids = lengths_to_run_ids(counts)
    doc_indices = np.searchsorted(doc_ends + np.arange(len(doc_ends)), positions)

    matched_phrases, matched_docs = np.divmod(
        np.unique(phrase_ids * len(doc_ends) + doc_indices), len(doc_ends)
    )
    item_counts = np.diff(item_offsets)[matched_phrases]
    keys = phrases.keys.take(
        items[concat_ranges(item_offsets[matched_phrases], item_counts)]
    )
    matches = pa.table({"document": np.repeat(matched_docs, item_counts), "key": keys})
    return positions - doc_indices, lengths[phrase_ids], matches


def _merge_items(matches: pa.Table, existing_items: pa.Array) -> pa.Array:
    doc_indices = lengths_to_run_ids(existing_items.value_lengths().to_numpy())
    existing_matches = pa.table(
        [doc_indices, existing_items.flatten()], schema=matches.schema
    )
    merged = pa.concat_tables([matches, existing_matches]).drop_null()
    merged = (
        merged.group_by(merged.column_names, use_threads=False)
        .aggregate([])
        .sort_by("document")
    )
    offsets = np.searchsorted(
        merged["document"].to_numpy(), np.arange(len(existing_items) + 1)
    )
    return to_list_array(offsets, merged["key"].combine_chunks())


def _merge_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray, existing_spans: pa.Array
) -> pa.Array:
    """Merge new occurrences and existing spans that overlap or are adjacent within a document."""
    offsets = words.offsets()
    flat_spans = existing_spans.flatten()
    doc_starts = np.repeat(offsets[:-1], existing_spans.value_lengths().to_numpy())
    starts = np.append(starts, doc_starts + flat_spans.field("first_word").to_numpy())
    order = np.argsort(starts)
    starts = starts[order]
    lengths = np.append(lengths, flat_spans.field("n_words").to_numpy())[order]
    max_stops = np.maximum.accumulate(starts + lengths)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = run_offsets(doc_indices, np.cumsum(starts > np.roll(max_stops, 1)))
    doc_indices = doc_indices[runs[:-1]]
    starts = starts[runs[:-1]]
    stops = max_stops[runs[1:] - 1]
    spans = {
        "first_word": starts - offsets[doc_indices],
        "n_words": stops - starts,
        "start": words.code_points(doc_indices, words.starts[starts]),
        "end": words.code_points(doc_indices, words.ends[stops - 1]),
    }
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    return to_list_array(span_offsets, pa.record_batch(spans).to_struct_array())
