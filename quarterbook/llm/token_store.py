"""Store token IDs in seekable Zstandard files, one frame per document, sorted by key.

A store is a folder containing `shards/*.zst` and a Parquet `index` table that maps each document to
its frame. The index is written last, and only the files it references are part of the store.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from quarterbook.llm.arrays import lengths_to_offsets, iter_bounded_slices
from quarterbook.llm.byte_pair import Encoder
from quarterbook.llm.frames import chunks, broadcast_with_classes, to_valid_utf8
from quarterbook.llm.seekable import FrameReader, pack_frames
from quarterbook.llm.vocabularies import BYTE_LEVEL_BPE, resolve_tokenizer_file
from quarterbook.operators.lookup import lookup
from quarterbook.session import materialize, scratch_scope
from quarterbook.storage import Location, TaskFolder

_FRAME_INDEX_SCHEMA = "doc_id long, file string, frame long, start long, n_tokens long"
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer: str | None = None,
    *,
    end_id: int = 0,
    level: int = 1,
    frames_per_file: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text with a `tokenizers` file, append `end_id`, and write it to `path`.

    Read in filename order, the shards hold documents by ascending integer `key`, nulls last. IDs
    are little-endian, 16-bit if the vocabulary fits and 32-bit otherwise. Every row gets a frame,
    including duplicates; ties on the key are broken by a hash of the text. Null text is treated as
    empty, and other columns are ignored. Empty input produces an empty store. `path` must be new
    or empty.

    Each task attempt writes uniquely named files, so executor loss can only leave orphan files.
    """
    spark = docs_df.sparkSession
    store = Location(spark, path)
    if store.names():
        raise FileExistsError(f"{store} is not empty")
    encoder = Encoder(tokenizer or resolve_tokenizer_file(BYTE_LEVEL_BPE))
    if not 0 <= end_id < encoder.size:
        raise ValueError(f"end_id must lie in the vocabulary of {encoder.size} ids")
    eos = np.array(end_id, encoder.id_type).tobytes()
    encoder_bc = broadcast_with_classes(spark, encoder)
    shards_uri = (store / "shards").make_folder().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], _CHUNK_BYTES)
        )
        documents = (
            (doc_id, ids + eos)
            for part in parts
            for doc_id, ids in zip(
                part["doc_id"].to_pylist(),
                encoder_bc.value.encode(part["text"]).to_pylist(),
            )
        )
        for shard_index, first_doc in enumerate(documents):
            name = f"{TaskContext.get().partitionId():07}-{shard_index:05}-{uuid.uuid4().hex}.zst"
            shard_docs = chain([first_doc], islice(documents, frames_per_file - 1))
            yield _write_file(TaskFolder(shards_uri), name, shard_docs, len(eos), level)

    df = docs_df.select(
        col(key).cast("long").alias("doc_id"),
        coalesce(to_valid_utf8(text), lit("")).alias("text"),
        xxhash64(text).alias("content"),
        # Lets range partitioning split identical rows across partitions.
        spark_partition_id().alias("origin"),
    )
    sorted_df = df.orderBy(asc_nulls_last("doc_id"), "content", "origin").select(
        "doc_id", "text"
    )
    with scratch_scope():
        frames_df = materialize(
            sorted_df.mapInArrow(write_partition, _FRAME_INDEX_SCHEMA)
        )
        index_df = _with_global_starts(frames_df).withColumn("id_bytes", lit(len(eos)))
        index_df.write.parquet((store / "index").uri)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, one row per document. `start` is the document's global token offset."""
    index_folder = Location(spark, path) / "index"
    return spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, id_bytes int").parquet(
        index_folder.uri
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read documents as `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    If `doc_ids` (a DataFrame with a `doc_id` column) is given, only the matching frames are read
    and decompressed. A frame that fails its checksum raises `DamagedFile`.
    """
    index_df = read_token_index(spark, path)
    shards_uri = (Location(spark, path) / "shards").uri
    if doc_ids is not None:
        keys_df = doc_ids.select(col("doc_id").alias("wanted"))
        index_df = index_df.join(
            keys_df, col("doc_id").eqNullSafe(col("wanted")), "semi"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(shards_uri)
        for batch in batches:
            offset = 0
            for name, entries in groupby(batch["file"].to_pylist()):
                file_entries = batch.slice(offset, sum(1 for _ in entries))
                offset += len(file_entries)
                with folder.open(name) as file:
                    yield from _read_frames(FrameReader(file), file_entries)

    # Base parallelism on the shard count, since the index is far smaller than the data it covers.
    n_tasks = max(1, index_df.select("file").distinct().count())
    df = index_df.repartitionByRange(n_tasks, "file", "frame").sortWithinPartitions(
        "file", "frame"
    )
    return df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(
    folder: TaskFolder, name: str, documents: Iterator[tuple], id_bytes: int, level: int
) -> pa.RecordBatch:
    doc_ids, lengths = [], []

    def iter_payloads() -> Iterator[bytes]:
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(ids) // id_bytes)
            yield ids

    folder.write_chunks(name, pack_frames(iter_payloads(), level))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "file": pa.repeat(name, len(doc_ids)),
            "frame": np.arange(len(doc_ids)),
            "start": lengths_to_offsets(np.array(lengths))[:-1],
            "n_tokens": lengths,
        }
    )


def _with_global_starts(df: DataFrame) -> DataFrame:
    """Convert per-file token offsets to global ones. The window processes only one row per file."""
    file_totals_df = df.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    file_offset = F.sum("in_file").over(Window.orderBy("file")) - col("in_file")
    joined_df = lookup(
        df, file_totals_df.select("file", file_offset.alias("before")), ["file"]
    )
    return joined_df.withColumn("start", col("start") + col("before")).select(
        df.columns
    )


def _read_frames(
    reader: FrameReader, entries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    id_type = f"<u{entries['id_bytes'][0]}"
    for batch_slice in iter_bounded_slices(
        entries["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
    ):
        batch = entries[batch_slice]
        ids = [
            np.frombuffer(reader.read(frame), id_type)
            for frame in batch["frame"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": list(map(len, ids)),
                "ids": [token_ids.astype("<u4").tobytes() for token_ids in ids],
            }
        )
