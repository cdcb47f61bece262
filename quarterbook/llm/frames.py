"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.llm.arrays import run_offsets, iter_bounded_slices
from quarterbook.operators.lookup import lookup
from quarterbook.operators.picking import top_n_per_key
from quarterbook.session import materialize

CHUNK_BYTES = 1 << 20
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_BLOCK_SLOTS = 1 << 13


def to_valid_utf8(column: str) -> Column:
    """Cast a column to a UTF-8 string, replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def document_identity(key: str, text: str) -> Column:
    """Build a document ID that tolerates null or duplicate keys. It sorts by key, nulls last."""
    return struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("content"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def broadcast_with_classes(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value of bounded size with its classes, so executors don't need them installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about `chunk_bytes` per slice, to bound a task's memory use."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `func` receives chunks of `inputs` as Arrow arrays and returns one array per output column.
    The first input must be text. No other column of `df` leaves the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch.field(0), chunk_bytes):
                results = zip(func(*batch[chunk].flatten()), fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in a filter on the result.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input{n}") for n, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow tables of complete groups, sorted by the integer column `key`.

    Unlike `applyInArrow`, this batches many small groups per call. Callers must bound group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            if last_group_start := run_offsets(batch[key].to_numpy())[-2]:
                yield from func(
                    pa.Table.from_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from func(pa.Table.from_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Bloom-filter `df` before a join to rows whose `key` is in `keys_df`, plus false positives.

    The filter is broadcast as at most `_MAX_BLOOM_FILTER_WORDS` 64-bit words. With hundreds of
    millions of keys it saturates, which only raises the false positive rate.
    """
    word_index = pmod(xxhash64(key), lit(_MAX_BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bloom_df = materialize(
        keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined_df = df.select("*", word_index).join(broadcast(bloom_df), "_word")
    return joined_df.where(bit_mask.bitwiseAND(col("_bits")) != 0).drop(
        "_word", "_bits"
    )


def first_occurrences(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, adding a `node` ID that increases in that order."""
    deduplicated_df = top_n_per_key(df, keys, order_by, 1, "node").orderBy(*order_by)
    return materialize(
        deduplicated_df.withColumn("node", monotonically_increasing_id())
    )


def bounded_sample(
    df: DataFrame, key: str, limit: int, stratify_by: Column | None = None
) -> DataFrame:
    """Deterministically sample at most `limit` rows, overall or per value of `stratify_by`.

    Each key is hashed to a uniform value. A threshold derived from the row counts keeps about twice
    as many rows as needed, and only those are shuffled and ranked.
    """
    stratum = lit(0) if stratify_by is None else stratify_by
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    hashed_df = df.select(
        struct("*").alias("row"), stratum.alias("stratum"), uniform_hash.alias("lot")
    )
    threshold = greatest(try_divide(lit(2 * limit + 20), count("*")), F.min("lot"))
    if stratify_by is None:
        with_threshold_df = hashed_df.withColumn(
            "cut_off", lit(hashed_df.agg(threshold).first()[0])
        )
    else:
        with_threshold_df = lookup(
            hashed_df,
            hashed_df.groupBy("stratum").agg(threshold.alias("cut_off")),
            ["stratum"],
        )
    candidates_df = with_threshold_df.where("lot <= cut_off")
    order_by = ["lot", xxhash64("row")]
    return top_n_per_key(candidates_df, ["stratum"], order_by, limit, "place").select(
        "row.*"
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` returns, one per partition.

    Spark sums element-wise, so only one vector is collected regardless of the partition count.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = func(batches)
        indices = np.flatnonzero(vector).astype(np.int32)
        yield pa.record_batch(
            {"slot": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = (
        df.mapInArrow(process_partition, "slot int, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def count_hash_slots(
    df: DataFrame,
    hash_func: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_slots: int,
) -> np.ndarray:
    """Count the hashes from `hash_func` per slot (hash modulo `num_slots`) across all batches.

    Each task touches most slots, so counts are shuffled and summed in blocks rather than per slot.
    """

    def encode_block(start: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "counts": [counts.tobytes()]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, "<i8")
        for hashes in (array for batch in batches for array in hash_func(batch)):
            np.add.at(counts, (hashes % num_slots).astype(np.int64), 1)
        for start in range(0, num_slots, _BLOCK_SLOTS):
            if (block := counts[start : start + _BLOCK_SLOTS]).any():
                yield encode_block(start, block)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                sums[start] += np.frombuffer(counts.as_buffer(), "<i8")
        return (encode_block(*item) for item in sums.items())

    schema = "start long, counts binary"
    total = np.zeros(num_slots, np.int64)
    summed_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
    )
    for start, counts in summed_df.collect():
        total[start : start + _BLOCK_SLOTS] = np.frombuffer(counts, "<i8")
    return total
