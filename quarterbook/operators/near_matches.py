"""Find all pairs of texts within edit distance two without a cross join.

The shorter text of a pair is split into eight segments. Two edits affect at most two segments, so
the other six appear unchanged in the longer text, at offsets known to within one character. Each
combination of six segments forms a blocking key, and only texts in the same bucket are compared.

A bucket can still be oversized, for example when many texts share long boilerplate. Its members
differ only in the omitted segments, so blocking is repeated on those. Buckets are never truncated.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    bool_or,
    col,
    concat,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from quarterbook.operators.lookup import lookup
from quarterbook.session import materialize, get_shuffle_partitions

MAX_EDITS = 2

_SEGMENTS = 8
# Maps a pair's length difference to the possible offsets of the substring between the two edits.
_SHIFTS = {0: (-1, 0, 1), 1: (0, 1), 2: (1,)}


def find_near_matches(texts: DataFrame, group: str, crowd: int = 128) -> DataFrame:
    """Return pairs of rows in the same `group` whose `text` differs by one or two edits.

    The result contains both rows as structs `a` and `b`, with `a.text < b.text`, and their
    `edit_distance`. `crowd` is the size above which a bucket is split further; it only affects
    performance.
    """
    texts = materialize(texts.withColumn("text_id", monotonically_increasing_id()))
    # Also treat each text as the longer side of a pair, by `extra` characters. An anchor is a text
    # split at its own segment boundaries, and every matching pair has one.
    pending = texts.select(
        "text_id",
        xxhash64(group).alias("bucket"),
        col("text").alias("rest"),
        explode(lit(list(_SHIFTS))).alias("extra"),
    ).withColumn("is_anchor", col("extra") == 0)

    completed = []
    while True:
        members = materialize(
            _filter_candidate_buckets(
                _generate_blocking_keys(_repartition_for_explode(pending)), crowd
            )
        )
        completed.append(members.filter("NOT is_crowded"))
        oversized = members.filter("is_crowded")
        if oversized.isEmpty():
            return _verify_candidates(
                _candidates(reduce(DataFrame.union, completed)), texts, group
            )
        pending = _strip_common_affixes(oversized)


def _repartition_for_explode(pending: DataFrame) -> DataFrame:
    """Repartition explicitly, since input size does not reflect the roughly 50x explode."""
    return pending.repartition(get_shuffle_partitions(pending.sparkSession), "text_id")


def _generate_blocking_keys(pending: DataFrame) -> DataFrame:
    """Emit a bucket key and the omitted text for each way of omitting two segments."""
    splits = [
        [
            [first, second, shift]
            for first, second in combinations(range(_SEGMENTS), 2)
            for shift in (shifts if second > first + 1 else (0,))
        ]
        for shifts in _SHIFTS.values()
    ]
    split_lookup = from_json(lit(str(splits)), "array<array<array<int>>>")
    first, second, shift = (col("way")[index] for index in range(3))
    extra, length = col("extra"), col("length")

    def segment_start(segment: Column) -> Column:
        return floor(segment * length / _SEGMENTS)

    bounds = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + extra,
        length + extra,
    ]
    parts = [
        substr("rest", start + 1, end - start) for start, end in zip(bounds, bounds[1:])
    ]
    return (
        pending.withColumn("length", (F.length("rest") - extra).cast("bigint"))
        .filter(length >= 0)
        .withColumn("way", explode(get(split_lookup, extra)))
        .filter((bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4]))
        .select(
            "text_id",
            xxhash64("bucket", length, first, second, *parts[0::2]).alias("bucket"),
            concat(*parts[1::2]).alias("rest"),
            extra,
            (col("is_anchor") & (shift == 0)).alias("is_anchor"),
            (bounds[2] - bounds[1] + bounds[4] - bounds[3] - extra).alias(
                "anchor_length"
            ),
        )
    )


def _filter_candidate_buckets(members: DataFrame, crowd: int) -> DataFrame:
    # Anchors that differ in at most two characters all match, so splitting further gains nothing.
    is_oversized = (count_if("is_anchor") > crowd) & (
        F.max("anchor_length") > MAX_EDITS
    )
    has_pair = bool_or("is_anchor") & (F.min("text_id") != F.max("text_id"))
    buckets = members.groupBy("bucket").agg(
        is_oversized.alias("is_crowded"), has_pair.alias("has_pair")
    )
    return lookup(members, buckets.filter("has_pair").drop("has_pair"), ["bucket"])


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances."""
    reversed_rest = reverse("rest")
    length = F.max("anchor_length")
    prefix_len = least(_common_prefix_length(F.min("rest"), F.max("rest")), length)
    suffix_len = least(
        _common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)),
        length - prefix_len,
    )
    # Different splits often produce oversized buckets with the same texts. Merging buckets loses no
    # pairs, so re-key them by a hash of their anchors and split them only once.
    anchor_hash = bit_xor(when(col("is_anchor"), xxhash64("text_id")))
    affixes = members.groupBy("bucket").agg(
        prefix_len.alias("head"), suffix_len.alias("tail"), anchor_hash.alias("merged")
    )
    stripped = substr(
        "rest", col("head") + 1, F.length("rest") - col("head") - col("tail")
    )
    return (
        lookup(members, affixes, ["bucket"])
        .withColumns({"bucket": col("merged"), "rest": stripped})
        .select("text_id", "bucket", "rest", "extra", "is_anchor")
        .distinct()
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two strings, or null if they are equal."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return nullif(array_position(char_matches, False), lit(0)) - 1


def _candidates(members: DataFrame) -> DataFrame:
    anchors = members.filter("is_anchor").select(
        "bucket", col("text_id").alias("anchor_id")
    )
    id_cols = ("text_id", "anchor_id")
    return (
        members.join(anchors, "bucket")
        .filter("text_id != anchor_id")
        .select(least(*id_cols).alias("one_id"), greatest(*id_cols).alias("other_id"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, group: str
) -> DataFrame:
    records = texts.select("text_id", struct(*texts.drop("text_id").columns))
    left, right = col("one"), col("other")
    is_ordered = left.text < right.text
    return (
        candidates.join(records.toDF("one_id", "one"), "one_id")
        .join(records.toDF("other_id", "other"), "other_id")
        .filter(left[group].eqNullSafe(right[group]))
        .select(
            when(is_ordered, left).otherwise(right).alias("a"),
            when(is_ordered, right).otherwise(left).alias("b"),
            levenshtein(left.text, right.text, MAX_EDITS).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
    )
