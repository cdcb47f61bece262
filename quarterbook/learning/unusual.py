"""Score how anomalous each posting is relative to its agency's other postings.

The model is a table of value frequencies per agency, ledger type and feature. A value's score is
its surprisal (information content) in bits above the mean for its peer group. A rare account
therefore scores high in an agency that uses three accounts, and much lower in one that uses three
hundred.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log10,
    log2,
    pmod,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)

from quarterbook.functions.rows import fingerprint
from quarterbook.functions.text import normalize_text
from quarterbook.operators.cleaning import clean_postings
from quarterbook.operators.lookup import LookupTable, lookup
from quarterbook.operators.running import with_row_number
from quarterbook.session import materialize
from quarterbook.sizing import (
    small_tasks,
    estimate_task_count,
    estimate_task_count_from_splits,
)

CODE_FEATURES = ("fund_code", "class_fld", "deptid", "account")

_PEER_GROUP_COLUMNS = ("agencynbr", "ledger")
_POSTING_COLUMNS = (
    "source_file",
    "line_no",
    *_PEER_GROUP_COLUMNS,
    "fiscal_year",
    "accounting_period",
    "amount",
)
_SCORE_COMPONENTS = {
    "code_score": CODE_FEATURES,
    "timing_score": ("accounting_period",),
    "amount_score": ("size_class",),
}
_FEATURES = tuple(name for features in _SCORE_COMPONENTS.values() for name in features)
_DECIMALS = 6
_BANDS_PER_BIT = 64
_ROWS_PER_LOT = 1 << 20


def score_postings(ledger: DataFrame) -> DataFrame:
    """Compute each line's `score` as the sum of `code_score`, `timing_score` and `amount_score`."""
    postings_df = clean_postings(ledger).withColumn(
        "ledger", normalize_text(col("ledger"))
    )
    with small_tasks(ledger.sparkSession, estimate_task_count(ledger)):
        postings_df = materialize(
            postings_df.select(*_POSTING_COLUMNS, *CODE_FEATURES).distinct()
        )
        surprisals_df = _with_surprisals(
            postings_df.withColumn("size_class", _bucket_amount(col("amount")))
        )
    scores = (
        F.round(sum(col(f"of_{name}") for name in features), _DECIMALS).alias(
            score_name
        )
        for score_name, features in (_SCORE_COMPONENTS | {"score": _FEATURES}).items()
    )
    return surprisals_df.select(*postings_df.columns, *scores)


def rank_postings(scored_df: DataFrame) -> DataFrame:
    """Add `agency_rank`, which orders each agency's postings by descending score for audit review.

    To avoid sorting a whole agency in one task, postings are partitioned into narrow score bands
    and heavily skewed scores are salted. Ties are ranked in a deterministic but arbitrary order.
    """
    scored_df = materialize(scored_df)
    num_tasks = estimate_task_count_from_splits(scored_df)
    score_key = struct("agencynbr", "score").alias("tie")
    salt_counts_df = scored_df.groupBy(score_key).agg(
        ceil(F.count("*") / _ROWS_PER_LOT).alias("lots")
    )
    band = floor(-col("tie.score") * _BANDS_PER_BIT)
    band_key = struct("tie.agencynbr", band.alias("band")).alias("area")
    # Split a skewed band by exact score first, so that salting preserves the score order.
    skewed_bands_df = (
        salt_counts_df.filter("lots > 1")
        .groupBy(band_key)
        .agg(F.max("lots").alias("lots"))
    )
    with small_tasks(scored_df.sparkSession, num_tasks):
        skew_lookup = LookupTable(skewed_bands_df)
    block_keys = {
        "band": col("area.band"),
        # Use an integer, since a key containing a double would trigger a second shuffle.
        "level": when(
            isnotnull("lots"), rint(-col("score") * 10**_DECIMALS).cast("long")
        ),
        "lot": pmod(xxhash64("source_file", "line_no"), "lots"),
    }
    joined_df = skew_lookup.join_to(
        scored_df.select("*", score_key).select("*", band_key), ["area"], "left"
    )
    order_by = [desc("score"), "source_file", "line_no"]
    ranked_df = with_row_number(
        joined_df.withColumns(block_keys),
        ["agencynbr"],
        list(block_keys),
        order_by,
        "agency_rank",
        num_tasks,
    )
    return ranked_df.select(*scored_df.columns, "agency_rank")


def _with_surprisals(rows: DataFrame) -> DataFrame:
    """Add each feature value's excess surprisal as `of_<feature>`.

    A large model is split by feature, so rows are shuffled only for high-cardinality features
    such as department. Those joins run first, while the rows are still narrow.
    """
    join_keys = {
        name: fingerprint([*_PEER_GROUP_COLUMNS, name], seed)
        for seed, name in enumerate(_FEATURES)
    }
    observations = [
        struct(
            lit(seed).alias("kind"),
            fingerprint(_PEER_GROUP_COLUMNS, seed).alias("trait"),
            join_key.alias("value"),
        )
        for seed, join_key in enumerate(join_keys.values())
    ]
    full_model = LookupTable(
        _compute_surprisals(rows.select(inline(array(*observations))))
    )
    models = {
        name: (
            full_model
            if full_model.is_small
            else LookupTable(full_model.rows.filter(col("kind") == i))
        )
        for i, name in enumerate(_FEATURES)
    }
    for name in sorted(models, key=lambda name: models[name].is_small):
        model = models[name].select(col("value"), col("surprise").alias(f"of_{name}"))
        rows = model.join_to(
            rows.withColumn("value", join_keys[name]), ["value"], "left"
        )
        if not model.is_small:
            rows = materialize(rows.drop("value"))
    return rows.drop("value")


def _bucket_amount(amount: Column) -> Column:
    """Bucket amounts on a log scale, two buckets per power of ten, separating credits and debits."""
    return (signum(amount) * ceil(2 * log10(F.abs(amount) + 1))).cast("int")


def _compute_surprisals(observations_df: DataFrame) -> DataFrame:
    counts_df = materialize(observations_df.groupBy("kind", "trait", "value").count())
    count = col("count")
    mean_log_counts_df = counts_df.groupBy("trait").agg(
        (F.sum(count * log2(count)) / F.sum(count)).alias("typical")
    )
    surprisal = F.round(greatest(col("typical") - log2(count), lit(0.0)), _DECIMALS)
    return lookup(counts_df, mean_log_counts_df, ["trait"]).select(
        "kind", "value", surprisal.alias("surprise")
    )
