"""Score whole documents with a recurrent language model and a unigram baseline.

Exact word counts are stored in a DataFrame. The most frequent words are broadcast, and the rest are
looked up with a join. The network predicts a shortlist of words, an end-of-document token, and one
"other" token for all remaining words, whose probability is split in proportion to their smoothed
counts. Both models are therefore distributions over the same outcomes, with comparable scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from quarterbook.llm.arrays import to_list_array, lengths_to_offsets, sum_runs
from quarterbook.llm.frames import (
    chunks,
    broadcast_with_classes,
    sum_over_partitions,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.gru import END, GRUNetwork
from quarterbook.llm.words import NOT_WHITE_SPACE, Words
from quarterbook.operators.lookup import lookup
from quarterbook.session import keeping_only_result, materialize

_PSEUDO_COUNT = 0.5
_OTHER, _FIRST_WORD = END + 1, END + 2
_CHUNK_BYTES = 4 << 20
# Score documents in large batches so that a long document is rarely processed on its own.
_SCORING_BYTES = 16 << 20


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, by descending count. The network uses the top `shortlist` words."""

    words: pa.Array
    counts: np.ndarray
    shortlist: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize texts and return word IDs, per-text word counts and out-of-vocabulary words.

        A word's ID is its index in the lexicon, or -1 if it is out of vocabulary (OOV).
        """
        word_ids, doc_lengths, oov_words = [], [], []
        for chunk in chunks(texts, _CHUNK_BYTES):
            words = _tokenize(texts[chunk])
            tokens = words.spellings()
            indices = pc.index_in(tokens, self.words)
            word_ids.append(indices.fill_null(-1).to_numpy())
            doc_lengths.append(words.counts())
            oov_words.append(tokens.filter(indices.is_null()))
        return (
            np.concatenate(word_ids),
            np.concatenate(doc_lengths),
            pa.concat_arrays(oov_words),
        )

    def symbols(self, word_ids: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        token_ids = np.where(
            (word_ids >= 0) & (word_ids < self.shortlist),
            word_ids + _FIRST_WORD,
            _OTHER,
        )
        return np.insert(token_ids, np.cumsum(doc_lengths), END)


@dataclass(frozen=True)
class TextModel:
    network: GRUNetwork
    lexicon: Lexicon
    unlisted_counts: DataFrame
    documents: int
    tokens: int
    # Smoothed count totals for all outcomes, and for the words mapped to the "other" token.
    total_mass: float
    other_mass: float


def fit_text_model(
    docs: DataFrame,
    *,
    hidden: int = 16,
    shortlist: int = 8192,
    classes: int = 48,
    lexicon_words: int = 1 << 18,
    passes: int = 1,
    averagings: int = 4,
    steps: int = 16,
    rate: float = 0.03,
    text: str = "text",
) -> TextModel:
    """Compute unigram counts and train the network on all texts.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended.
    Nulls are treated as empty, and duplicate rows are counted each time. Each pass splits the texts
    into `averagings` shards. For each shard, every task trains a model replica on its partition,
    backpropagating through `steps` tokens, and the replicas' parameters are then averaged. The
    weights therefore depend on partitioning, but not on task timing. At most `lexicon_words` words
    are collected to the driver and broadcast.
    """
    texts = docs.select(to_valid_utf8(text).alias("text"))
    word_counts = _count_words(texts)
    n_docs = texts.count()
    n_distinct, n_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    in_lexicon = (col("count") >= _find_min_count(word_counts, lexicon_words)) & (
        length("word") <= 64
    )
    top_words = (
        word_counts.filter(in_lexicon)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["count"].to_numpy(),
        min(shortlist, len(top_words)),
    )
    shortlist_counts = lexicon.counts[: lexicon.shortlist] + _PSEUDO_COUNT
    other_mass = float(
        n_words + _PSEUDO_COUNT * (n_distinct + 1) - shortlist_counts.sum()
    )
    network = GRUNetwork(
        np.array([n_docs + _PSEUDO_COUNT, other_mass, *shortlist_counts]),
        hidden,
        classes,
    )
    for round_index in range(passes * averagings):
        shard = texts.filter(
            pmod(xxhash64("text"), lit(averagings)) == round_index % averagings
        )
        decayed_rate = rate * (1 - round_index / (passes * averagings))
        network.parameters = _train_and_average(
            shard, network, lexicon, steps, decayed_rate
        )
    total_mass = n_words + n_docs + _PSEUDO_COUNT * (n_distinct + (n_docs > 0) + 1)
    oov_counts = word_counts.filter(~in_lexicon)
    return TextModel(
        network, lexicon, oov_counts, n_docs, n_words + n_docs, total_mass, other_mass
    )


@keeping_only_result
def score_texts(docs: DataFrame, model: TextModel, *, text: str = "text") -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known`, `base_score` and `score`.

    Both scores are log10 probabilities of all tokens, including the end-of-document token.
    `base_score` uses unigram counts with add-0.5 smoothing. `score` uses the network, which carries
    its hidden state through the whole text regardless of length. Null and empty texts contain only
    the end-of-document token. All rows are preserved, and identical texts get the same scores up
    to rounding. Existing columns with the same names as the added ones are overwritten.
    """
    partial_scores = materialize(_score_in_vocabulary(docs, model, text))
    oov_words = partial_scores.select("serial", explode("unlisted").alias("word"))
    oov_adjustments = (
        lookup(oov_words, model.unlisted_counts, ["word"])
        .groupBy("serial")
        .agg(
            count("*").alias("also_known"),
            F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("gain"),
        )
    )
    score_adjustment = coalesce("gain", lit(0.0))
    row = (
        col("row")
        .withField("n_tokens", col("n_tokens"))
        .withField("n_known", col("n_known") + coalesce("also_known", lit(0)))
        .withField("base_score", col("base_score") + score_adjustment)
        .withField("score", col("score") + score_adjustment)
        .dropFields(text)
    )
    return (
        partial_scores.join(oov_adjustments, "serial", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), NOT_WHITE_SPACE)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_texts in (batch["text"] for batch in batches):
            for sub_batch in (
                batch_texts[chunk] for chunk in chunks(batch_texts, _SCORING_BYTES)
            ):
                words = pa.chunked_array(
                    _tokenize(sub_batch[chunk]).spellings()
                    for chunk in chunks(sub_batch)
                )
                distinct_words, counts = words.value_counts().flatten()
                yield pa.record_batch(
                    {"word": distinct_words.cast(pa.binary()), "count": counts}
                )

    partial_counts = texts.mapInArrow(count_batch_words, "word binary, count long")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _find_min_count(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that keeps at most `max_words` words.

    The unpartitioned window is safe because there are few distinct counts.
    """
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    excluded_counts = histogram.select(
        when(cumulative_words > max_words, col("count")).alias("count")
    )
    return (excluded_counts.agg(F.max("count")).first()[0] or 0) + 1


def _train_and_average(
    texts: DataFrame,
    network: GRUNetwork,
    lexicon: Lexicon,
    bptt_steps: int,
    learning_rate: float,
) -> np.ndarray:
    broadcast_model = broadcast_with_classes(texts.sparkSession, (network, lexicon))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_network, local_lexicon = broadcast_model.value
        token_streams = (
            local_lexicon.symbols(*local_lexicon.read(batch["text"])[:2])
            for batch in batches
        )
        parameters, n_tokens = local_network.trained_on(
            token_streams, bptt_steps, learning_rate
        )
        return n_tokens * np.append(parameters, 1)

    weighted_sum = sum_over_partitions(
        texts, train_partition, len(network.parameters) + 1
    )
    broadcast_model.destroy()
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else network.parameters
    )


def _score_in_vocabulary(docs: DataFrame, model: TextModel, text: str) -> DataFrame:
    """Score documents, treating words outside the lexicon (`unlisted`) as unseen in training."""
    broadcast_model = broadcast_with_classes(
        docs.sparkSession, (model.network, model.lexicon)
    )
    n_docs = model.documents
    total_mass = model.total_mass
    other_mass = model.other_mass

    def score_batch(texts: pa.Array) -> tuple:
        network, lexicon = broadcast_model.value
        word_ids, doc_lengths, oov_words = lexicon.read(texts)
        offsets = lengths_to_offsets(doc_lengths)
        n_tokens = doc_lengths + 1
        log_counts = np.log10(np.append(lexicon.counts, 0) + _PSEUDO_COUNT)
        log_count_sums = sum_runs(log_counts[word_ids], offsets) + math.log10(
            n_docs + _PSEUDO_COUNT
        )
        log_probs_given_other = log_counts - math.log10(other_mass)
        log_probs_given_other[: lexicon.shortlist] = 0
        network_scores = network.log_likelihoods(
            lexicon.symbols(word_ids, doc_lengths), n_tokens
        ) / math.log(10)
        n_oov = sum_runs((word_ids < 0).astype(np.int32), offsets)
        return (
            n_tokens,
            doc_lengths - n_oov + (n_docs > 0),
            log_count_sums - n_tokens * math.log10(total_mass),
            network_scores + sum_runs(log_probs_given_other[word_ids], offsets),
            to_list_array(lengths_to_offsets(n_oov), oov_words),
        )

    rows = docs.select(
        struct("*").withField(text, lit(0)).alias("row"),
        to_valid_utf8(text).alias("text"),
    )
    schema = "n_tokens long, n_known long, base_score double, score double, unlisted array<binary>"
    scored = with_arrow_columns(
        rows, [col("text")], score_batch, schema, _SCORING_BYTES
    )
    return scored.drop("text").withColumn("serial", monotonically_increasing_id())
