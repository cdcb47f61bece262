"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language has its own distribution over the pieces of one fixed, public vocabulary, fitted by
expectation maximisation (EM). A text is assigned the language with the highest likelihood.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from quarterbook.llm.arrays import lengths_to_run_ids
from quarterbook.llm.frames import (
    bounded_sample,
    chunks,
    broadcast_with_classes,
    sum_over_partitions,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.lattice import Lattice, PieceVocabulary
from quarterbook.llm.words import LETTERS, Words, distinct, surround
from quarterbook.session import materialize, scratch_scope

UNDETERMINED = "und"
# Limits the broadcast model to 128 MB for 32,000 pieces.
MAX_LANGUAGES = 500
# Pseudocounts added per language, distributed according to the vocabulary's prior.
_SMOOTHING = 100.0
_WORD_SCORES_PER_CHUNK = 32 << 20
_CELLS_PER_LATTICE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    pieces: PieceVocabulary
    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    model_file: str | None = None,
    *,
    documents_per_language: int = 1000,
    iterations: int = 3,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on at most `documents_per_language` full texts per label, sampled by key.

    Rows with a null label, or whose text is null or has no letters, are ignored. If no rows remain,
    the model has no languages. Each iteration is one Spark job.
    """
    vocabulary = PieceVocabulary(model_file)
    valid_df = labelled_df.select(
        col(key).alias("key"),
        col(label).cast("string").alias("label"),
        to_valid_utf8(text).alias("text"),
    ).filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    with scratch_scope():
        sample_df = materialize(
            bounded_sample(valid_df, "key", documents_per_language, col("label"))
        )
        labels = sample_df.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
        log_prior = np.tile(vocabulary.log_prior[:, None], len(labels))
        model = LanguageModel(
            vocabulary, sorted(row.label for row in labels), log_prior
        )
        for _ in range(iterations):
            counts = _compute_expected_counts(sample_df, model) + _SMOOTHING * np.exp(
                log_prior
            )
            model = replace(
                model, log_probabilities=np.log(counts / counts.sum(axis=0))
            )
    return model


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, its posterior probability under a uniform language prior.

    Predictions depend only on the text, which is never truncated. A text that is null or has no
    letters gets `und` and 0, as does every text if the model has no languages. Ties go to the
    language that sorts first. Existing `lang_pred` and `score` columns are replaced; rows are
    otherwise unchanged.
    """
    if not model.languages:
        return docs_df.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = broadcast_with_classes(docs_df.sparkSession, model)

    def predict(texts: pa.Array) -> tuple:
        scores = log_likelihoods(broadcast_model.value, texts)
        predictions = pa.array(broadcast_model.value.languages).take(
            scores.argmax(axis=1)
        )
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, posterior, 0.0
        )

    schema = "lang_pred string, score double"
    chunk_bytes = _WORD_SCORES_PER_CHUNK // max(8, len(model.languages))
    return with_arrow_columns(
        docs_df, [to_valid_utf8(text)], predict, schema, chunk_bytes
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.8,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with at least `min_score`.

    Undetermined texts are dropped. Rows are returned unchanged, and input column names cannot
    collide with the prediction columns.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    nested_df = docs_df.select(struct("*").alias("row"))
    predictions_df = identify_languages(nested_df, model, text=f"row.{text}")
    is_allowed = col("lang_pred").isin(allowed_languages) & (
        col("lang_pred") != UNDETERMINED
    )
    return predictions_df.filter(is_allowed & (col("score") >= min_score)).select(
        "row.*"
    )


def log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the log probability of each text's lower-cased words under each language."""
    words, word_ids, counts = _extract_distinct_words(texts)
    word_scores = np.zeros((len(model.languages), len(words)))
    for chunk in chunks(words, _CELLS_PER_LATTICE // len(model.languages)):
        lattice = Lattice(model.pieces, words[chunk], model.log_probabilities)
        word_scores[:, chunk] = lattice.log_marginals().T
    text_ids = lengths_to_run_ids(counts)
    text_scores = [
        np.bincount(text_ids, scores.take(word_ids), len(texts))
        for scores in word_scores
    ]
    return np.stack(text_scores, axis=1)


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    tokens = Words.of(pc.utf8_lower(texts), LETTERS)
    words, word_ids = distinct(tokens.spellings())
    return surround(words, before=b" "), word_ids, tokens.counts()


def _compute_expected_counts(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = broadcast_with_classes(sample_df.sparkSession, model)
    shape = model.log_probabilities.shape

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = broadcast_model.value
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["label"].unique():
                language_id = local_model.languages.index(language.as_py())
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for chunk in chunks(texts):
                    words, word_ids, _ = _extract_distinct_words(texts[chunk])
                    lattice = Lattice(
                        local_model.pieces,
                        words,
                        local_model.log_probabilities[:, [language_id]],
                    )
                    counts[:, language_id] += lattice.expected_counts(
                        np.bincount(word_ids)
                    )
        return counts.ravel()

    counts = sum_over_partitions(
        sample_df.select("label", "text"), run_e_step, np.prod(shape)
    )
    broadcast_model.destroy()
    return counts.reshape(shape)
