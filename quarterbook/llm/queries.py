"""Queries that run each operator on a whole corpus with its default parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from quarterbook.llm.corpus import benchmark, documents, embeddings
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.language_id import fit_language_model, identify_languages
from quarterbook.llm.licences import scan_licences
from quarterbook.llm.line_dedup import dedupe_lines
from quarterbook.llm.lm_scoring import fit_text_model, score_texts
from quarterbook.llm.near_duplicates import near_duplicate_classes
from quarterbook.llm.neighbours import nearest_neighbours
from quarterbook.llm.personal_data import (
    PATTERN_KINDS,
    bootstrap_tagger,
    find_personal_data,
)
from quarterbook.llm.segmentation import sample_pieces
from quarterbook.llm.token_store import read_token_store, write_token_store
from quarterbook.session import create_scratch_folder


def sampled_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    encoded = sample_pieces(documents(spark, corpus))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def licence_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and licence notices."""
    return scan_licences(documents(spark, corpus))


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line in the corpus."""
    return dedupe_lines(documents(spark, corpus).select("doc_id", "text"))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = documents(spark, corpus).withColumn("held_out", _is_held_out(3))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""
    docs = documents(spark, corpus)
    regex_spans = col("pattern_spans")
    fields = ("kind", "start", "end")
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(
            _count_occurrences(regex_spans.kind, kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(regex_spans, *fields), 256).alias("base_sha256"),
        _format_spans(col("spans"), *fields).alias("spans"),
    )


def stored_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store_path = create_scratch_folder(spark, "tokens")
    write_token_store(documents(spark, corpus), store_path)
    stored_docs = read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches and the spans to remove."""
    return find_contamination(
        documents(spark, corpus), benchmark(spark, corpus)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("removal_spans"),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's log10 probability, with a fifth of them held out of training."""
    docs = documents(spark, corpus).select(
        "doc_id", _is_held_out(5).alias("held_out"), "text"
    )
    model = fit_text_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(documents(spark, corpus))


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    return nearest_neighbours(embeddings(spark, corpus), col("vec_id") % 100 == 0)


def _count_occurrences(values: Column, value: str) -> Column:
    return (size(values) - size(array_remove(values, value))).cast("long")


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1)


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
