"""Prepare documents for training: filter by language, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

The corpus is a directory with `documents.parquet` and `benchmark.parquet`. Each stage's output is
written as Parquet and read back by the next, so losing an executor never reruns an earlier stage.

The first stage drops documents whose text is null, empty or has no letters. Null or duplicate keys
and nulls in other columns are allowed, and the third stage removes duplicate rows.
Extra columns pass through, unless the last stage adds one of the same name. Text is never
truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quarterbook.llm.corpus import benchmark, documents
from quarterbook.llm.decontamination import drop_contaminated
from quarterbook.llm.language_id import fit_language_model, filter_by_language
from quarterbook.llm.line_dedup import drop_duplicate_lines
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.segmentation import sample_pieces
from quarterbook.session import build_session, keeping_only_result


def identify_language(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in `lang`.

    Unlabeled documents are classified too. If no document has a label, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words.

    Recomputes `n_chars`. Text that is null or had no words to begin with is left unchanged.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the smallest key per near-duplicate group. Null text counts as empty."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. All other rows are unchanged."""
    return drop_contaminated(docs, benchmark(spark, corpus_dir))


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace the text with sampled token ids that decode back to it. Null text yields null ids."""
    return sample_pieces(docs).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents."""
    return _run_stages(documents(spark, corpus_dir), corpus_dir, STAGES)


@keeping_only_result
def _run_stages(docs: DataFrame, corpus_dir: str, stages: list) -> DataFrame:
    """Run the stages recursively, persisting each output before deleting the previous one."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, corpus_dir, upstream) if upstream else docs,
        corpus_dir,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
