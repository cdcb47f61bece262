"""Readers for a corpus, a directory of Parquet tables. Package queries take `(spark, corpus)`."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.archive import table_path


def documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the training documents: `doc_id`, `text`, `lang` and any additional columns."""
    return spark.read.parquet(table_path(corpus, "documents"))


def benchmark(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(table_path(corpus, "benchmark"))


def embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the embedding vectors: `vec_id` and `embedding`."""
    return spark.read.parquet(table_path(corpus, "embeddings"))
