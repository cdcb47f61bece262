from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from quarterbook.llm.segmentation import decode_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_text, table
from tests.support import records


def write_corpus(output_dir, docs_df, benchmark_text: str) -> str:
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = table(docs_df.sparkSession, [(1, benchmark_text)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture
def clean(chance) -> list[tuple]:
    doc_ids = [*range(15), 14, None, None]
    return [
        (doc_id, generate_text(chance, 120, lang), lang)
        for doc_id, lang in zip(doc_ids, list(SYLLABLES) * 6)
    ]


def test_each_stage_drops_expected_documents(spark, tmp_path, chance, clean):
    benchmark_text = generate_text(chance, 25)
    unique_text = generate_text(chance, 40)
    dirty_rows = [
        (100, "12345 !!!", "en"),
        (101, clean[0][1], "en"),
        (102, f"{unique_text}\n{clean[3][1]}", None),
        (103, clean[6][1][:400] + clean[6][1][400:].replace(" ", "\n", 1), "en"),
        (104, f"{generate_text(chance, 60)} {benchmark_text}", "en"),
        clean[1],
    ]
    edge_cases = [(*row, "en") for row in EDGE_CASE_ROWS]
    corpus_dir = write_corpus(
        tmp_path,
        table(spark, clean + dirty_rows + edge_cases, clashing=True),
        benchmark_text,
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.filter("doc_id BETWEEN 100 AND 199").collect()
        )
    assert list(remaining_ids_by_stage.values()) == [
        [101, 102, 103, 104],
        [102, 103, 104],
        [102, 104],
        [102],
        [102],
    ]

    actual = records(decode_pieces(docs_df))
    language_id_rows = records(spark.read.parquet(f"{tmp_path}/language_id"))
    retained_edge_cases = {
        (row["doc_id"], row["text"]) for row in language_id_rows
    } & set(EDGE_CASE_ROWS)
    assert EDGE_CASE_ROWS[-1] in retained_edge_cases and retained_edge_cases.isdisjoint(
        EDGE_CASE_ROWS[:4]
    )
    expected = [*(row[:2] for row in clean), (102, unique_text), *retained_edge_cases]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "mine" for row in actual
    )


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, table(spark, []), "passage")
    )
    assert "piece_ids" in result_df.columns and records(result_df) == []
