import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from quarterbook.llm.fm_index import FMIndex, build_suffix_array
from quarterbook.llm.queries import benchmark_overlap
from quarterbook.named_queries import result_sql
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, words_of
from tests.support import assert_same_rows, physical_plan, records


def items(spark, rows: list[tuple]):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    text = [*symbols, 5, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    index = FMIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "block_bytes": 500}])
def test_find_contamination_matches_brute_force_search(spark, chance, options):
    passages = [generate_text(chance, size) for size in (1, 3, 9, 10, 11, 30, 60)]
    benchmark = [
        *enumerate(passages, 7),
        (100, passages[5]),
        (100, passages[5]),
        (1, None),
        (2, "?"),
    ]
    texts = [
        generate_text(chance, 20) + " " + " ".join(passages[3].split()[:5]),
        " ".join(passages[3].split()[5:]),
    ]
    for _ in range(40):
        parts = [
            " ".join(passage.split()[chance.choice([0, 0, 2]) :])
            for passage in chance.sample(passages, 2)
        ]
        texts.append(
            f"é {generate_text(chance, 9)} {parts[0].upper()}{chance.choice([' ', ' ü '])}{parts[1]}."
        )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = find_contamination(
        table(spark, rows, clashing=True), items(spark, benchmark), **options
    )
    result = records(result.withColumn("rest", remove_spans()))
    assert len(result) == len(rows)
    for row in result:
        words, hit_positions, matched_ids = words_of(row["text"]), set(), set()
        for item_id, item_words in (
            (item_id, words_of(text)) for item_id, text in benchmark
        ):
            n = min(10, len(item_words))
            ngrams = {
                tuple(item_words[pos : pos + n])
                for pos in range(len(item_words) - n + 1)
            } - {()}
            for pos in (
                pos
                for pos in range(len(words))
                if tuple(words[pos : pos + n]) in ngrams
            ):
                hit_positions.update(range(pos, pos + n))
                matched_ids.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert len(row["spans"]) == sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )
        assert words_of(row["rest"]) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row["rest"] == row["text"]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = table(spark, EDGE_CASE_ROWS, clashing=True)
    clean_docs = drop_contaminated(docs, items(spark, [(None, "the same")]))
    assert records(clean_docs) == [
        row for row in records(docs) if "the same" not in (row["text"] or "")
    ]
    assert "Exchange" not in physical_plan(clean_docs)


def test_empty_tables(spark):
    assert (
        records(find_contamination(table(spark, []), items(spark, [(1, "word")]))) == []
    )
    result = find_contamination(
        table(spark, [(1, "two words")]), items(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result.spans) == (2, 0, [])
    assert (
        find_contamination(table(spark, [(1, None)]), items(spark, [(1, "word")]))
        .first()
        .n_hit
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_archive):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_archive}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(result_sql(benchmark_overlap))).to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_archive), expected)
