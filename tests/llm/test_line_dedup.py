from collections import Counter
from fractions import Fraction

import pytest

from quarterbook.llm.line_dedup import dedupe_lines, drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    table,
    words_of,
)
from tests.support import measured, records


def naive_deduplicate_lines(texts: list[str], threshold: Fraction) -> list[str]:
    seen_token_sets, result = [], []
    for text in texts:
        unique_lines = []
        for line in text.split("\n"):
            tokens = set(words_of(line))
            if not tokens or all(
                len(tokens & seen) < threshold * len(tokens | seen)
                for seen in seen_token_sets
            ):
                unique_lines.append(line)
            seen_token_sets.append(tokens)
        result.append("\n".join(unique_lines))
    return result


@pytest.mark.parametrize("threshold, tile_rows", [("0.8", 4096), ("0.6", 6)])
def test_similarity_join_matches_brute_force(
    spark, chance, configure, threshold, tile_rows
):
    if tile_rows < 10:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = ["", "--"] * 5 + [" ".join(chance.sample("abcdefgh", 5)) for _ in range(60)]
    for size in (1, 4, 5, 9, 10, 20, 45, 150, 500):
        base = generate_text(chance, size)
        lines += [
            apply_random_edits(chance, base, chance.randint(0, size // 4))
            for _ in range(30)
        ]
        lines += [
            f"{base} {generate_text(chance, size // 4)}",
            base.upper().replace(" ", ", "),
        ]
    chance.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    docs_df = table(spark, list(enumerate(texts))[::-1]).repartition(3)
    result_df = dedupe_lines(
        docs_df, threshold=float(threshold), tile_rows=tile_rows
    ).orderBy("doc_id")
    assert [row["text"] for row in records(result_df)] == naive_deduplicate_lines(
        texts, Fraction(threshold)
    )


def test_does_not_shuffle_one_row_per_token(spark):
    texts = [" ".join(f"w{line}x{word}" for word in range(500)) for line in range(100)]
    docs_df = table(spark, [*enumerate(texts), (100, f"{texts[0]} more")]).coalesce(2)
    with measured(spark) as metrics:
        actual = records(dedupe_lines(docs_df))
    assert [row["doc_id"] for row in actual if row["n_removed"]] == [100]
    assert max(row_count for row_count, _ in metrics.shuffles) < 2000


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    near_duplicate_rows = [
        (1, "a b c d\n\na b c d e\nb c d e"),
        (None, f"{long_text} more\nnew"),
    ]
    tied_rows = [(2, "tied line\nx"), (2, "tied line\ny")]
    actual = records(
        dedupe_lines(
            table(
                spark, EDGE_CASE_ROWS + near_duplicate_rows + tied_rows, clashing=True
            )
        )
    )
    untied_counts = Counter(
        (row["doc_id"], row["text"], row["n_removed"])
        for row in actual
        if row["doc_id"] != 2
    )
    assert untied_counts == Counter(
        [*((*row, 0) for row in EDGE_CASE_ROWS), (1, "a b c d\n", 2), (None, "new", 1)]
    )
    assert sorted(
        (row["n_lines"], row["n_removed"]) for row in actual if row["doc_id"] == 2
    ) == [(2, 0), (2, 1)]
    assert all(row["row"] == row["firsts"] == row["a.b"] == "mine" for row in actual)


def test_drops_documents_with_all_words_removed(spark):
    docs_df = table(
        spark, [(1, "a b"), (2, "B, a\n..."), (3, None), (4, "..."), (5, "a b\nc")]
    )
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a b",
        3: None,
        4: "...",
        5: "c",
    }


def test_tables_without_tokens(spark):
    assert records(dedupe_lines(table(spark, []))) == []
    assert dedupe_lines(table(spark, [(1, None)])).first().n_lines == 0
