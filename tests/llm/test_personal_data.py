"""All names, addresses, numbers and keys in this file are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.entity_tagger import SPANS_SCHEMA, fit_tagger
from quarterbook.llm.personal_data import (
    bootstrap_tagger,
    find_personal_data,
    pattern_spans,
    redact_spans,
)
from quarterbook.llm.planted_mentions import inject_synthetic_mentions
from quarterbook.llm.skip_chain import SKIP, Field, Graph
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tests.support import physical_plan, records

FRAGMENTS = [
    *"a@.-+ ()é07",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
    "x@y.z",
]


def generate_sentences(rng: random.Random) -> str:
    return " ".join(
        generate_text(rng, rng.randint(1, 12)).capitalize() + "." for _ in range(20)
    )


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(3)
    texts_with_secrets = [
        f'{generate_sentences(rng)} token = "{rng.randbytes(20).hex()}" ou'
        for _ in range(60)
    ]
    rows = [
        *enumerate([generate_sentences(rng) for _ in range(300)] + texts_with_secrets),
        *EDGE_CASE_ROWS,
    ]
    return bootstrap_tagger(table(spark, rows, clashing=True), 600)


def get_detected_spans(spark, tagger, text: str) -> list[tuple]:
    spans = find_personal_data(table(spark, [(1, text)]), tagger).first().spans
    return [(span.kind, text[span.start : span.end]) for span in spans]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number: str) -> bool:
        products = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(number[::-1])
        )
        return 12 <= len(number) <= 19 and sum(map(int, products)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "text, tolerance",
    [("Ann Lee, Bob and then LEE", 1e-6), ("Ann Lee met the Ann Lees", 0.02)],
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    text, tolerance
):
    graph = Graph.of(pa.array([text]))
    crf = Field.untrained(["a", "b"], np.unique(graph.features))
    crf = replace(
        crf, parameters=np.random.default_rng(0).normal(0, 0.4, len(crf.parameters))
    )
    graph, (unary, pairwise) = graph.indexed(crf.features), crf.views(crf.parameters)
    assert graph.edges[SKIP].size

    marginals = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_score = sum(
            pairwise[kind][tuple(labels[endpoints])].sum()
            for kind, endpoints in enumerate(graph.edges)
        )
        marginals[labels, range(4)] += np.exp(
            unary[labels, graph.features].sum() + edge_score
        )
    np.testing.assert_allclose(
        crf.beliefs(graph)[0], marginals / marginals.sum(axis=0), atol=tolerance
    )


@pytest.mark.parametrize("mentions", [1, 40])
def test_tags_person_mentions_using_long_range_context(spark, field, chance, mentions):
    body = (
        f"{generate_sentences(chance)} Everyone likes Quorlan. {generate_sentences(chance)} "
        * mentions
    )
    assert get_detected_spans(spark, field, body) == []
    text_with_context = f"Ça, we spoke to Mrs. Quorlan about it. {body}"
    assert get_detected_spans(spark, field, text_with_context) == [
        ("person", "Quorlan")
    ] * (mentions + 1)


@pytest.mark.parametrize("times", [1, 2, 9])
def test_repeated_values_keep_the_same_entity_type(spark, field, chance, times):
    secret = "9f3b7c01d2e84a65b0c9e7f1a3d5c8b2"
    ssn = "123-45-6789"
    snippet = f'token = "{secret}"\nSSN: {ssn}\nOrder 5551234567890 has shipped.'
    text = "\n".join(f"{generate_sentences(chance)}\n{snippet}" for _ in range(times))
    assert (
        get_detected_spans(spark, field, text)
        == [("secret", secret), ("id_number", ssn)] * times
    )


def test_detects_secrets_despite_unlabelled_secrets_in_training_data(
    spark, field, chance
):
    secret, digest = (chance.randbytes(20).hex() for _ in range(2))
    text = f'{generate_sentences(chance)} token = "{secret}" ou commit {digest} ou'
    assert get_detected_spans(spark, field, text) == [("secret", secret)]


def test_held_out_precision_and_recall(spark, field, chance):
    background_df = table(
        spark, [(doc_id, generate_sentences(chance)) for doc_id in range(1000, 1060)]
    )
    labelled_df = (
        inject_synthetic_mentions(background_df, 60)
        .filter("length(text) > 900")
        .withColumnRenamed("spans", "truth")
    )
    rows = records(find_personal_data(labelled_df, field))
    true_spans, predicted_spans = (
        {(n, *span.values()) for n, row in enumerate(rows) for span in row[column]}
        for column in ("truth", "spans")
    )
    assert (
        len(true_spans & predicted_spans)
        >= 0.9 * max(len(true_spans), len(predicted_spans))
        > 100
    )
    assert not any(
        row["spans"] for row in records(find_personal_data(background_df, field))
    )


def test_pattern_matches_are_preserved_and_can_be_redacted(spark, field):
    text = "🙂 Dear Jane Doe, write to jd@example.com or call +1 555 010 0199 from 10.0.0.1."
    result_df = find_personal_data(table(spark, [(1, text), (2, None), (3, "")]), field)
    assert "Exchange" not in physical_plan(result_df)
    assert [span.kind for span in result_df.first().pattern_spans] == [
        "email",
        "phone",
        "ip",
    ]
    expected = [
        "🙂 Dear [person], write to [email] or call [phone] from [ip].",
        None,
        "",
    ]
    assert [row[0] for row in result_df.select(redact_spans()).collect()] == expected


def test_handles_edge_case_rows(spark, field):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "9" * 200_000 + "@" + "a" * 200_000),
        (2, "0" * 9000 + ".1.1.1"),
    ]
    actual = records(find_personal_data(table(spark, rows, clashing=True), field))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert not any(row["spans"] for row in actual[: len(EDGE_CASE_ROWS)])
    assert [row["pattern_spans"] for row in actual[-2:]] == [
        [],
        [{"kind": "ip", "start": 0, "end": 9006}],
    ]


def test_spans_are_consistent_across_batch_chunks(spark, field, chance):
    texts = [
        f"Dear Jane Doe, {generate_text(chance, 9000, 'fr')} {n}@example.com"
        for n in range(3)
    ]
    docs_df = table(spark, list(enumerate([*texts, None] * 15))).coalesce(1)
    spans = [row["spans"] for row in records(find_personal_data(docs_df, field))]
    assert len(spans[0]) == 2 and spans == spans[:4] * 15


def test_empty_tables(spark, field):
    assert records(find_personal_data(table(spark, []), field)) == []
    assert get_detected_spans(spark, field, "") == []
    untrained_tagger = fit_tagger(
        spark.createDataFrame([], f"text string, spans {SPANS_SCHEMA}"), averagings=1
    )
    assert get_detected_spans(spark, untrained_tagger, "Dear Jane, a@b.c") == [
        ("email", "a@b.c")
    ]
