import random
from dataclasses import replace

import numpy as np
import pytest

from quarterbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_text, table
from tests.support import records


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [(None, "1234", "digits"), (None, None, "nothing"), *EDGE_CASE_ROWS]
    return fit_language_model(
        table(spark, rows, clashing=True), documents_per_language=15
    )


def test_model_has_one_distribution_per_label_with_alphabetic_text(model):
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_held_out_accuracy(spark, model, chance):
    rows = [
        (0, generate_text(chance, 4, lang).title(), lang)
        for lang in list(SYLLABLES) * 50
    ]
    predictions = records(identify_languages(table(spark, rows), model))
    assert sum(row["lang_pred"] == row["lang"] for row in predictions) >= 148


def test_prediction_uses_full_text(spark, model, chance):
    text = f"{generate_text(chance, 5000, 'de')} {generate_text(chance, 15_000, 'fr')}"
    assert (
        identify_languages(table(spark, [(1, text)]), model).first().lang_pred == "fr"
    )


def test_handles_edge_case_rows(spark, model):
    docs = table(spark, EDGE_CASE_ROWS, clashing=True)
    predictions = records(identify_languages(docs, model))
    assert [(row["doc_id"], row["text"]) for row in predictions] == EDGE_CASE_ROWS
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    keep_mask = [
        row["lang_pred"] == "en" and row["score"] >= 0.8 for row in predictions
    ]
    expected = [row for row, keep in zip(records(docs), keep_mask) if keep]
    assert (
        expected
        and records(filter_by_language(docs, model, languages=["en"])) == expected
    )


def test_tie_resolves_to_first_language(spark, model):
    tied_model = replace(
        model,
        languages=["a", "b"],
        log_probabilities=model.log_probabilities[:, [0, 0]],
    )
    prediction = identify_languages(table(spark, [(1, "word")]), tied_model).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_tables(spark, model):
    assert records(identify_languages(table(spark, []), model)) == []
    empty_model = fit_language_model(table(spark, []))
    assert (
        identify_languages(table(spark, [(1, "word")]), empty_model).first().lang_pred
        == "und"
    )
    assert filter_by_language(table(spark, [(1, "word")]), empty_model).count() == 0
