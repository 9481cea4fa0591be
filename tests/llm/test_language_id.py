"""Tests for language identification on held-out texts in three synthetic languages."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridreach.llm.language_id import Ftrl, identify_language, train_language_model
from gridreach.llm.training import SampleBound
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe

SCHEMA = "doc_id bigint, text string, lang string"
# The first two languages share syllables, so short texts can be ambiguous.
LANGUAGES = {"aa": SYLLABLES[:18], "bb": SYLLABLES[4:], "cc": "жа ки мо ру".split()}


def make_examples(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(LANGUAGES), k=count)
    texts = [
        prose(rng, rng.randint(max_words // 4 + 1, max_words), LANGUAGES[lang])
        for lang in languages
    ]
    return list(zip(range(count), texts, languages))


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = make_examples(1, 3000, 3)
    rows += [rows[0], (None, "ba", "aa"), (-1, None, "aa"), (-2, "x", None)]
    return with_clashing_columns(create_dataframe(spark, SCHEMA, rows))


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_model(training_docs)


def outcomes(model, rows) -> tuple[np.ndarray, np.ndarray]:
    probabilities = model.probabilities(pa.array([text for _, text, _ in rows]))
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == [
        language for *_, language in rows
    ]
    return is_correct, probabilities.max(axis=1)


def test_identifies_language_of_held_out_texts(model):
    assert outcomes(model, make_examples(2, 500, 30))[0].mean() >= 0.98


def test_scores_are_calibrated_on_short_texts(model):
    is_correct, scores = outcomes(model, make_examples(3, 3000, 3))
    assert is_correct.mean() < 0.95 and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.03
    )


def test_l1_penalty_sparsifies_weights_and_idf_is_independent_of_sample(
    training_docs, model
):
    sparse_model = train_language_model(
        training_docs, SampleBound(rows=2000), Ftrl(l1=1.0)
    )
    assert 0 < len(sparse_model.buckets) < len(model.buckets) / 3
    assert np.array_equal(sparse_model.idf, model.idf)


def test_edge_case_rows(spark, model):
    prefix = prose(Random(4), 200, LANGUAGES["aa"])
    long_text = (
        prefix + " жаки мору" * 100_000 + prose(Random(5), 9000, LANGUAGES["cc"])
    )
    rows = [(None, None), (1, ""), (2, "12 + 3 😀"), (3, long_text), *[(4, "ЖАКИ")] * 2]
    result = check_and_drop_clashing_columns(
        identify_language(with_clashing_columns(documents(spark, rows)), model)
    )
    predictions = [
        (row["doc_id"], row["lang_pred"], row["score"] > 0) for row in result
    ]
    assert_same_rows(
        predictions,
        [(doc_id, "und", False) for doc_id in (None, 1, 2)]
        + [(doc_id, "cc", True) for doc_id in (3, 4, 4)],
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert_same_rows(
        identify_language(documents(spark, [(1, "x")]), zero_weight_model),
        [(1, "x", "aa", 1 / 3)],
    )


def test_empty_input(spark):
    untrained_model = train_language_model(create_dataframe(spark, SCHEMA, []))
    assert_same_rows(
        identify_language(documents(spark, [(1, "text")]), untrained_model),
        [(1, "text", "und", 0.0)],
    )
    assert identify_language(documents(spark, []), untrained_model).collect() == []
