"""Tests for the toxicity classifier on held-out texts. All insults are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from gridreach.llm.toxicity import score_toxicity, train_toxicity_model
from gridreach.llm.training import SampleBound, sample_labelled_docs
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobblewort", "snurkfacer", "twizzlehoch", "crudwhomper"]
MISSPELT_INSULTS = ["grobblew0rt", "snurkfacerrr", "Twizzlehok!", "krudwhomper"]


def text(rng: Random, insults: list[str]) -> str:
    tokens = words(rng, rng.randint(20, 90)) + (
        rng.choices(insults, k=3) if insults else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng, labels = Random(1), [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    docs = [(doc_id, text(rng, INSULTS * toxic)) for doc_id, toxic in labels] + [
        (None, "x"),
        (400, None),
        (401, ""),
    ]
    labels += [(None, 1), (400, 0), (401, None), (999, 1), labels[0]]
    return train_toxicity_model(
        with_clashing_columns(documents(spark, docs + docs[:3])),
        with_clashing_columns(create_dataframe(spark, LABELS_SCHEMA, labels)),
    )


@pytest.mark.parametrize(
    "insults", [[], INSULTS, MISSPELT_INSULTS], ids=["clean", "toxic", "misspelt"]
)
def test_classifies_held_out_texts(model, insults):
    rng = Random(2)
    scores = model.scores(pa.array([text(rng, insults) for _ in range(200)]))
    assert ((scores >= 0.5) == bool(insults)).mean() >= 0.97


def test_edge_case_rows(spark, model):
    rng = Random(3)
    long_text = prose(rng, 100_000)
    toxic_text = " ".join(text(rng, INSULTS) for _ in range(6))
    rows = [
        (None, None),
        (1, ""),
        (2, " ?! "),
        (3, long_text),
        (4, f"{long_text} {toxic_text}"),
        *[(5, toxic_text)] * 2,
    ]
    scored_rows = check_and_drop_clashing_columns(
        score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if row["doc_id"] in (None, 1)}) == 1
    assert_same_rows(
        [(row["doc_id"],) for row in scored_rows if row["score"] >= 0.5],
        [(4,), (5,), (5,)],
    )


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.scores(pa.array(INSULTS)).max() < 0.5
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs_df = documents(spark, [(doc_id, f"{doc_id:10}") for doc_id in range(2000)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 20 = 0 AS label")
    sample = sample_labelled_docs(
        docs_df, labels_df, SampleBound(rows=100, text_bytes=800)
    ).collect()
    assert len(sample) == 80 and 25 < sum(row.label for row in sample) < 55
    assert (
        sample_labelled_docs(
            docs_df.repartition(3), labels_df, SampleBound(rows=100, text_bytes=800)
        ).collect()
        == sample
    )
