"""Tests for the pipeline on a corpus seeded with one case per stage. The texts and the insult are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridreach.llm.piece_model import PieceModel
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, write_dataset

# The last four column names deliberately collide with operator output columns.
SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
            score string, size string, lines_removed string, row string"""
TOXIC, COPY, QUOTING, NEAR_COPY, NULL_TEXT, EMPTY, LONG = range(200, 207)


def write_corpus(data_dir, texts, labels) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][len(text or "") % 3],
            len(text or ""),
            *"wxyz",
        )
        for doc_id, text in texts
    ]
    write_dataset(data_dir, "labels", "doc_id bigint, toxic int", labels)
    return write_dataset(data_dir, "documents", SCHEMA, rows)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Run the pipeline and return the input documents and each stage's output, keyed by name."""
    rng = Random(1)
    base_dir = tmp_path_factory.mktemp("pipeline")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    texts = {
        doc_id: prose(rng, 120) + " grobblewort" * 4 * toxic
        for doc_id, toxic in [*labels, (TOXIC, 1)]
    }
    texts |= {
        COPY: texts[1],
        QUOTING: f"My own words.\n{texts[2]}",
        NEAR_COPY: f"{texts[3]} more",
        NULL_TEXT: None,
    }
    texts |= {EMPTY: "", LONG: prose(rng, 20_000), None: "without an id"}
    data_dir = write_corpus(base_dir / "data", [*texts.items(), (5, texts[5])], labels)
    corpus_pipeline.run(spark, data_dir, str(base_dir / "out"))
    stage_outputs = {
        name: pq.read_table(base_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "documents": pq.read_table(f"{data_dir}/documents.parquet"),
        **stage_outputs,
    }


def ids(table) -> Counter:
    return Counter(table["doc_id"].to_pylist())


def test_each_filter_drops_only_expected_documents(stages):
    assert set(ids(stages["documents"]) - ids(stages["toxicity"])) == {
        *range(100, 130),
        TOXIC,
    }
    assert set(ids(stages["toxicity"]) - ids(stages["line_dedup"])) == {COPY}
    assert set(ids(stages["line_dedup"]) - ids(stages["near_dedup"])) == {NEAR_COPY}


def test_removes_quoted_passage_and_updates_n_chars(stages):
    (row,) = [
        row for row in stages["near_dedup"].to_pylist() if row["doc_id"] == QUOTING
    ]
    assert (row["text"], row["n_chars"]) == ("My own words.", 13)


def test_removes_lines_of_edited_quotation_that_align_with_source(spark, tmp_path):
    opening = "The opening of the passage."
    ending = "The ending of the passage."
    texts = ["Yes.\nFirst.", f"{opening}\nLeft out.\nYes.\n{ending}"]
    quoting_text = f"Mine.\nYes.\nAlso mine.\n{opening}\nYes.\nPut in.\n{ending}"
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, enumerate([*texts, quoting_text])), str(tmp_path)
    )
    assert_same_rows(
        deduped_df, enumerate([*texts, "Mine.\nYes.\nAlso mine.\nPut in."])
    )


def test_aligns_quotation_with_source_when_its_lines_first_appear_elsewhere(
    spark, tmp_path
):
    opening = "The opening of the passage."
    ending = "The ending of the passage."
    earlier_texts = ["Yes.\nFirst.", f"{ending}\nSecond.\n{opening}"]
    source_text = f"{opening}\nLeft out.\nYes.\n{ending}"
    quoting_text = f"Mine.\nYes.\nAlso mine.\n{opening}\nYes.\nPut in.\n{ending}"
    docs_df = documents(spark, enumerate([*earlier_texts, source_text, quoting_text]))
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert_same_rows(
        deduped_df,
        enumerate([*earlier_texts, "Left out.", "Mine.\nYes.\nAlso mine.\nPut in."]),
    )


def test_aligns_edited_quotation_after_reordering(spark, tmp_path):
    opening = "The opening of the passage."
    ending = "The ending of the passage."
    longer_block = "\n".join(f"Line {i} of the longer sequel." for i in range(5))
    source_text = (
        f"{opening}\nLeft out.\nYes.\nAlso left out.\n{ending}\n{longer_block}"
    )
    quoting_text = (
        f"Mine.\n{longer_block}\nAlso mine.\n{opening}\nYes.\nPut in.\n{ending}"
    )
    docs_df = documents(spark, enumerate([source_text, quoting_text]))
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert_same_rows(deduped_df, enumerate([source_text, "Mine.\nAlso mine.\nPut in."]))


def test_mixing_upsamples_deduplicated_documents(stages):
    deduped_counts = ids(stages["near_dedup"])
    mixed_counts = ids(stages["mixing"])
    assert (
        mixed_counts <= deduped_counts + deduped_counts
        and mixed_counts.total() > deduped_counts.total()
    )


def test_all_stages_except_last_preserve_input_columns(stages):
    for table in list(stages.values())[:-1]:
        assert table.column_names == stages["documents"].column_names
        assert [set(values.to_pylist()) for values in table.columns[-4:]] == [
            {letter} for letter in "wxyz"
        ]


def test_token_ids_decode_to_mixing_output(stages):
    encoded = stages["sentencepiece"]
    mixed_rows = stages["mixing"].to_pylist()
    decoded = zip(
        encoded["doc_id"].to_pylist(),
        PieceModel.load().decode(encoded["token_ids"].combine_chunks()),
    )
    assert Counter(decoded) == Counter(
        (row["doc_id"], row["text"] or "") for row in mixed_rows
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
