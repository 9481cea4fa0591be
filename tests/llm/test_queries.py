"""Tests for the queries on the sample tables against independent reference implementations."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from gridreach.llm import definitions, queries
from gridreach.llm.piece_model import DEFAULT_MODEL_FILE
from tests.support import assert_same_rows, connect_duckdb


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Return a column's values keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table.column(0).to_pylist(), table[column_name].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.nearest_by_inner_product, definitions.NEAREST_BY_INNER_PRODUCT),
        (queries.text_duplicates, definitions.TEXT_DUPLICATES),
    ],
    ids=["nearest", "duplicates"],
)
def test_query_matches_sql_definition(spark, sample_dir, query, definition):
    result_df = query(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(definition).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in column(sample_dir, "pages", "html").items()
    ]
    assert_same_rows(queries.page_main_texts(spark, sample_dir).drop("url"), expected)


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample_dir, texts):
    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in mixed_rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        1.5 * sum(row.size for row in mixed_rows), rel=0.01
    )
    assert all(row.taken <= 2 * row.size for row in mixed_rows)


def test_predicts_toxicity_for_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = column(data_dir, "labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
    )


def test_predicts_languages_for_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(languages) and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_secret_counts_and_span_hashes_match_reference(spark, sample_dir, texts):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }

    def summarise_secrets(text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialised_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(serialised_spans.count(kind) for kind in rules),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )

    expected = [(doc_id, *summarise_secrets(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.secret_spans(spark, sample_dir).drop("spans"), expected)


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_keeps_each_long_line_in_exactly_one_document(spark, sample_dir, texts):
    def count_docs_per_long_line(corpus) -> Counter:
        return Counter(
            line
            for text in corpus
            for line in set(map(str.strip, text.split("\n")))
            if len(line) >= 50
        )

    deduped_texts = [
        row.text
        for row in queries.texts_without_repeated_lines(spark, sample_dir).collect()
    ]
    assert len(deduped_texts) == len(texts) and count_docs_per_long_line(
        deduped_texts
    ) == Counter(count_docs_per_long_line(texts.values()).keys())


def test_keeps_all_dissimilar_embeddings(spark, sample_dir):
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in column(sample_dir, "embeddings", "label")
    ]
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)
