"""Queries that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.llm.embedding_dedup import embedding_duplicate_classes
from gridreach.llm.frames import sanitised_text
from gridreach.llm.html_extraction import extract_main_text
from gridreach.llm.language_id import identify_language, train_language_model
from gridreach.llm.line_dedup import remove_repeated_lines
from gridreach.llm.mixing import mix_sources
from gridreach.llm.near_dedup import near_duplicate_classes
from gridreach.llm.piece_encoding import decode_pieces, encode_pieces
from gridreach.llm.piece_model import PieceModel
from gridreach.llm.secret_scan import PATTERN_KINDS, find_secrets
from gridreach.llm.top_k import quantise_embeddings, top_inner_products
from gridreach.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from gridreach.sources.datasets import load

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    extracted_df = extract_main_text(load(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, using each at most twice."""
    mixed_df = mix_sources(
        load(spark, data_dir, "documents"), SOURCE_WEIGHTS, BUDGET_RATIO
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to steps of 1/64 and find the top 20 others by inner product for each id divisible by 20."""
    vectors_df = quantise_embeddings(load(spark, data_dir, "embeddings"), 64)
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 20 == 0),
        vectors_df,
        20,
        exclude_own_id=True,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored_df = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds for evaluation."""
    train_labels_df = load(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return train_toxicity_model(load(spark, data_dir, "documents"), train_labels_df)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its near-duplicate cluster and a representative flag."""
    return embedding_duplicate_classes(load(spark, data_dir, "embeddings"), 0.9)


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and token count, and whether decoding reproduces its text."""
    model = PieceModel.load(model_path)
    docs_df = load(spark, data_dir, "documents").select(
        "doc_id", "text", F.xxhash64(sanitised_text()).alias("digest")
    )
    return decode_pieces(encode_pieces(docs_df, model), model).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("text") == F.col("digest")).alias("round_trip"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and count the lines removed from each document."""
    cleaned_df = remove_repeated_lines(load(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "lines_removed",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at word-bigram Jaccard similarity >= 0.8 and flag each cluster's representative."""
    return near_duplicate_classes(
        load(spark, data_dir, "documents"), shingle_words=2, min_jaccard=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability, and whether it was held out of training."""
    docs_df = load(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions_df = identify_language(
        docs_df, train_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
