"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. Handling of nulls, empty texts and duplicate rows depends on each stage's operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridreach.llm.frames import unique_column_name
from gridreach.llm.line_dedup import remove_repeated_lines
from gridreach.llm.mixing import mix_sources, explode_copies
from gridreach.llm.near_dedup import drop_near_duplicates
from gridreach.llm.piece_encoding import encode_pieces
from gridreach.llm.piece_model import PieceModel
from gridreach.llm.queries import (
    BUDGET_RATIO,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from gridreach.llm.toxicity import score_toxicity
from gridreach.sources.datasets import load
from gridreach.storage.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, toxicity_model(spark, sf_dir), score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines already seen in earlier documents, and drop documents that become empty as a result."""
    deduped_df = remove_repeated_lines(
        _select_with_row_struct(docs, "doc_id", "text")
    ).filter("lines_removed = 0 OR text != ''")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, min_jaccard=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero, one or two times."""
    mixed_df = mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source"),
        SOURCE_WEIGHTS,
        BUDGET_RATIO,
    )
    return explode_copies(mixed_df).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids`` and add the token count as ``n_tokens``."""
    return encode_pieces(docs, PieceModel.load()).withColumn(
        "n_tokens", F.array_size("token_ids").cast("long")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet for the next to read.

    Output is written under ``out_dir``, which defaults to a new directory on the cluster's shared storage.
    """
    workspace = Workspace(spark, out_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that protects all columns from being overwritten."""
    return docs.select(*required_cols, F.struct("*").alias("row"))
