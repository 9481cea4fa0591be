"""What the classifiers share: a bounded sample of labelled texts, and the softmax."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridreach.llm.frames import hash_to_uniform, sanitised_text
from gridreach.operators.joins import join_lookup

# No one text may take up more than this share of a sample's bytes.
_MAX_SHARE = 1 / 16


@dataclass(frozen=True)
class SampleBound:
    """The most labelled rows, and bytes of their texts, that a classifier is fitted on."""

    rows: int = 8000
    text_bytes: int = 16 * 1024**2


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bound: SampleBound
) -> DataFrame:
    """One partition of whole texts and their labels, in a random order that is the same in every run.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored, and repeated ones count once. Each
    label gets an equal share of the sample as far as its rows last. The ids are drawn first, so no other text moves.
    """
    known = labels.select("doc_id", "label").dropna().distinct()
    weighted = join_lookup(known, known.groupBy("label").count(), ["label"])
    order = ["lot", "doc_id", "label"]
    drawn = (
        weighted.withColumn("lot", hash_to_uniform("doc_id") * F.col("count"))
        .orderBy(*order)
        .limit(bound.rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .groupBy(*order)
        .agg(F.max(sanitised_text()).alias("text"))
        .filter(F.octet_length("text") <= bound.text_bytes * _MAX_SHARE)
    )
    fitting = texts.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(Window.orderBy(*order))
    )
    sample = fitting.filter(F.col("bytes") <= bound.text_bytes).coalesce(1)
    return sample.sortWithinPartitions(F.xxhash64(*order)).select("text", "label")


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Array, list], object]
) -> dict[str, object]:
    """The fields of the model that ``fit`` makes of a sample's texts and labels. It runs in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if filled := list(filter(len, batches)):
            rows = pa.concat_batches(filled)
            yield pa.record_batch(
                {
                    "fields": [
                        pickle.dumps(vars(fit(rows["text"], rows["label"].to_pylist())))
                    ]
                }
            )

    found = sample.mapInArrow(run, "fields binary").collect()
    return (
        pickle.loads(found[0].fields)
        if found
        else vars(fit(pa.array([], pa.string()), []))
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of scores as probabilities."""
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)
