"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all training documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013), which yields sparse weights.
Probabilities are calibrated by temperature scaling on a held-out part of the sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.batches import hashed_ngrams, run_starts, text_ranges
from gridreach.llm.frames import sanitised_text, with_struct_fields
from gridreach.llm.training import (
    SampleBound,
    fit_on_executor,
    sample_labelled_docs,
    softmax,
)

UNDETERMINED = "und"
_NGRAM_SIZES = range(1, 5)
# The remaining 14 bits of a 32-bit key hold the document index within a slice.
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_CALIBRATION_EVERY = 6
_LOG_TEMPERATURES = np.linspace(-4, 3, 141)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters: learning rate, learning rate smoothing, L1 and L2 penalties, and number of epochs."""

    alpha: float = 0.3
    beta: float = 0.02
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` covers only ``buckets`` with a non-zero weight; ``idf`` covers all buckets."""

    languages: list[str]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each language for each text."""
        # Buckets without weights map to a trailing column of zeros.
        bucket_to_column = np.full(_BUCKETS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        weights = np.pad(self.weights.T, [(0, 0), (0, 1)])
        logits = np.zeros((len(texts), len(self.languages)))
        for rows in text_ranges(texts):
            doc_idx, buckets, values = _tf_idf(texts[rows], self.idf)
            columns = bucket_to_column[buckets]
            for language, weight in enumerate(weights):
                logits[rows, language] = np.bincount(
                    doc_idx, values * weight[columns], rows.stop - rows.start
                )
        return softmax(logits / self.temperature)


class _Example(NamedTuple):
    buckets: np.ndarray
    values: np.ndarray
    language: int


def train_language_model(
    docs: DataFrame, bound: SampleBound = SampleBound(), ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of rows with a non-null ``lang``. ``doc_id`` is used only for sampling.

    Null texts are treated as empty. If there are no labelled rows, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    sample = sample_labelled_docs(
        labelled, labelled.select("doc_id", F.col("lang").alias("label")), bound
    )
    return LanguageModel(
        **fit_on_executor(sample, partial(_fit, idf=_compute_idf(labelled), ftrl=ftrl))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its calibrated probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Rows are scored independently, without a shuffle, so duplicate rows get the
    same result.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        pred_idx = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            probabilities = model.probabilities(texts)[has_letters]
            pred_idx[has_letters], score[has_letters] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        pred_labels = pa.array([*model.languages, UNDETERMINED]).take(pred_idx)
        return pa.StructArray.from_arrays([pred_labels, score], ["lang_pred", "score"])

    return with_struct_fields(docs, predict(sanitised_text()))


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slice's n-gram counts as (document index, bucket, count) arrays, sorted by document and bucket."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    ngrams = hashed_ngrams(padded, _NGRAM_SIZES, _BUCKET_BITS)
    keys = np.concatenate(
        [doc_idx << _BUCKET_BITS | bucket for doc_idx, bucket in ngrams]
    )
    keys.sort()
    starts = run_starts(keys)
    return (
        keys[starts] >> _BUCKET_BITS,
        keys[starts] & (_BUCKETS - 1),
        np.diff(starts, append=len(keys)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalised TF-IDF vectors for a slice of texts, using square-root term frequencies."""
    doc_idx, buckets, counts = _ngram_counts(texts)
    values = np.sqrt(counts, dtype=np.float32) * idf[buckets]
    return (
        doc_idx,
        buckets,
        values
        / np.sqrt(np.bincount(doc_idx, np.square(values)), dtype=np.float32)[doc_idx],
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition document frequencies. An extra bucket holds the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_BUCKETS + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in text_ranges(batch["text"])
        ):
            np.add.at(doc_freqs, _ngram_counts(texts)[1], 1)
            doc_freqs[_BUCKETS] += len(texts)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(sanitised_text().alias("text")).mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    total_counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS + 1)
    doc_freqs[total_counts["bucket"].to_numpy()] = total_counts["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[_BUCKETS]) / (1 + doc_freqs[:_BUCKETS]))).astype(
        np.float32
    )


def _fit(
    texts: pa.Array, labels: list[str], idf: np.ndarray, ftrl: Ftrl
) -> LanguageModel:
    languages = sorted(set(labels))
    train_set = []
    calibration_set = []
    class_counts = np.zeros(len(languages), np.int64)
    for example in _build_examples(texts, np.searchsorted(languages, labels), idf):
        class_counts[example.language] += 1
        (
            train_set
            if class_counts[example.language] % _CALIBRATION_EVERY
            else calibration_set
        ).append(example)
    weights = _fit_weights(train_set, len(languages), ftrl)
    active_buckets = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages,
        idf,
        active_buckets,
        weights[active_buckets],
        _fit_temperature(calibration_set, weights),
    )


def _build_examples(
    texts: pa.Array, languages: np.ndarray, idf: np.ndarray
) -> Iterator[_Example]:
    for rows in text_ranges(texts):
        doc_idx, buckets, values = _tf_idf(texts[rows], idf)
        for (start, stop), language in zip(
            pairwise([*run_starts(doc_idx), len(doc_idx)]), languages[rows], strict=True
        ):
            yield _Example(buckets[start:stop], values[start:stop], language)


def _fit_weights(
    examples: Sequence[_Example], n_languages: int, ftrl: Ftrl
) -> np.ndarray:
    """Fit weights with FTRL-Proximal. Each weight derives from the accumulators z and n, and is zero if |z| <= l1."""

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    z_acc, sqrt_n_acc = np.zeros((2, _BUCKETS, n_languages), np.float32)
    for buckets, values, language in list(examples) * ftrl.epochs:
        z, sqrt_n = z_acc.take(buckets, axis=0), sqrt_n_acc.take(buckets, axis=0)
        weights = compute_weights(z, sqrt_n)
        error = softmax(values @ weights)
        error[language] -= 1
        gradient = np.outer(values, error)
        new_sqrt_n = np.sqrt(np.square(sqrt_n) + np.square(gradient))
        z_acc[buckets], sqrt_n_acc[buckets] = (
            z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights,
            new_sqrt_n,
        )
    return compute_weights(z_acc, sqrt_n_acc)


def _fit_temperature(examples: Sequence[_Example], weights: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy.

    Platt-style label smoothing ensures that an optimum exists even if every example is classified correctly.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [example.values @ weights[example.buckets] for example in examples], np.float64
    )
    size, n_languages = logits.shape
    targets = (
        1 + size * np.eye(n_languages)[[example.language for example in examples]]
    ) / (size + n_languages)
    temperatures = np.exp(_LOG_TEMPERATURES)
    losses = [
        np.logaddexp.reduce(logits / t, axis=1).sum() - (targets * logits).sum() / t
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
