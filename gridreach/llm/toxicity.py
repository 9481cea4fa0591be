"""Toxicity classification using a bag-of-subwords model.

Each word and its character n-grams are hashed to embeddings. These are mean-pooled per passage and classified by a
linear softmax layer. A misspelt insult retains most of its n-grams, so its vector stays close to the original's.
Training and scoring both take the maximum passage score per text, so long texts cannot dilute toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.batches import (
    hashed_ngrams,
    counts_to_offsets,
    release_freed_buffers,
    run_starts,
    split_words,
    text_ranges,
)
from gridreach.llm.frames import sanitised_text
from gridreach.llm.training import (
    SampleBound,
    fit_on_executor,
    sample_labelled_docs,
    softmax,
)

_NGRAM_SIZES = range(3, 9)
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_PUNCTUATION = ".,;:!?\"'()"
_PASSAGE_WORDS = 256
_SLICE_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class Training:
    """Hyperparameters: embedding size, Adam settings and subword feature selection thresholds.

    A subword gets a non-zero embedding only if it is ``min_ratio`` times as frequent in one class as in the other, with
    a likelihood-ratio statistic of at least ``min_evidence``. Including the rest would only cause overfitting.
    """

    dimensions: int = 8
    steps: int = 150
    rate: float = 0.4
    weight_decay: float = 1e-4
    min_ratio: float = 3.0
    min_evidence: float = 15.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the selected subword ``buckets``, and a softmax layer over the clean and toxic classes."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for row_slice in text_ranges(texts, _SLICE_BYTES):
            passages = _Passages(texts[row_slice])
            scores[row_slice] = np.maximum.reduceat(
                self.classify(_Bags(passages, self.buckets)), passages.first
            )
        return scores

    def classify(self, bags: "_Bags") -> np.ndarray:
        """Return the probability that each bag is toxic. Projecting embeddings before pooling is much cheaper."""
        logits = np.stack(
            [bags.means(column) for column in (self.embeddings @ self.weights).T],
            axis=1,
        )
        return softmax(logits + self.bias)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SampleBound(),
    training: Training = Training(),
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer on a bounded sample of documents with ``toxic`` set in ``labels``.

    Null labels and labels without a document are ignored, and null texts are treated as empty. An empty text is always
    added as a clean example, so a model trained without labels classifies nothing as toxic.
    """
    sample_df = sample_labelled_docs(
        docs,
        labels.select("doc_id", F.col("toxic").cast("boolean").alias("label")),
        sample_bound,
    )
    return ToxicityModel(**fit_on_executor(sample_df, partial(_fit, training=training)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability, from 0 to 1, that the full ``text`` is toxic.

    Null and blank texts get the score of an empty bag. Rows are scored independently, without a shuffle, so
    duplicate rows get the same score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn(output_col, score(sanitised_text()))


def _fit(texts: pa.Array, labels: list[bool], training: Training) -> ToxicityModel:
    """Minimise cross-entropy. More discriminative subwords get a higher learning rate and less weight decay."""
    passages = _Passages(pa.concat_arrays([texts, pa.array([""], texts.type)]))
    is_toxic = np.array([*labels, False])
    release_freed_buffers()
    rng = np.random.default_rng(training.seed)
    buckets, importance = _select_discriminative_subwords(passages, is_toxic, training)
    bags = _Bags(passages, buckets)
    shape = (len(buckets), training.dimensions)
    model = ToxicityModel(
        buckets,
        rng.normal(0, 0.01, shape),
        rng.normal(0, 0.2, (shape[1], 2)),
        np.zeros(2),
    )
    optimisers = (
        _Adam(
            model.embeddings,
            training.rate * importance[:, None],
            training.weight_decay / importance[:, None],
        ),
        _Adam(model.weights, training.rate / 2, training.weight_decay),
        _Adam(model.bias, training.rate / 2, 0.0),
    )
    class_signs = np.array([-1.0, 1.0])
    for _ in range(training.steps):
        scores = model.classify(bags)
        is_max = scores == np.maximum.reduceat(scores, passages.first)[passages.text]
        errors = (
            is_max
            * (scores - is_toxic[passages.text])
            / np.bincount(passages.text, is_max)[passages.text]
        )
        subword_grads = np.outer(bags.shares(errors), class_signs)
        gradients = (
            subword_grads @ model.weights.T,
            model.embeddings.T @ subword_grads,
            errors.sum() * class_signs,
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient)
    return model


class _Passages:
    """Texts split into evenly sized passages.

    ``text`` maps passages to texts, ``first`` maps texts to their first passage and ``passage`` maps words to passages.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        normalised = (
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
            .cast(pa.string())
            .dictionary_encode()
        )
        self.vocabulary = pc.binary_join_element_wise(
            "<", normalised.dictionary, ">", ""
        )
        self.word = normalised.indices.to_numpy()[words.index]

        word_counts = np.bincount(words.owner, minlength=len(texts))
        passage_counts = np.maximum(-(-word_counts // _PASSAGE_WORDS), 1)
        self.first = counts_to_offsets(passage_counts)[:-1]
        self.text = np.repeat(np.arange(len(texts)), passage_counts)
        position_in_text = np.arange(len(self.text)) - self.first[self.text]
        passage_sizes = (word_counts[self.text] + position_in_text) // passage_counts[
            self.text
        ]
        self.passage = np.repeat(
            np.arange(len(self.text), dtype=np.int32), passage_sizes
        )

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and hash buckets covering every subword in the vocabulary."""
        word_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint32,
        )
        yield np.arange(len(word_hashes)), word_hashes % _BUCKETS
        yield from hashed_ngrams(self.vocabulary, _NGRAM_SIZES, _BUCKET_BITS)


class _Bags:
    """A sparse mean-pooling matrix, factored into subword-to-word and word-to-passage mappings."""

    def __init__(self, passages: _Passages, buckets: np.ndarray) -> None:
        self._buckets = len(buckets)
        self._words = len(passages.vocabulary)
        has_embedding = np.zeros(_BUCKETS, bool)
        subword_counts = np.zeros(self._words)
        entries = []
        has_embedding[buckets] = True
        for word_ids, bucket_ids in passages.subwords():
            subword_counts += np.bincount(word_ids, minlength=self._words)
            mask = has_embedding[bucket_ids]
            entries.append((word_ids[mask], np.searchsorted(buckets, bucket_ids[mask])))
        self._holder, self._subword = map(np.concatenate, zip(*entries, strict=True))
        self._sizes = np.bincount(
            passages.passage, subword_counts[passages.word], len(passages.text)
        ).clip(min=1)
        has_features = (np.bincount(self._holder, minlength=self._words) > 0)[
            passages.word
        ]
        self._word = passages.word[has_features].astype(np.intp)
        self._passage = passages.passage[has_features].astype(np.intp)

    def means(self, per_subword: np.ndarray) -> np.ndarray:
        """Average the subword values in each passage, counting subwords without an embedding as zero."""
        per_word = np.bincount(self._holder, per_subword[self._subword], self._words)
        return (
            np.bincount(self._passage, per_word[self._word], len(self._sizes))
            / self._sizes
        )

    def shares(self, per_passage: np.ndarray) -> np.ndarray:
        """Backpropagate passage gradients to subwords by applying the transpose of :meth:`means`."""
        per_word = np.bincount(
            self._word, (per_passage / self._sizes)[self._passage], self._words
        )
        return np.bincount(self._subword, per_word[self._holder], self._buckets)


def _select_discriminative_subwords(
    passages: _Passages, is_toxic: np.ndarray, training: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets selected for embedding and their squared log ratios, normalised by the maximum."""
    # Use document frequency: count each word at most once per text.
    vocab_size = len(passages.vocabulary)
    text_word_keys = np.sort(
        passages.text[passages.passage] * vocab_size + passages.word
    )
    text_ids, word_ids = np.divmod(
        text_word_keys[run_starts(text_word_keys)], vocab_size
    )
    doc_freqs = np.float32(
        [
            np.bincount(word_ids[is_toxic[text_ids] == label], minlength=vocab_size)
            for label in (False, True)
        ]
    )
    counts = np.zeros((2, _BUCKETS), np.float32)
    for word_ids, bucket_ids in passages.subwords():
        for label in (0, 1):
            np.add.at(counts[label], bucket_ids, doc_freqs[label, word_ids])

    buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, buckets]
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log(counts.clip(min=1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    log_ratio = np.abs(np.subtract(*np.log(counts / class_priors + 2)))
    is_selected = (g_statistic >= training.min_evidence) & (
        log_ratio > np.log(training.min_ratio)
    )
    return buckets[is_selected], np.square(
        log_ratio[is_selected] / log_ratio[is_selected].max(initial=0)
    )


class _Adam:
    """Adam optimiser that updates one parameter array in place."""

    _MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99

    def __init__(
        self,
        params: np.ndarray,
        learning_rate: float | np.ndarray,
        weight_decay: float | np.ndarray,
    ) -> None:
        self._values = params
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._mean, self._square = np.zeros((2, *params.shape))

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update given the gradient of the loss."""
        gradient, self._steps = gradient + self._decay * self._values, self._steps + 1
        self._mean += (1 - self._MEAN_MEMORY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_MEMORY) * (np.square(gradient) - self._square)
        gradient_rms = (
            np.sqrt(self._square / (1 - self._SQUARE_MEMORY**self._steps)) + 1e-12
        )
        self._values -= (
            self._rate
            * self._mean
            / (1 - self._MEAN_MEMORY**self._steps)
            / gradient_rms
        )
