"""A bag-of-subwords toxicity classifier in the style of fastText (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams, which are hashed to rows of a shared
embedding table. The embeddings are mean-pooled and fed to a linear softmax layer, and both are trained
jointly. An unseen misspelling still shares most of its n-grams, and so its embeddings, with the original word.

Toxic terms make up only 1-2% of the words, so plain gradient descent tends to overfit to the other words.
The embedding table therefore uses exponentiated gradient updates, under which embeddings with a consistent
gradient direction grow faster than those whose gradients oscillate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from patentloom.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    segment_sums,
    sliced_udf,
    iter_slices,
)
from patentloom.llm.training import balanced_sample, softmax

MAX_TRAINING_BYTES = 8 * 2**20
NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 20
EMBEDDING_SIZE = 8

_BATCH_TEXTS = 64
_OUTPUT_RATE = 0.02
_BIAS_RATE = 0.5
_SPACE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def train_toxicity_model(
    docs: DataFrame, label: str = "toxic", max_bytes: int = MAX_TRAINING_BYTES
) -> SubwordClassifier:
    """Train a classifier (1 = toxic, 0 = clean) on a :func:`balanced_sample` of about ``max_bytes`` of text.

    Rows with a null label are ignored, and duplicates count once. Both classes are weighted equally,
    regardless of class frequency or text length.
    """
    texts, labels = balanced_sample(docs, label, max_bytes)
    return SubwordClassifier.fit(texts, np.array(labels) == 1)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a ``score`` column ranging from 0 (clean) to 1 (toxic), based only on ``text``.

    Texts with no words score 0. If the model was not trained on both classes, all texts score 0.
    """
    return docs.withColumn(
        "score", sliced_udf(model.scores, "double", SLICE_BYTES // 4)("text")
    )


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, without modifying them."""
    return docs.where(
        sliced_udf(model.scores, "double", SLICE_BYTES // 4)("text") < threshold
    )


class SparseBags(NamedTuple):
    """Per-text n-gram bucket counts, stored as a CSR-style sparse matrix.

    The entries for text ``t`` start at ``offsets[t]``. Entry ``i`` records ``counts[i]`` occurrences of
    bucket ``rows[picks[i]]``.
    """

    rows: np.ndarray
    picks: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> SparseBags:
        """Build the sparse matrix by counting the n-gram buckets in each text."""
        bags = []
        for code_points, offsets in map(
            _to_code_points,
            iter_slices(pa.array(texts, pa.large_string()), SLICE_BYTES // 4),
        ):
            buckets, valid = map(np.stack, zip(*_ngram_buckets(code_points)))
            bags += [
                np.unique(
                    buckets[:, start:end][valid[:, start:end]], return_counts=True
                )
                for start, end in pairwise(offsets)
            ]
        buckets, counts = map(np.concatenate, zip(*bags))
        indices, unique_buckets = pd.factorize(buckets, sort=True)
        downcast_arrays = (
            values.astype(np.min_scalar_type(values.max()))
            for values in (indices, counts)
        )
        return cls(
            unique_buckets,
            *downcast_arrays,
            lengths_to_offsets([len(text_buckets) for text_buckets, _ in bags]),
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax classifier (clean vs. toxic) over mean-pooled hash bucket embeddings."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        is_toxic: np.ndarray,
        min_steps: int = 400,
        min_epochs: int = 5,
    ) -> SubwordClassifier:
        """Minimise the class-balanced cross-entropy. Each mini-batch updates only the embedding rows it uses."""
        embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_SIZE), np.float32)
        output = (
            np.random.default_rng(0).normal(size=(EMBEDDING_SIZE, 2)).astype(np.float32)
        )
        if is_toxic.all() or not is_toxic.any():
            return cls(embeddings, output, np.array([0.0, -np.inf]))
        model = cls(embeddings, output / np.linalg.norm(np.diff(output)), np.zeros(2))

        n_batches = max(len(texts) // _BATCH_TEXTS, 1)
        indices_by_class = np.argsort(is_toxic, kind="stable")
        batch_indices = [
            indices_by_class[start::n_batches] for start in range(n_batches)
        ]
        batches = [
            SparseBags.of([texts[i] for i in indices]) for indices in batch_indices
        ]
        weights = n_batches / (
            2 * np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        )
        optimizer = _HypentropyOptimizer(embeddings)
        for step in range(max(min_steps, min_epochs * n_batches)):
            bags, indices = batches[step % n_batches], batch_indices[step % n_batches]
            embedding_grad, output_grad, bias_grad, grad_norm_sums = model.gradients(
                bags, is_toxic[indices], weights[indices]
            )
            optimizer.take(bags.rows, embedding_grad, grad_norm_sums)
            model.output[:] -= _OUTPUT_RATE * output_grad
            model.bias[:] -= _BIAS_RATE * bias_grad
        return model

    def gradients(
        self, bags: SparseBags, is_toxic: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weighted cross-entropy gradients for the batch's embedding rows, the output layer and the bias.

        The fourth value is each row's sum of per-text gradient norms, i.e. the norm its gradient would have
        if contributions from different texts did not cancel out.
        """
        lengths = np.diff(bags.offsets)
        vectors = self.embeddings.take(bags.rows, axis=0)
        ngram_counts = np.add.reduceat(bags.counts, bags.offsets[:-1], dtype=np.int64)
        direction = np.diff(self.output)[:, 0]
        logits = (
            segment_sums(
                (vectors @ direction).take(bags.picks) * bags.counts, bags.offsets
            )
            / ngram_counts
        )
        errors = (_toxic_probabilities(logits, self.bias) - is_toxic) * weights
        entry_grads = np.repeat(errors / ngram_counts, lengths) * bags.counts
        grad_sums, abs_grad_sums = (
            np.bincount(bags.picks, values).astype(vectors.dtype)
            for values in (entry_grads, np.abs(entry_grads))
        )
        output_grad = np.outer(grad_sums @ vectors, [-1, 1])
        bias_grad = errors.sum() * np.array([-1, 1])
        return (
            np.outer(grad_sums, direction),
            output_grad,
            bias_grad,
            abs_grad_sums * np.linalg.norm(direction),
        )

    @property
    def scores(self) -> Callable[[pa.Array], pa.Array]:
        """A function that maps texts to toxicity probabilities.

        Mean pooling and the output layer are both linear, so each bucket's logit is precomputed once here.
        """
        return partial(
            _score_texts, self.embeddings @ np.diff(self.output)[:, 0], self.bias
        )


class _HypentropyOptimizer:
    """Row-wise dual averaging with the hypentropy regulariser of Ghai, Hazan and Singer (2020).

    Each row points in the opposite direction to its accumulated gradient. Its norm grows as the hyperbolic
    sine of that gradient's norm, normalised by the row's past gradient magnitudes, as in AdaGrad.
    """

    SCALE, RATE, LEAST_PULL, MAX_EXPONENT = 0.01, 3.0, 1e-4, 20

    def __init__(self, table: np.ndarray):
        self._table = table
        self._sums = np.zeros(table.shape, table.dtype)
        self._squares = np.full(len(table), self.LEAST_PULL**2, table.dtype)

    def take(
        self, rows: np.ndarray, gradients: np.ndarray, grad_norm_sums: np.ndarray
    ) -> None:
        """Apply one in-place update step to the given rows, which must be distinct."""
        self._sums[rows] = sums = self._sums.take(rows, axis=0) - gradients
        self._squares[rows] = squares = self._squares[rows] + grad_norm_sums**2
        norms = np.sqrt(np.einsum("rd,rd->r", sums, sums)) + 1e-30
        target_norms = self.SCALE * np.sinh(
            np.minimum(self.RATE * norms / np.sqrt(squares), self.MAX_EXPONENT)
        )
        self._table[rows] = sums * (target_norms / norms)[:, None]


def _toxic_probabilities(leanings: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return toxic-class probabilities from ``leanings``, each text's toxic-minus-clean logit before the bias."""
    return softmax(np.outer(leanings, [0, 1]) + bias)[:, 1]


def _score_texts(leanings: np.ndarray, bias: np.ndarray, texts: pa.Array) -> pa.Array:
    code_points, offsets = _to_code_points(texts)
    logit_sums = np.zeros(len(code_points))
    counts = np.zeros(len(code_points), np.int32)
    for buckets, valid in _ngram_buckets(code_points):
        logit_sums += leanings.take(buckets) * valid
        counts += valid
    ngram_counts = segment_sums(counts, offsets)
    return pa.array(
        _toxic_probabilities(
            segment_sums(logit_sums, offsets) / np.maximum(ngram_counts, 1), bias
        )
        * (ngram_counts > 0)
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased, space-padded texts, and each text's offset.

    ASCII whitespace is normalised to spaces.
    """
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return np.where(
        code_points - np.uint32(9) <= 4, _SPACE, code_points
    ), lengths_to_offsets(list(map(len, padded)))


def _ngram_buckets(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every start position and a mask of within-word n-grams.

    An n-gram may include the space before and after its word.
    """
    n_chars = len(code_points)
    max_length = max(NGRAM_LENGTHS)
    code_points = np.pad(code_points, (0, max_length), constant_values=_SPACE)
    in_word = code_points != _SPACE
    hashes = np.zeros(n_chars, np.uint32)
    valid = np.ones(n_chars, bool)
    for length in range(1, max_length + 1):
        hashes += code_points[length - 1 : n_chars + length - 1]
        hashes *= _HASH_MULTIPLIER
        if length > 2:
            valid = valid & in_word[length - 2 : n_chars + length - 2]
        if length in NGRAM_LENGTHS:
            yield hashes >> np.uint32(32 - BUCKET_BITS), valid
