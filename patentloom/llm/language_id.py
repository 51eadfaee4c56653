"""Language identification with a small convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. The network embeds their bytes, applies convolutional
filters of several widths, max-pools each filter's activations and classifies the result with a softmax.
A document's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from patentloom.llm.arrays import flatten_bytes, concat_ranges, sliced_udf
from patentloom.llm.frames import pack_rows, unpack_rows
from patentloom.llm.training import MAX_CLASSES, Adam, balanced_sample, softmax

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 8 * 2**20

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_PADDING = 0xFF  # This byte never occurs in valid UTF-8.
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH = 1024


def train_language_model(
    docs: DataFrame,
    max_bytes: int = MAX_TRAINING_BYTES,
    filters: int = 16,
    steps: int = 600,
    seed: int = 0,
    max_languages: int = MAX_CLASSES,
) -> ByteConvNet:
    """Train a classifier for the non-null ``lang`` labels on a :func:`balanced_sample` of about ``max_bytes``.

    Every language with at least one word is included, regardless of its frequency or text length. Raises
    ``ValueError`` if there are more than ``max_languages``, which bounds the sample size and scoring memory.
    ``filters`` is the number of filters per width; increase it and ``steps`` for more than a dozen languages.
    """
    texts, labels = balanced_sample(docs, "lang", max_bytes, max_languages)
    random = np.random.default_rng(seed)
    model = ByteConvNet(sorted(set(labels)), filters, random)
    if len(model.languages) > 1:
        model.fit(texts, labels, steps, random)
    return model


def identify_languages(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first.
    """
    if not model.languages:
        return unpack_rows(pack_rows(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))
    rows = pack_rows(
        docs, best=sliced_udf(model.predict, "lang string, score double")("text")
    )
    has_letter = col("row.text").rlike(r"\p{L}")
    return unpack_rows(
        rows,
        lang_pred=when(has_letter, col("best.lang")).otherwise(UNDETERMINED),
        score=when(has_letter, col("best.score")).otherwise(0.0),
    )


class ByteConvNet:
    """A byte-level CNN classifier. All filters are stored in one matrix, with narrower ones zero-padded at the end."""

    def __init__(
        self, languages: Sequence[str], filters: int, random: np.random.Generator
    ):
        def init_weights(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        widths = np.repeat(FILTER_WIDTHS, filters)
        self.languages = list(languages)
        self._taps = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)
            < widths[:, None] * EMBEDDING_SIZE
        )
        self.embeddings = init_weights(256, EMBEDDING_SIZE, scale=0.3)
        self.filters = init_weights(*self._taps.shape, scale=0.2) * self._taps
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = init_weights(len(widths), len(languages), scale=0.1)
        self.output_bias = np.zeros(len(languages), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as :meth:`gradients`."""
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def fit(
        self,
        texts: Sequence[str],
        labels: Sequence[str],
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train on windows at random offsets in the texts, sampling each language with equal probability."""
        data, offsets = flatten_bytes(pa.array(texts))
        data = np.append(
            data, np.full(WINDOW_BYTES + _MAX_FILTER_WIDTH, _PADDING, np.uint8)
        )
        classes = np.array([self.languages.index(label) for label in labels])
        lengths = np.diff(offsets)
        sample_probs = (
            lengths / np.bincount(classes, lengths)[classes] / len(self.languages)
        )
        optimiser = Adam(self.parameters)
        for step, batch in enumerate(
            random.choice(len(texts), (steps, _TRAINING_BATCH_SIZE), p=sample_probs)
        ):
            windows = _extract_windows(
                data,
                offsets[batch] + random.integers(lengths[batch]),
                offsets[batch + 1],
            )
            optimiser.step(
                self.gradients(windows, classes[batch]), rate=0.02 * (1 - step / steps)
            )

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        spans = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
        inputs = self.embeddings.take(spans, axis=0).reshape(
            len(windows), WINDOW_BYTES, -1
        )
        activations = self.filters @ inputs.transpose(0, 2, 1)
        rows = np.arange(len(windows))[:, None]
        max_positions = activations.argmax(axis=2)
        pooled = np.maximum(activations.max(axis=2) + self.filter_bias, 0)

        grad_logits = softmax(pooled @ self.output + self.output_bias)
        grad_logits[rows[:, 0], classes] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = spans[rows, max_positions].ravel()
        return [
            np.stack(
                [np.bincount(byte_ids, column, 256) for column in grad_inputs.T], axis=1
            ),
            np.einsum("wf,wfi->fi", grad_pooled, inputs[rows, max_positions])
            * self._taps,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        # A position-major layout makes each position's input a view and allows incremental max-pooling.
        embedded = np.ascontiguousarray(
            self.embeddings.take(windows.T, axis=0).transpose(0, 2, 1)
        )
        pooled = np.full((len(self.filters), len(windows)), -np.inf, embedded.dtype)
        for position in range(WINDOW_BYTES):
            activations = self.filters @ embedded[
                position : position + _MAX_FILTER_WIDTH
            ].reshape(-1, len(windows))
            np.maximum(pooled, activations, out=pooled)
        return softmax(
            np.maximum(pooled.T + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, weighting windows by their length."""
        data, offsets = flatten_bytes(texts)
        data = np.append(
            data, np.full(WINDOW_BYTES + _MAX_FILTER_WIDTH, _PADDING, np.uint8)
        )
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        starts = np.repeat(offsets[:-1], counts) + WINDOW_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        text_indices = np.repeat(np.arange(len(texts)), counts)
        ends = offsets[text_indices + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _SCORING_BATCH):
            batch = slice(batch_start, batch_start + _SCORING_BATCH)
            weights = np.minimum(ends[batch] - starts[batch], WINDOW_BYTES)[:, None]
            weighted_probs = (
                self.probabilities(_extract_windows(data, starts[batch], ends[batch]))
                * weights
            )
            batch_text_indices, group_starts = np.unique(
                text_indices[batch], return_index=True
            )
            totals[batch_text_indices] += np.add.reduceat(weighted_probs, group_starts)
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per window, with lookahead bytes for the last filter positions and padding past the text end."""
    length = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    in_bounds = np.arange(length) < (ends - starts)[:, None]
    return np.where(
        in_bounds, sliding_window_view(data, length)[starts], np.uint8(_PADDING)
    )
