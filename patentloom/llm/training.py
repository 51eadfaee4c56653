"""Training utilities shared by the two small neural classifiers: size-bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    log2,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from patentloom.llm.columns import hash_uniform
from patentloom.operators.records import create_literal_df

MAX_CLASSES = 2000

_ROW_OVERHEAD_BYTES = 256


def balanced_sample(
    docs: DataFrame, label_col: str, max_bytes: int, max_classes: int = MAX_CLASSES
) -> tuple[list, list]:
    """Sample distinct, untruncated texts and their labels, splitting ``max_bytes`` equally between classes.

    Texts are added until each class reaches its byte budget, so every class is represented however long its
    texts are. The sample can thus exceed ``max_bytes`` by less than one text per class. Raises ``ValueError``
    if there are more than ``max_classes`` distinct labels.

    Rows with a null label or no words are excluded. Selection and order are determined by a hash of
    the text, so they do not depend on ids or on partitioning.
    """
    valid_docs = docs.filter(col(label_col).isNotNull() & col("text").rlike(r"\S"))
    rows = valid_docs.select(
        col(label_col).alias("label"), xxhash64(label_col).alias("class"), "text"
    )
    row_bytes = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    sample_key = hash_uniform("text")

    # A histogram of the sample keys (at most about 200 bins) gives the cutoff at which each class fills its budget.
    distinct_rows = rows.select(
        "class", sample_key.alias("draw"), row_bytes.alias("cost")
    ).distinct()
    bins = distinct_rows.groupBy("class", _log_bin(col("draw")).alias("bin")).agg(
        F.sum("cost").alias("cost")
    )
    by_class = bins.groupBy("class").agg(
        sort_array(collect_list(struct("bin", "cost")))
    )
    histograms = by_class.limit(max_classes + 1).collect()
    if len(histograms) > max_classes:
        raise ValueError(
            f"{label_col} has more than max_classes={max_classes} distinct values"
        )
    class_budget = max(max_bytes // max(len(histograms), 1), 1)
    cutoffs = []
    for class_hash, histogram in histograms:
        bin_ids, bin_bytes = zip(*histogram)
        cutoffs.append(
            {
                "class": class_hash,
                "last_bin": bin_ids[
                    np.searchsorted(np.cumsum(bin_bytes[:-1]), class_budget)
                ],
            }
        )

    with_cutoffs = rows.join(
        broadcast(
            create_literal_df(docs.sparkSession, cutoffs, "class long, last_bin long")
        ),
        "class",
    )
    candidates = (
        with_cutoffs.filter(_log_bin(sample_key) <= col("last_bin"))
        .select("label", "text")
        .distinct()
    )
    preceding_bytes = (
        F.sum(row_bytes).over(Window.partitionBy("label").orderBy(sample_key))
        - row_bytes
    )
    sample = sorted(
        candidates.select(preceding_bytes.alias("used"), "label", "text")
        .filter(col("used") < class_budget)
        .collect()
    )
    return [row.text for row in sample], [row.label for row in sample]


def _log_bin(sample_key: Column) -> Column:
    return ceil(4 * log2(sample_key))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to each parameter array, with learning rate ``rate``."""
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
