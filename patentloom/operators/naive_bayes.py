"""Naive Bayes text classification implemented with aggregations and a join.

A document's features are its distinct words, hashed into a fixed number of buckets. This bounds the
size of the model table regardless of the vocabulary, so it can safely be broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    element_at,
    exp,
    explode,
    lit,
    log,
    lower,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from patentloom.storage.scratch import materialize

NUM_BUCKETS = 2**19

# Every document has this feature, so its counts are the label counts and its weights are the priors.
_PRIOR_FEATURE = -1


def _extract_features(
    documents: DataFrame, text: Column, keep_cols: Sequence[Column | str]
) -> DataFrame:
    # The leading space gives every document, even an empty one, an empty token that maps to the prior feature.
    words = array_distinct(
        split(lower(concat_ws("", lit(" "), text)), r"[^\p{L}\p{N}]+")
    )
    feature = when(col("word") == "", _PRIOR_FEATURE).otherwise(
        pmod(xxhash64("word"), lit(NUM_BUCKETS))
    )
    return documents.select(*keep_cols, explode(words).alias("word")).withColumn(
        "feature", feature
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A model with one log-probability ``w<n>`` per ``feature`` for the n-th label. Unseen labels have prior -inf."""

    labels: Sequence[str]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: Column,
        label_array: Column,
        labels: Sequence[str],
        smoothing: float = 1.0,
    ) -> NaiveBayes:
        """Train on documents that each have an array of labels; a document counts towards each of its labels."""
        weight_cols = [f"w{n}" for n in range(len(labels))]
        flags = [
            array_contains(label_array, label).cast("int").alias(name)
            for name, label in zip(weight_cols, labels)
        ]
        encoded = documents.select(text.alias("text"), *flags)
        sums = [F.sum(name).alias(name) for name in weight_cols]
        counts = materialize(
            _extract_features(encoded, col("text"), weight_cols)
            .groupBy("feature")
            .agg(*sums)
        )

        is_prior = col("feature") == _PRIOR_FEATURE
        smoothed_sums = [
            F.sum(col(name) + smoothing).alias(name) for name in weight_cols
        ]
        totals = counts.filter(~is_prior).agg(struct(*smoothed_sums)).scalar()

        def compute_weight(name: str) -> Column:
            log_prior = coalesce(log(name), lit(float("-inf")))
            log_likelihood = log((col(name) + smoothing) / col("totals")[name])
            return when(is_prior, log_prior).otherwise(log_likelihood).alias(name)

        return cls(
            labels,
            counts.withColumn("totals", totals).select(
                "feature", *map(compute_weight, weight_cols)
            ),
        )

    def predict(self, documents: DataFrame, key: str, text: Column) -> DataFrame:
        """Predict each key's most likely ``label`` and its probability, ``confidence``; null if the model is empty."""
        scores = [F.sum(f"w{n}") for n in range(len(self.labels))]
        scored = (
            _extract_features(documents, text, [key])
            .join(broadcast(self.weights), "feature", "left")
            .groupBy(key)
            .agg(array(*scores).alias("scores"))
            .withColumn("best", array_max("scores"))
        )
        best_index = array_position("scores", col("best")).cast("int")
        label = when(
            col("best").isNotNull(), element_at(lit(list(self.labels)), best_index)
        )
        normalizer = aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - col("best"))
        )
        return scored.select(
            key, label.alias("label"), (1 / normalizer).alias("confidence")
        )
