"""Tests for the toxicity and language classifiers and their training data sampling."""

from __future__ import annotations

import random
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from patentloom.llm import language_id, queries
from patentloom.llm.language_id import (
    EMBEDDING_SIZE,
    FILTER_WIDTHS,
    WINDOW_BYTES,
    ByteConvNet,
    identify_languages,
    train_language_model,
)
from patentloom.llm.toxicity import (
    BUCKET_BITS,
    NGRAM_LENGTHS,
    SparseBags,
    SubwordClassifier,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from patentloom.llm.training import balanced_sample, softmax
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    table,
    words_of,
)

# Synthetic toxic words and languages.
TOXIC_WORDS = ("zorgwitty", "quxtrusty")
ALPHABETS = {"lat": "abcdefg", "grk": "αβγδεζη", "han": "日本語文字"}


def held_out(doc_id, n_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.fixture(scope="module")
def abuse_model():
    rng = random.Random(17)
    labels = np.arange(300) % 5 == 0
    return SubwordClassifier.fit(
        [
            " ".join(random_words(rng, 80) + rng.choices(TOXIC_WORDS, k=2 * is_toxic))
            for is_toxic in labels
        ],
        labels,
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(18)
    rows = [
        (" ".join(random_words(rng, 30, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    rows += [("abc", None), (None, "none")]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rng = random.Random(19)
    rows = [(" ".join(random_words(rng, 200)), int(n % 10 == 0)) for n in range(1000)]
    docs = spark.createDataFrame(
        [*rows, *rows[:1] * 500, ("a", None)], "text string, label int"
    )
    texts, labels = balanced_sample(docs, "label", max_bytes=80_000)
    assert sum(map(len, texts)) <= 80_000 and len(set(texts)) == len(texts) > 50
    assert abs(labels.count(0) - labels.count(1)) <= 2
    assert balanced_sample(docs.repartition(5), "label", max_bytes=80_000) == (
        texts,
        labels,
    )


def test_sample_includes_every_class_regardless_of_text_length(spark):
    rows = [(letter * 50_000, "long") for letter in "abc"] + [
        ("x", "long"),
        *((f"w{n}", f"c{n}") for n in range(1200)),
    ]
    docs = spark.createDataFrame(rows, "text string, label string")
    texts, labels = balanced_sample(docs, "label", max_bytes=1_000_000)
    assert (
        set(labels) == {label for _, label in rows}
        and 50_000 < sum(map(len, texts)) < 60_000
    )
    with pytest.raises(ValueError, match="max_classes"):
        balanced_sample(docs, "label", 1_000_000, max_classes=1200)


def reference_score(model, text):
    """Return the softmax toxicity probability from the mean embedding of all words' character n-grams."""
    embeddings = []
    for word in (f" {word} " for word in words_of(text.lower())):
        for ngram in (
            word[start : start + n]
            for n in NGRAM_LENGTHS
            for start in range(len(word) - n + 1)
        ):
            ngram_hash = reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
            )
            embeddings.append(model.embeddings[ngram_hash >> (32 - BUCKET_BITS)])
    return (
        softmax(np.mean(embeddings, axis=0, dtype=float) @ model.output + model.bias)[1]
        if embeddings
        else 0
    )


def test_toxicity_scores_match_reference(abuse_model):
    rng = random.Random(37)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(random_words(rng, 2**n) + ["ZORGwitty"]) for n in range(13)),
    ]
    expected = [reference_score(abuse_model, text) for text in texts]
    assert abuse_model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        expected, rel=1e-4
    )


def test_subword_classifier_gradients_match_finite_differences():
    rng = np.random.default_rng(38)
    model = SubwordClassifier(
        rng.normal(size=(2**BUCKET_BITS, 3)),
        rng.normal(size=(3, 2)),
        rng.normal(size=2),
    )
    texts = ["one two two", "two three", "é"]
    labels = np.array([True, False, True])
    weights = np.array([0.2, 0.5, 0.3])
    bags = SparseBags.of(texts)

    def compute_loss():
        return (
            -np.log(
                np.abs(
                    1
                    - labels
                    - np.array([reference_score(model, text) for text in texts])
                )
            )
            @ weights
        )

    indexed_params = [
        (model.embeddings, bags.rows),
        (model.output, ...),
        (model.bias, ...),
    ]
    for (param, indices), gradient in zip(
        indexed_params, model.gradients(bags, labels, weights)
    ):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        param[indices] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_trains_all_ngram_embeddings_and_separates_classes_by_clean_word():
    rng = random.Random(39)
    labels = np.arange(220) % 2 == 0
    texts = [
        " ".join(random_words(rng, 30) + ["kindly"] * (not is_toxic))
        for is_toxic in labels
    ]
    model = SubwordClassifier.fit(texts[:200], labels[:200])
    assert model.embeddings[SparseBags.of(texts[:200]).rows].any(axis=1).all()
    assert list(
        model.scores(pa.array(texts[200:])).to_numpy() >= queries.TOXICITY_THRESHOLD
    ) == list(labels[200:])


def test_drops_unseen_toxic_misspellings_and_keeps_clean_texts(spark, abuse_model):
    rng = random.Random(20)
    toxic_texts = [
        " ".join(random_words(rng, 40) + [word] * 2)
        for word in ("zorgwiitty", "ZORGWITT!", "quxtrrusty", "kuxtrusty")
    ]
    clean_texts = [" ".join(random_words(rng, length)) for length in (1, 40, 5000)] + [
        None,
        "",
        " ",
    ]
    assert (
        collect_by_id(
            drop_toxic(
                documents(spark, toxic_texts + clean_texts),
                abuse_model,
                queries.TOXICITY_THRESHOLD,
            ),
            "text",
        )
        == clean_texts
    )


def test_long_text_score_is_independent_of_toxic_word_position(abuse_model):
    filler = random_words(random.Random(21), 100_000)
    toxic_words = [TOXIC_WORDS[0]] * 3000
    scores = abuse_model.scores(
        pa.array([" ".join(filler + toxic_words), "", " ".join(toxic_words + filler)])
    ).to_pylist()
    assert (
        scores == [pytest.approx(scores[2]), 0, scores[2]]
        and scores[2] > queries.TOXICITY_THRESHOLD
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_toxicity_scores_are_zero_when_trained_without_both_classes(spark, label):
    docs = documents(spark, ["some text", "more text"]).withColumn(
        "toxic", lit(label).cast("int")
    )
    assert collect_by_id(score_toxicity(docs, train_toxicity_model(docs)), "score") == [
        0,
        0,
    ]


def test_toxicity_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample, tmp_path
):
    result = collect_by_id(
        queries.toxicity(spark, sample), "held_out", "score", "predicted"
    )
    assert [row[0] for row in result] == [
        held_out(doc["doc_id"], 3, 1) for doc in table(sample, "documents")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in result
    )
    held_out_labels = [
        label for label in table(sample, "labels") if held_out(label["doc_id"], 3, 1)
    ]
    clean_preds, toxic_preds = (
        [result[label["doc_id"]][2] for label in held_out_labels if label["toxic"] == n]
        for n in (0, 1)
    )
    assert sum(toxic_preds) >= 0.75 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ held_out(row["doc_id"], 3, 1))
        for row in table(sample, "labels")
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        collect_by_id(
            queries.toxicity(spark, str(tmp_path)), "held_out", "score", "predicted"
        )
        == result
    )


def test_convnet_gradients_match_finite_differences():
    rng = np.random.default_rng(22)
    model = ByteConvNet(["a", "b", "c"], filters=3, random=rng)
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    windows = rng.integers(256, size=(6, WINDOW_BYTES + 4))
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(model.parameters, model.gradients(windows, labels)):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def reference_prediction(model, text):
    """Predict the language by looping over windows, filters and positions, weighting each window by its byte count."""
    data = text.encode()
    weighted_scores = np.zeros(len(model.languages))
    widths = np.repeat(FILTER_WIDTHS, len(model.filters) // len(FILTER_WIDTHS))
    for start in range(0, len(data), WINDOW_BYTES):
        embeddings = model.embeddings[
            list(data[start:].ljust(2 * WINDOW_BYTES, b"\xff"))
        ]
        max_activations = [
            max(
                embeddings[n : n + width].ravel() @ kernel[: width * EMBEDDING_SIZE]
                for n in range(WINDOW_BYTES)
            )
            for width, kernel in zip(widths, model.filters)
        ]
        pooled = np.maximum(max_activations + model.filter_bias, 0)
        weighted_scores += softmax(pooled @ model.output + model.output_bias) * len(
            data[start : start + WINDOW_BYTES]
        )
    return {
        "lang": model.languages[weighted_scores.argmax()],
        "score": pytest.approx(weighted_scores.max() / weighted_scores.sum(), rel=1e-4),
    }


def test_language_predictions_match_reference(language_model, monkeypatch):
    monkeypatch.setattr(language_id, "_SCORING_BATCH", 3)
    rng = random.Random(40)
    texts = [
        "".join(rng.choices("abc αβ日", k=length)) for length in (1, 40, 41, 300)
    ] + ["a" * n for n in (63, 64, 65)]
    assert language_model.predict(pa.array(texts)).to_pylist() == [
        reference_prediction(language_model, t) for t in texts
    ]


def test_learns_language_with_very_long_texts_among_many_classes(spark):
    rng = random.Random(41)
    rows = [
        (n, " ".join(random_words(rng, 20_000, ALPHABETS["grk"])), "grk")
        for n in range(8)
    ]
    rows += [
        (n, " ".join(random_words(rng, 50)), f"lat{n % 40}") for n in range(8, 208)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predicted = collect_by_id(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    )
    assert [lang == "grk" for lang in predicted] == [
        lang == "grk" for _, _, lang in rows
    ]


def test_predicts_majority_language_or_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(23)
    mostly_greek = random_words(rng, 3000, ALPHABETS["lat"]) + random_words(
        rng, 20_000, ALPHABETS["grk"]
    )
    texts = [" ".join(mostly_greek), "fade", "日本", None, "", "12 + 3 🙂"]
    result = collect_by_id(
        identify_languages(documents(spark, texts), language_model),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in result] == ["grk", "lat", "han", "und", "und", "und"]
    assert all(0.5 < score <= 1 for _, score in result[:3]) and all(
        score == 0 for _, score in result[3:]
    )


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("en", ("en", 1))])
def test_prediction_is_constant_with_fewer_than_two_languages(spark, lang, expected):
    docs = documents(spark, ["some text"]).withColumn("lang", lit(lang).cast("string"))
    assert collect_by_id(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [expected]


def test_language_query_is_accurate_on_held_out_documents(spark, sample):
    docs = table(sample, "documents")
    result = collect_by_id(queries.languages(spark, sample), "held_out", "lang_pred")
    assert [is_held_out for is_held_out, _ in result] == [
        held_out(doc["doc_id"], 4, 2) for doc in docs
    ]
    correct = [
        doc["lang"] == predicted
        for doc, (is_held_out, predicted) in zip(docs, result)
        if is_held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
