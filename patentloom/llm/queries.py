"""Queries that run the operators with production settings on a directory's ``documents`` and ``labels`` tables.

Every query returns one row per document, with long outputs replaced by their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from patentloom.llm.alignment import align_tokens
from patentloom.llm.bpe import Vocabulary, decode_documents, encode_documents
from patentloom.llm.columns import text_or_empty, words
from patentloom.llm.exact_dedup import mark_exact_duplicates
from patentloom.llm.frames import join_lookup, flag_matching_keys
from patentloom.llm.language_id import identify_languages, train_language_model
from patentloom.llm.line_dedup import drop_recurring_lines
from patentloom.llm.mixing import cyclic_weights, mix_sources
from patentloom.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from patentloom.llm.perplexity import (
    score_perplexity,
    threshold_by_language,
    train_kneser_ney,
)
from patentloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from patentloom.llm.sharding import (
    assign_shards,
    assign_slots,
    place,
    build_uniform_layout,
)
from patentloom.llm.substring_dedup import remove_repeated_passages
from patentloom.llm.tokenizing import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    Tokenizer,
)
from patentloom.llm.toxicity import (
    SubwordClassifier,
    score_toxicity,
    train_toxicity_model,
)
from patentloom.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.7
MAX_LABELS_PER_CLASS = 10_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Storage overhead per document, excluding its text.
RECORD_HEADER_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_cols)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one ``label`` per labelled ``doc_id``, taking the maximum if there are several."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").dropna(
        subset=["doc_id", label_col]
    )
    return labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))


def _read_good_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``label`` of documents labelled as good quality."""
    return _read_labels(spark, data_dir, "quality").filter(col("label") == 1)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents held out from training for evaluation. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, max_labels: int = MAX_LABELS_PER_CLASS
) -> SubwordClassifier:
    """Train the toxicity classifier on the labelled documents, holding out one third.

    Training samples from at most ``max_labels`` ids per class, so the labels can be broadcast to avoid a shuffle.
    """
    labels = _read_labels(spark, data_dir, "toxic").filter(~_is_held_out(3, 1))
    clean, toxic = (
        labels.filter(col("label") == n).orderBy(xxhash64("doc_id")).limit(max_labels)
        for n in (0, 1)
    )
    return train_toxicity_model(
        _read_texts(spark, data_dir).join(broadcast(clean.union(toxic)), "doc_id"),
        "label",
    )


def default_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from the ``tokenizers`` directory (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def default_tokenizers(tokenizers: str | None = None) -> tuple[Tokenizer, Tokenizer]:
    """Load the byte-level and SentencePiece tokenizers from a directory (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizers or os.environ["TOKENIZER_DIR"]
    return ByteLevelTokenizer(f"{model_dir}/{BYTE_LEVEL_FILE}"), SentencePieceTokenizer(
        f"{model_dir}/{SENTENCEPIECE_FILE}"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, setting ``predicted`` to 1 at or above the rejection threshold."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(3, 1), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document (``taken``), with source weights cycling through 1, 2 and 3."""
    docs = _read_texts(spark, data_dir, "source")
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mix_sources(docs, cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts that share 80% of their four-word shingles."""
    return mark_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    marked = mark_exact_duplicates(_read_texts(spark, data_dir))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = default_vocabulary()
    encoded = encode_documents(_read_texts(spark, data_dir), vocabulary).drop("text")
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, similarity to the good-quality documents, and filter result."""
    docs = _read_texts(spark, data_dir)
    flagged = flag_matching_keys(
        docs, _read_good_quality_labels(spark, data_dir), "doc_id", "trusted"
    )
    return apply_quality_rules(docs, fit_log_ratios(flagged, col("trusted"))).drop(
        "text"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on good-quality documents, then apply per-language thresholds."""
    docs = _read_texts(spark, data_dir, "lang")
    good_labels = _read_good_quality_labels(spark, data_dir)
    model = train_kneser_ney(
        flag_matching_keys(docs, good_labels, "doc_id", "trusted").filter("trusted")
    )
    scored = join_lookup(score_perplexity(docs, model), good_labels, "doc_id", "left")
    return threshold_by_language(scored, col("label").isNotNull()).drop("label")


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boilerplate lines removed from each document and a digest of the remaining text."""
    return drop_recurring_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_removed"),
        "dropped_lines",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, returning each document's word counts and a digest of the remaining words."""
    digest = sha2(array_join(words(text_or_empty()), " "), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    model = train_language_model(
        _read_texts(spark, data_dir, "lang").filter(~_is_held_out(4, 2))
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", _is_held_out(4, 2), "lang_pred", "score"
    )


def shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id. ``grown_shard`` is its shard after adding one more shard."""
    size = octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES
    sharded = assign_shards(
        _read_texts(spark, data_dir), build_uniform_layout(n_shards)
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
    )
    grown_shard = place(col("doc_id"), build_uniform_layout(n_shards + 1))["shard"]
    return assign_slots(materialize(sharded)).withColumn("grown_shard", grown_shard)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, with a digest of its alignment groups, if any."""
    aligned = align_tokens(
        _read_texts(spark, data_dir), *default_tokenizers()
    ).documents
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
