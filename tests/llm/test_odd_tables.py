"""Tests for every operator and pipeline stage on nulls, duplicates, very long text, column name conflicts and empty input."""

from __future__ import annotations

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.functions import array_repeat, col, length, lit, when

import corpus_pipeline
from patentloom.llm import queries
from patentloom.llm.alignment import align_tokens
from patentloom.llm.bpe import decode_documents, encode_documents
from patentloom.llm.exact_dedup import mark_exact_duplicates
from patentloom.llm.language_id import identify_languages, train_language_model
from patentloom.llm.line_dedup import drop_recurring_lines
from patentloom.llm.mixing import cyclic_weights, mix_sources
from patentloom.llm.near_dedup import mark_near_duplicates
from patentloom.llm.perplexity import (
    score_perplexity,
    threshold_by_language,
    train_kneser_ney,
)
from patentloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from patentloom.llm.sharding import assign_shards, assign_slots, build_uniform_layout
from patentloom.llm.spelling import group_spelling_variants, word_occurrences
from patentloom.llm.substring_dedup import remove_repeated_passages
from patentloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMA, random_words

REPEATED_TEXT = " ".join(random_words(random.Random(24), 60))
ROWS = [
    *((n, text, "en", "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (20, " ".join(random_words(random.Random(25), 250_000)), "de", "b"),
    (21, "x" * 50_000, None, None),
    *[(22, REPEATED_TEXT, "en", "a")] * 3,
    (22, "another text with the same id", "de", "b"),
    (None, "a text without an id", "en", None),
    *[(None, None, None, None)] * 2,
]

# Names of the operators' output and intermediate columns.
OUTPUT_COLUMNS = (
    "size kept score copies token_ids n_tokens intact decoded keep_id component_id n_words perplexity lang_pred "
    "shard slot region groups n_links"
)
CONFLICTING_COLUMNS = f"{OUTPUT_COLUMNS} row key group node lot fold zipped salt content bucket count rank label trusted copy lane place ids"
EXTRA_COLUMNS = {
    **{name: ("string", f"own {name}") for name in CONFLICTING_COLUMNS.split()},
    "a.b": ("int", 1),
    "tags": ("map<string, int>", {"k": 1}),
    "seen": ("timestamp", datetime(2020, 1, 2, 3, 4)),
}


def _run_perplexity(docs):
    return threshold_by_language(
        score_perplexity(docs, train_kneser_ney(docs, order=3)), col("doc_id") > 5
    )


def _run_decoding(docs):
    token_ids = when(col("text").isNotNull(), array_repeat(lit(13), length("text")))
    return decode_documents(
        docs.withColumn("token_ids", token_ids), queries.default_vocabulary()
    )


OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs.withColumn("toxic", col("doc_id") % 2))
    ),
    "mixing": lambda docs: mix_sources(docs, cyclic_weights(docs)),
    "near_dedup": mark_near_duplicates,
    "exact_dedup": mark_exact_duplicates,
    "bpe": lambda docs: encode_documents(docs, queries.default_vocabulary()),
    "decoding": _run_decoding,
    "quality_rules": lambda docs: apply_quality_rules(
        docs, fit_log_ratios(docs, col("doc_id") > 5)
    ),
    "perplexity": _run_perplexity,
    "line_dedup": drop_recurring_lines,
    "substring_dedup": remove_repeated_passages,
    "language_id": lambda docs: identify_languages(
        docs, train_language_model(docs, steps=20)
    ),
    "sharding": lambda docs: assign_shards(docs, build_uniform_layout(5)),
    "alignment": lambda docs: align_tokens(
        docs, *queries.default_tokenizers()
    ).documents,
}
NATIVE_OPERATORS = ("mixing", "exact_dedup", "quality_rules", "line_dedup", "sharding")
STRING_OUTPUT_COLUMNS = {
    "language_id": "lang_pred",
    "sharding": "region",
    "alignment": "groups",
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def docs(request, spark, tmp_path_factory):
    schema = ", ".join(
        [SCHEMA, *(f"`{name}` {dtype}" for name, (dtype, _) in EXTRA_COLUMNS.items())]
    )
    rows = [
        (*row, *(value for _, value in EXTRA_COLUMNS.values())) for row in request.param
    ]
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def outcomes(spark, docs):
    """Return futures for each job's DataFrame and rows. Jobs run concurrently because query planning dominates their runtime."""
    data_dir = docs.inputFiles()[0].rsplit("/", 2)[0]
    labels = [(22, 1, 0), (22, None, None), (20, 1, 0), (None, 1, 1), (99, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )

    def run_and_collect(job, *args):
        df = job(*args)
        return df, df.collect()

    with ThreadPoolExecutor(6) as pool:
        operator_futures = {
            name: pool.submit(run_and_collect, job, docs)
            for name, job in OPERATORS.items()
        }
        return operator_futures, {
            name: pool.submit(run_and_collect, job, spark, docs, data_dir)
            for name, job in STAGES.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(docs, outcomes, name):
    df, rows = outcomes[0][name].result()
    assert len(set(df.columns)) == len(df.columns)
    overwritten_columns = ("text", STRING_OUTPUT_COLUMNS.get(name))
    passthrough_columns = [
        column
        for column, dtype in docs.dtypes
        if (column, dtype) in df.dtypes and column not in overwritten_columns
    ]
    assert set(docs.columns) - set(passthrough_columns) <= {
        "text",
        *OUTPUT_COLUMNS.split(),
    }

    def count_by_columns(records, columns):
        return Counter(repr([row[column] for column in columns]) for row in records)

    assert count_by_columns(rows, passthrough_columns) == count_by_columns(
        docs.collect(), passthrough_columns
    )
    assert sorted(count_by_columns(rows, df.columns).values()) == sorted(
        count_by_columns(docs.collect(), docs.columns).values()
    )
    if name in NATIVE_OPERATORS:
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("toxicity", 18), ("exact_dedup", 12), ("near_dedup", 16), ("tokenize", 18)],
)
def test_stage_retains_expected_rows(docs, outcomes, name, rows_left):
    df, rows = outcomes[1][name].result()
    assert len(rows) == min(rows_left, docs.count())
    if name != "tokenize":
        assert df.dtypes == docs.dtypes and set(map(repr, rows)) <= set(
            map(repr, docs.collect())
        )


def test_mixing_stage_upsamples_rows_without_modifying_them(docs, outcomes):
    df, rows = outcomes[1]["mix_sources"].result()
    assert df.dtypes == docs.dtypes and set(map(repr, rows)) <= set(
        map(repr, docs.collect())
    )
    assert sum(row.text == REPEATED_TEXT for row in rows) == min(9, docs.count())


def test_tokenize_stage_overwrites_conflicting_output_columns(outcomes):
    df, rows = outcomes[1]["tokenize"].result()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row.intact is True
        and row.n_tokens == len(row.token_ids)
        and row.lot == "own lot"
        for row in rows
    )


def test_duplicate_rows_get_unique_slots(docs):
    slotted_df = assign_slots(docs.withColumn("shard", lit(0)))
    assert sorted(row.slot for row in slotted_df.collect()) == list(range(docs.count()))
    assert set(slotted_df.columns) == set(docs.columns)


def test_spelling_counts_words_in_all_rows_without_truncation(docs):
    word_counts = Counter(
        word
        for row in docs.collect()
        for word in re.findall("[a-z]{7,}", row.text or "")
    )
    grouped_df = group_spelling_variants(word_occurrences(docs))
    assert {row.word: row.n for row in grouped_df.collect()} == {
        word: n for word, n in word_counts.items() if n > 1
    }
