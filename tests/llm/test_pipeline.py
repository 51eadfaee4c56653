"""End-to-end pipeline tests using a synthetic corpus and simulated executor loss."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from patentloom.llm import queries
from patentloom.llm.frames import workspace
from patentloom.storage.scratch import ScratchFolder
from tests.llm.support import SCHEMA, random_words


def test_pipeline_applies_all_stages_and_recovers_from_shuffle_file_loss(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(26)
    clean = [random_words(rng, 100) for _ in range(240)]
    # A made-up word stands in for a toxic term.
    toxic = [random_words(rng, 100) + ["zorgwitty"] * 2 for _ in range(60)]
    texts = list(map(" ".join, clean + toxic))
    texts += ["\n".join(words) for words in clean[:20]] + [
        " ".join([*words, "edited"]) for words in clean[10:30]
    ]
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n >= len(clean))) for n in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_materialize = ScratchFolder.materialize

    def materialize_after_executor_loss(scratch, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_materialize(scratch, df)

    monkeypatch.setattr(ScratchFolder, "materialize", materialize_after_executor_loss)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert Counter(row.source for row in result) == {"a": 40, "b": 80, "c": 120}
    assert {row.doc_id for row in result if row.source != "a"} == {
        n for n in range(len(clean)) if n % 3
    }
    assert max(row.doc_id for row in result) < len(clean)
    assert all(row.intact and row.n_tokens == len(row.token_ids) for row in result)
    decoded = queries.default_vocabulary().decode(
        pa.array([row.token_ids for row in result])
    )
    assert decoded.to_pylist() == [texts[row.doc_id].encode() for row in result]


def test_shuffle_file_cleanup_is_enabled_only_inside_workspace(spark, settings):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with workspace(spark):
        with workspace(spark):
            pass
        assert spark.conf.get(cleanup_key) == "true"
    assert spark.conf.get(cleanup_key, None) is None
    settings({cleanup_key: "false"})
    with workspace(spark):
        assert spark.conf.get(cleanup_key) == "false"
