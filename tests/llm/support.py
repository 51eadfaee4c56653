"""Test helpers for the training-data operators. All texts in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    " a  b ",
    "\x00 \x1c \x85 \xa0  ",
    "naïve 日本語 🙂",
    "￿",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words that are very unlikely to form duplicate phrases."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids from 0 unless ``ids`` is given."""
    texts = list(texts)
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by ``doc_id``, as tuples, or as scalars for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def table(folder: str, name: str) -> list[dict]:
    return sorted(
        pq.read_table(f"{folder}/{name}.parquet").to_pylist(),
        key=lambda row: row["doc_id"],
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_output_and_shuffled_rows(df):
    """Collect the DataFrame and return its row count and the number of shuffle records written."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    n_rows = len(df.collect())
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return n_rows, sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
