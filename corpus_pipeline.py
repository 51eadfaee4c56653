"""Build a tokenised training mix from raw documents in five stages.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages except the last preserve the input schema and column values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from patentloom.llm.bpe import round_trip
from patentloom.llm.exact_dedup import drop_exact_duplicates
from patentloom.llm.frames import pack_rows, unpack_rows, workspace
from patentloom.llm.mixing import cyclic_weights, mix_sources, explode_copies
from patentloom.llm.near_dedup import drop_near_duplicates
from patentloom.llm.queries import (
    TOXICITY_THRESHOLD,
    default_vocabulary,
    read_documents,
    toxicity_model,
)
from patentloom.llm.toxicity import drop_toxic
from patentloom.session import build_session, configure_shuffle_partitions
from patentloom.storage import files
from patentloom.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    The classifier is trained on the labelled documents in ``sf_dir``. Scores depend only on the full text,
    so null ids and duplicate rows need no special handling. Null texts and texts with no words are kept.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose full texts differ only in whitespace, keeping the smallest id.

    Null ids sort last. Ties between duplicate rows or equal ids are broken deterministically. Null text is
    treated as an empty string. Other columns pass through regardless of name, and empty input produces
    empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of full texts that share 80% of their five-word shingles.

    The row with the smallest id is kept, with null ids sorting last. Ties between duplicate rows or equal ids
    are broken deterministically. All null texts and texts with no words are kept. Other columns pass through
    regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, with up to three copies each, so word counts per source match cyclic weights of 1, 2 and 3.

    The null source sorts last. Rows with null ids and duplicate rows count individually, and ties at the
    sampling cutoff contribute only as many rows as needed. Null texts and texts with no words are dropped.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_rows(explode_copies(mix_sources(packed_df, cyclic_weights(docs))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``intact`` (whether the tokens decode to the original).

    Every row is encoded without truncation, regardless of its id or duplicates. Among BPE pairs of equal rank,
    the leftmost merges first. Null or empty text produces no tokens. Existing columns with the three output
    names are overwritten, all others pass through, and empty input produces empty output.
    """
    packed_df = pack_rows(docs, tokens=round_trip(col("text"), default_vocabulary()))
    token_ids = col("tokens.token_ids")
    intact = col("tokens.intact")
    return unpack_rows(
        packed_df,
        token_ids=token_ids,
        n_tokens=size(token_ids).cast("long"),
        intact=intact,
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(spark, files.total_size(spark, args.tables))
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
