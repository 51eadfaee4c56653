"""Merge deliveries of new and corrected titles into the stored patents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from patentloom.functions.labels import bucket_label
from patentloom.jobs.workspace import Root, Workspace
from patentloom.operators.records import first_record_per_key
from patentloom.sources.deliveries import read_deliveries
from patentloom.sources.stitching import RECORD_ORDER
from patentloom.storage.scratch import ScratchFolder
from patentloom.warehouse.schema import NO_ABSTRACT, NO_TITLE, PATENTS


def merge_title_files(spark: SparkSession, deliveries: str, root: Root) -> DataFrame:
    """Upsert the delivered titles by patent id, writing only the rows that change.

    Each patent gets the first non-null title from the latest delivery that has one for it. New ids are
    inserted without an abstract or date; nothing is deleted. Returns every patent in the merged table
    with its ``change`` since the table was loaded, so rerunning the merge returns the same result.
    """
    table = Workspace.at(spark, root).stored(PATENTS)
    new_title = col("patent_title")
    precedence = struct(new_title.isNull(), -col("file_id"), RECORD_ORDER).alias(
        "precedence"
    )
    records = read_deliveries(spark, deliveries, ["patent_title"]).select(
        "patent_id", new_title, precedence
    )
    with ScratchFolder(spark) as scratch:
        updates = scratch.materialize(
            first_record_per_key(records, ["patent_id"], "precedence").drop(
                "precedence"
            )
        )
        table.upsert(
            updates.join(table.read(keys=updates), "patent_id", "left")
            .filter(col("title").isNull() | (col("title") != new_title))
            .withColumn("title", new_title)
            .fillna({"title": NO_TITLE, "abstract": NO_ABSTRACT})
        )

    upserted = table.upserted().select("patent_id", "title")
    originals = table.loaded(keys=upserted).select(
        "patent_id", col("title").alias("original")
    )
    original = col("original")
    change = bucket_label(
        {"inserted": original.isNull(), "updated": col("title") != original},
        default="unchanged",
    )
    changes = upserted.join(originals, "patent_id", "left").select(
        "patent_id", change.alias("change")
    )
    merged = table.read().select("patent_id", "title", "year")
    return merged.join(changes, "patent_id", "left").fillna({"change": "unchanged"})
