"""CPC section prediction from patent titles and abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat_ws

from patentloom.operators.naive_bayes import NaiveBayes
from patentloom.warehouse import Source, open_warehouse

# Section Y is excluded because it only tags patents already classified in another section.
SECTIONS = ("A", "B", "C", "D", "E", "F", "G", "H")


def classify_patent_sections(
    spark: SparkSession, source: Source, last_training_year: int = 2019
) -> DataFrame:
    """Predict a CPC section, with a confidence score, for each recent, undated or unclassified patent.

    A naive Bayes model is trained on the full title and abstract of classified patents filed in or before
    ``last_training_year``. The section labels of all other patents are ignored.
    """
    warehouse = open_warehouse(spark, source)
    labels = (
        warehouse.cpc.filter(col("cpc_section").isin(*SECTIONS))
        .groupBy("patent_id")
        .agg(collect_list("cpc_section").alias("sections"))
    )
    patents = warehouse.patents.join(labels, "patent_id", "left")
    is_training_row = (col("year") <= last_training_year) & col("sections").isNotNull()
    text = concat_ws(" ", "title", "abstract")
    model = NaiveBayes.fit(
        patents.filter(is_training_row), text, col("sections"), SECTIONS
    )
    inference_patents = patents.filter(~is_training_row.eqNullSafe(True))
    return model.predict(inference_patents, "patent_id", text).withColumnRenamed(
        "label", "predicted_section"
    )
