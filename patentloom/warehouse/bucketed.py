"""A stored warehouse bucketed for running many analyses in sequence.

Nearly every analysis joins and groups by patent or by inventor. The narrow tables are shuffled once and written
as Parquet bucketed by one of those two keys, so later joins and aggregations on them need no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from patentloom.sources.tables import StoredTable
from patentloom.storage.scratch import ScratchFolder
from patentloom.warehouse import schema
from patentloom.warehouse.views import StoredWarehouse, Warehouse

# Each bucket is sorted and aggregated by a single task, so the bucket count scales with table size.
ROWS_PER_BUCKET = 1_000_000

# Spark cannot split a bucket, so bucketing is skipped if a skewed key would push one over this limit.
MAX_ROWS_IN_BUCKET = 5 * ROWS_PER_BUCKET

_MAX_BUCKETS = 100_000

_BUCKET_KEYS = ("patent_id", "inventor_id")


def _delegated_view(view: str) -> property:
    return property(lambda warehouse: getattr(warehouse._stored, view))


def _bucketed_view(
    key: str, build_df: Callable[[BucketedWarehouse], DataFrame]
) -> property:
    """Return a thread-safe property that writes the bucketed table on first access and reuses it afterwards."""

    def get_table(warehouse: BucketedWarehouse) -> DataFrame:
        with warehouse._locks.setdefault(build_df, Lock()):
            if build_df not in warehouse._tables:
                warehouse._tables[build_df] = warehouse._scratch.bucketed(
                    build_df(warehouse), key, warehouse._buckets
                )
            return warehouse._tables[build_df]

    return property(get_table)


class BucketedWarehouse(Warehouse):
    """Views of a stored warehouse, backed by bucketed copies that share the scratch folder's lifetime."""

    def __init__(self, stored: StoredWarehouse, scratch: ScratchFolder, n_buckets: int):
        super().__init__(
            stored.spark, [*stored._on_storage, "authorship", "ownership", "origins"]
        )
        self._stored = stored
        self._scratch = scratch
        self._buckets = n_buckets
        self._tables: dict[Callable, DataFrame] = {}
        self._locks: dict[Callable, Lock] = {}

    def _links_with_citations(self) -> DataFrame:
        return self._stored.relationships.join(
            self.patent_citations, "patent_id", "left"
        )

    def _ownership_with_names(self) -> DataFrame:
        return self.lookup(self._stored.ownership, self.companies, "company_id", "left")

    def _authorship_with_countries(self) -> DataFrame:
        return self.authorship.join(self.inventors, "inventor_id").select(
            "patent_id", "country", "links"
        )

    patents = _delegated_view("patents")
    patent_titles = _delegated_view("patent_titles")
    companies = _delegated_view("companies")
    year_events = _delegated_view("year_events")

    patent_years = _bucketed_view("patent_id", lambda self: self._stored.patent_years)
    patent_citations = _bucketed_view(
        "patent_id", lambda self: self._stored.patent_citations
    )
    cpc = _bucketed_view("patent_id", lambda self: self._stored.cpc)
    cpc_detail = _bucketed_view("patent_id", lambda self: self._stored.cpc_detail)
    _named_ownership = _bucketed_view("patent_id", _ownership_with_names)
    _located_authorship = _bucketed_view("patent_id", _authorship_with_countries)

    inventors = _bucketed_view("inventor_id", lambda self: self._stored.inventors)
    _cited_links = _bucketed_view("inventor_id", _links_with_citations)

    @property
    def relationships(self) -> DataFrame:
        return self._cited_links.drop("citation_count")

    @property
    def inventor_names(self) -> DataFrame:
        return self.inventors.select("inventor_id", "name")

    @property
    def authorship(self) -> DataFrame:
        return self.relationships.groupBy("patent_id", "inventor_id").agg(
            count("*").alias("links")
        )

    @property
    def ownership(self) -> DataFrame:
        return self._named_ownership.select("patent_id", "company_id", "links")

    @property
    def origins(self) -> DataFrame:
        return self._located_authorship.groupBy("patent_id", "country").agg(
            F.sum("links").alias("links")
        )

    def lookup(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        # Bucket keys are known not to be skewed, and only a direct join on the key can use the bucketing.
        return (
            rows.join(table, key, how)
            if key in _BUCKET_KEYS
            else super().lookup(rows, table, key, how)
        )

    def cited_inventor_links(self) -> DataFrame:
        cited_df = self._cited_links.filter(col("citation_count").isNotNull())
        return cited_df.groupBy("patent_id", "inventor_id", "citation_count").agg(
            count("*").alias("links")
        )

    def known_company_links(self, patents: DataFrame) -> DataFrame:
        return self._named_ownership.filter(col("name") != schema.UNKNOWN_COMPANY).join(
            patents, "patent_id"
        )

    def pairings(self) -> DataFrame:
        return self._count_pairings()


@contextmanager
def for_many_analyses(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Yield a warehouse that reuses views within the block, bucketed if it is stored and has no skewed keys."""
    with warehouse.sharing() as shared:
        n_buckets = (
            _choose_bucket_count(shared)
            if isinstance(shared, StoredWarehouse)
            else None
        )
        yield (
            shared
            if n_buckets is None
            else BucketedWarehouse(shared, shared._scratch, n_buckets)
        )


def _choose_bucket_count(stored: StoredWarehouse) -> int | None:
    """Return a bucket count based on table size, or None if a table is missing or a bucket would be too large."""
    if not all(
        StoredTable(stored.spark, stored.folder, table).exists()
        for table in schema.TABLES
    ):
        return None
    n_rows = max(getattr(stored, table.name).count() for table in schema.TABLES)
    n_buckets = min(
        max(
            math.ceil(n_rows / ROWS_PER_BUCKET),
            stored.spark.sparkContext.defaultParallelism,
        ),
        _MAX_BUCKETS,
    )

    def has_oversized_bucket(key: str) -> bool:
        bucket_sizes = stored.relationships.groupBy(
            pmod(F.hash(key), lit(n_buckets))
        ).count()
        return not bucket_sizes.filter(col("count") > MAX_ROWS_IN_BUCKET).isEmpty()

    return (
        None
        if n_rows > MAX_ROWS_IN_BUCKET and any(map(has_oversized_bucket, _BUCKET_KEYS))
        else n_buckets
    )
