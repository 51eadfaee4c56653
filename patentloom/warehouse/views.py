"""Warehouse views for analyses, read from stored tables or derived from the raw extracts on the fly.

Most analyses count *links*: a patent with three inventors and two owners has six links. The link views
have one row per patent and inventor, company or country, weighted by a ``links`` count. Their cost
therefore scales with the sum of the inventor and owner counts rather than their product.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from patentloom.operators.joins import lookup_join
from patentloom.operators.series import YearRange, in_year_range
from patentloom.session import run_concurrently
from patentloom.sources import extracts
from patentloom.sources.extracts import ExtractFolder, read_year_events
from patentloom.sources.tables import StoredTable, Table
from patentloom.storage import files
from patentloom.storage.scratch import ScratchFolder, materialize
from patentloom.warehouse import build, schema

# Within both limits, the broadcast hash table of patent ids takes at most about 100 MB.
MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_ID_BYTES = 16 * 2**20

# Maps a view to the view to materialize first, which avoids a second scan of the inventor records.
_PREFERRED_SOURCE_VIEWS = {"inventor_names": "inventors", "ownership": "authorship"}


class Warehouse:
    """The seven core tables and their narrow views as lazy DataFrames. Subclasses provide the declared attributes."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    relationships: DataFrame
    cpc: DataFrame
    cpc_detail: DataFrame
    patent_citations: DataFrame

    patent_titles: DataFrame  # patent_id, title
    patent_years: DataFrame  # patent_id, year; only patents with a filing year
    inventor_names: DataFrame  # inventor_id, name
    authorship: DataFrame  # patent_id, inventor_id, links (the patent's owner count)
    ownership: DataFrame  # patent_id, company_id, links (the patent's inventor count)
    year_events: DataFrame  # topic, year, event

    def __init__(self, spark: SparkSession, on_storage: Iterable[str] = ()):
        self.spark = spark
        self._on_storage = frozenset(on_storage)
        self._scratch: ScratchFolder | None = None

    @cached_property
    def origins(self) -> DataFrame:
        """The ``links`` count for each linked ``patent_id`` and inventor ``country``."""
        return (
            self.country_links()
            .groupBy("patent_id", "country")
            .agg(F.sum("links").alias("links"))
        )

    @property
    def teams(self) -> DataFrame:
        """The inventor count (``team``) for each linked ``patent_id``."""
        return self.ownership.groupBy("patent_id").agg(F.max("links").alias("team"))

    @property
    def known_inventors(self) -> DataFrame:
        """The ``inventor_id`` and ``name`` of inventors whose name is not the placeholder."""
        return self.inventor_names.filter(col("name") != schema.UNKNOWN_INVENTOR)

    @property
    def known_companies(self) -> DataFrame:
        """The companies whose name is not the placeholder."""
        return self.companies.filter(col("name") != schema.UNKNOWN_COMPANY)

    def filed_in(self, years: YearRange) -> DataFrame:
        """Return the ``patent_id`` and ``year`` of patents filed within the year range."""
        return self.patent_years.filter(in_year_range(years))

    def subclasses_filed_in(self, years: YearRange, *codes: str) -> DataFrame:
        """Return ``cpc_detail`` with each patent's ``year``, filtered by year range and optionally by subclass."""
        detail_df = (
            self.cpc_detail.filter(col("cpc_subclass").isin(*codes))
            if codes
            else self.cpc_detail
        )
        return detail_df.join(self.filed_in(years), "patent_id")

    def with_citations(self, patents: DataFrame) -> DataFrame:
        """Add ``citation_count`` (0 if uncited) to a table with one row per patent, or per patent and class."""
        return patents.join(self.patent_citations, "patent_id", "left").fillna(
            {"citation_count": 0}
        )

    def lookup(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``table`` on ``key``, using a join strategy suited to this warehouse's physical layout."""
        return lookup_join(rows, table, key, how)

    def inventor_links(
        self, patents: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return ``authorship``, optionally joined to ``patents`` (one row per patent, or per patent and class)."""
        return self._links("authorship", patents, how)

    def cited_inventor_links(self) -> DataFrame:
        """Return ``authorship`` for cited patents, with their ``citation_count``."""
        return self.inventor_links(self.patent_citations)

    def inventor_mentions(self, patents: DataFrame) -> DataFrame:
        """Return :meth:`inventor_links` without weights or deduplication, which saves a shuffle."""
        return lookup_join(self.relationships.drop("company_id"), patents, "patent_id")

    def company_links(
        self, patents: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return ``ownership``, optionally joined to ``patents``."""
        return self._links("ownership", patents, how)

    def known_company_links(self, patents: DataFrame) -> DataFrame:
        """Return :meth:`company_links` for known companies, with their ``name``."""
        return self.lookup(
            self.company_links(patents), self.known_companies, "company_id"
        )

    def pairings(self) -> DataFrame:
        """Return the ``links`` count per ``inventor_id`` and ``company_id``. The result is cheap to read repeatedly."""
        return materialize(self._count_pairings())

    def country_links(
        self, patents: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return ``origins`` optionally joined to ``patents``, but possibly with several rows per patent and country."""
        if "origins" in self._on_storage:
            return self._links("origins", patents, how)
        countries = self.inventors.select("inventor_id", "country")
        return lookup_join(
            self.inventor_links(patents, how), countries, "inventor_id"
        ).drop("inventor_id")

    def known_country_links(
        self, patents: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return :meth:`country_links` for inventors whose country is known."""
        return self.country_links(patents, how).filter(
            col("country") != schema.UNKNOWN_COUNTRY
        )

    def focused_on(self, subclass: str) -> Warehouse:
        """Return a warehouse for analysing one subclass, which may exclude patents outside that subclass.

        The subclass is filtered and counted eagerly. If its ids fit within the broadcast limits, other patents
        are filtered out at scan time, before any shuffle; otherwise the downstream joins drop them as usual.
        """
        if self._scratch is not None:
            return self
        filtered = copy.copy(self)
        filtered.cpc_detail = materialize(
            self.cpc_detail.filter(col("cpc_subclass") == subclass)
        )
        n_ids, n_bytes = filtered.cpc_detail.agg(
            count("*"), F.sum(octet_length("patent_id"))
        ).first()
        if n_ids <= MAX_BROADCAST_IDS and (n_bytes or 0) <= MAX_BROADCAST_ID_BYTES:
            patent_ids = broadcast(filtered.cpc_detail.select("patent_id"))
            filtered._filter_scans(
                lambda rows: rows.join(patent_ids, "patent_id", "left_semi")
            )
        return filtered

    @contextmanager
    def sharing(self, *views: str) -> Iterator[Warehouse]:
        """Yield a warehouse with the named tables and views materialized for reuse within the block.

        Views materialized in a nested block are kept until the outermost block exits, so later steps reuse them.
        """
        with ExitStack() as stack:
            shared = self
            if self._scratch is None:
                shared = copy.copy(self)
                shared._scratch = stack.enter_context(ScratchFolder(self.spark))
            pending_views = [view for view in views if view not in shared._on_storage]
            dependent_views = [
                view
                for view in pending_views
                if _PREFERRED_SOURCE_VIEWS.get(view) in pending_views
            ]
            shared._store(
                [view for view in pending_views if view not in dependent_views]
            )
            shared._store(dependent_views)
            yield shared

    def _store(self, views: list[str]) -> None:
        tables = run_concurrently(
            self.spark,
            lambda view: self._scratch.materialize(getattr(self, view)),
            views,
        )
        for view, table in zip(views, tables):
            setattr(self, view, table)
        self._on_storage |= set(views)

    def _links(self, view: str, patents: DataFrame | None, how: str) -> DataFrame:
        pairs = getattr(self, view)
        return (
            pairs if patents is None else self.lookup(pairs, patents, "patent_id", how)
        )

    def _count_pairings(self) -> DataFrame:
        return self.relationships.groupBy("inventor_id", "company_id").agg(
            count("*").alias("links")
        )

    def _filter_scans(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        self.patent_years = filter_fn(self.patent_years)
        self.authorship, self.ownership = filter_fn(self.authorship), filter_fn(
            self.ownership
        )


class DerivedWarehouse(Warehouse):
    """A warehouse derived from raw extracts at query time. Each query reads only the extracts it needs."""

    def __init__(self, raw: ExtractFolder, cpc_type: str = build.INVENTIONAL):
        super().__init__(raw.spark)
        self.raw = raw
        self._records = raw.records
        self._cpc_type = cpc_type
        self._keep_cited: Callable[[DataFrame], DataFrame] = lambda df: df

    @cached_property
    def patents(self) -> DataFrame:
        return build.patents(
            *map(
                self._records,
                (extracts.TITLES, extracts.ABSTRACTS, extracts.APPLICATIONS),
            )
        )

    @cached_property
    def inventors(self) -> DataFrame:
        return build.inventors(
            self._records(extracts.INVENTORS), self._records(extracts.LOCATIONS)
        )

    @cached_property
    def companies(self) -> DataFrame:
        return build.companies(self._records(extracts.ASSIGNEES))

    @cached_property
    def relationships(self) -> DataFrame:
        if {"authorship", "ownership"} <= self._on_storage:
            return build.relationships(
                self.authorship.drop("links"), self.ownership.drop("links")
            )
        return build.relationships(self._inventor_pairs, self._owner_pairs)

    @cached_property
    def cpc(self) -> DataFrame:
        return build.cpc(self._records(extracts.CLASSES), self._cpc_type)

    @cached_property
    def cpc_detail(self) -> DataFrame:
        return build.cpc_detail(self._records(extracts.SUBCLASSES), self._cpc_type)

    @cached_property
    def patent_citations(self) -> DataFrame:
        cited_ids = self._keep_cited(
            self._records(extracts.CITATIONS).toDF("patent_id")
        )
        return build.citation_counts(cited_ids.toDF("citation_patent_id"))

    @cached_property
    def patent_titles(self) -> DataFrame:
        return build.patent_titles(self._records(extracts.TITLES))

    @cached_property
    def patent_years(self) -> DataFrame:
        return build.patent_years(
            self._records(extracts.TITLES), self._records(extracts.APPLICATIONS)
        )

    @cached_property
    def inventor_names(self) -> DataFrame:
        if "inventors" in self._on_storage:
            return self.inventors.select("inventor_id", "name")
        return build.inventor_names(self._records(extracts.INVENTORS))

    @cached_property
    def authorship(self) -> DataFrame:
        return self.inventor_links()

    @cached_property
    def ownership(self) -> DataFrame:
        return self.company_links()

    @cached_property
    def year_events(self) -> DataFrame:
        return read_year_events(self.spark, self.raw.folder)

    def inventor_mentions(self, patents: DataFrame) -> DataFrame:
        owned_df = patents.join(
            self._records(extracts.ASSIGNEES).select("patent_id").distinct(),
            "patent_id",
        )
        return lookup_join(
            self._records(extracts.INVENTORS).select("patent_id", "inventor_id"),
            owned_df,
            "patent_id",
        )

    @cached_property
    def _inventor_pairs(self) -> DataFrame:
        return build.inventor_pairs(self._records(extracts.INVENTORS))

    @cached_property
    def _owner_pairs(self) -> DataFrame:
        return build.owner_pairs(self._records(extracts.ASSIGNEES))

    def _links(self, view: str, patents: DataFrame | None, how: str) -> DataFrame:
        if view in self._on_storage:
            return super()._links(view, patents, how)
        join_sides = self._inventor_pairs, self._owner_pairs
        if "authorship" in self._on_storage:
            join_sides = self.authorship, self._owner_pairs
        pairs, other_pairs = (
            join_sides if view == "authorship" else reversed(join_sides)
        )
        # Combine all per-patent columns first, so the pairs are shuffled by patent only once.
        per_patent_df = other_pairs.groupBy("patent_id").agg(count("*").alias("links"))
        if patents is not None:
            per_patent_df = per_patent_df.join(patents, "patent_id", how)
        return lookup_join(pairs, per_patent_df, "patent_id")

    def _filter_scans(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        titles = self._records(extracts.TITLES)
        applications = self._records(extracts.APPLICATIONS)
        self.patent_years = build.patent_years(
            filter_fn(titles), filter_fn(applications)
        )
        self._inventor_pairs, self._owner_pairs = filter_fn(
            self._inventor_pairs
        ), filter_fn(self._owner_pairs)
        self._keep_cited = filter_fn


def _stored(table: Table) -> cached_property:
    return cached_property(
        lambda warehouse: StoredTable(warehouse.spark, warehouse.folder, table).read()
    )


class StoredWarehouse(Warehouse):
    """A warehouse read from a folder of loaded tables. Each table reflects its state at first access."""

    patents = _stored(schema.PATENTS)
    inventors = _stored(schema.INVENTORS)
    companies = _stored(schema.COMPANIES)
    relationships = _stored(schema.RELATIONSHIPS)
    cpc = _stored(schema.CPC)
    cpc_detail = _stored(schema.CPC_DETAIL)
    patent_citations = _stored(schema.PATENT_CITATIONS)

    def __init__(self, spark: SparkSession, folder: str):
        scan_only_views = [
            *(table.name for table in schema.TABLES),
            "patent_titles",
            "patent_years",
            "inventor_names",
        ]
        super().__init__(spark, scan_only_views)
        self.folder = folder

    @cached_property
    def year_events(self) -> DataFrame:
        events_table = StoredTable(self.spark, self.folder, schema.YEAR_EVENTS)
        return (
            events_table.read()
            if events_table.exists()
            else read_year_events(self.spark, self.folder)
        )

    @cached_property
    def patent_titles(self) -> DataFrame:
        return self.patents.select("patent_id", "title")

    @cached_property
    def patent_years(self) -> DataFrame:
        return self.patents.select("patent_id", "year").filter(col("year").isNotNull())

    @cached_property
    def inventor_names(self) -> DataFrame:
        return self.inventors.select("inventor_id", "name")

    @cached_property
    def authorship(self) -> DataFrame:
        return self.relationships.groupBy("patent_id", "inventor_id").agg(
            count("*").alias("links")
        )

    @cached_property
    def ownership(self) -> DataFrame:
        return self.relationships.groupBy("patent_id", "company_id").agg(
            count("*").alias("links")
        )


# Input to an analysis: a warehouse folder, a folder of raw extracts, or an open warehouse.
Source = str | PathLike | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open a folder as a stored warehouse if it contains any core table, and as raw extracts otherwise."""
    if isinstance(source, Warehouse):
        return source
    table_names = ",".join(table.name for table in schema.TABLES)
    if files.glob_paths(spark, f"{source}/{{{table_names}}}"):
        return StoredWarehouse(spark, str(source))
    return DerivedWarehouse(ExtractFolder(spark, str(source)))
