"""Track each patent's first application in keyed state so that a stream can retract earlier counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState

from patentloom.functions.text import iso_date
from patentloom.sources.extracts import LINE_NO

# Number of state buckets, which also caps the Python calls per micro-batch. Checkpointed state keys depend on it.
_ENTRIES = 4096

_MAX_LINE_NO = 2**63 - 1
_NO_YEAR = 0


def compute_yearly_deltas(applications: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute each micro-batch's change in ``patents`` per ``year`` from streams of applications and granted IDs.

    A patent is counted once granted, in the year of its record with the lowest ``line_no``. If an earlier
    record arrives late, the count is retracted from one year and added to another. Patents are hashed into a
    fixed number of state buckets, each a small Arrow table, to avoid one Python call per patent.
    """

    # Nested so that they are serialized to the executors by value.
    def deduplicate_by_patent(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in (batch.sort_by(LINE_NO) for batch in batches):
            yield records.take(
                np.unique(
                    records["patent_id"].dictionary_encode().indices, return_index=True
                )[1]
            )

    def merge_state(
        current: pa.RecordBatch, incoming: pa.RecordBatch
    ) -> pa.RecordBatch:
        events = pa.concat_batches([incoming, current])
        patent_codes = events["patent_id"].dictionary_encode().indices.to_numpy()
        order = np.lexsort(
            (
                events["year"].to_numpy() == _NO_YEAR,
                events[LINE_NO].to_numpy(),
                patent_codes,
            )
        )
        first_records = events.take(
            order[np.flatnonzero(np.diff(patent_codes[order], prepend=-1))]
        )
        is_granted = (
            np.bincount(patent_codes, events["granted"].to_numpy(zero_copy_only=False))
            > 0
        )
        return pa.record_batch(
            [*first_records.columns[:-1], pa.array(is_granted)], schema=events.schema
        )

    def get_granted_filing_years(patents: pa.RecordBatch) -> np.ndarray:
        return patents["year"].filter(patents["granted"]).to_numpy()

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        schema = pa.schema(
            {
                "patent_id": pa.string(),
                LINE_NO: pa.int64(),
                "year": pa.int32(),
                "granted": pa.bool_(),
            }
        )
        current = pa.RecordBatch.from_pylist([], schema)
        if state.exists:
            current = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), schema)
        old_years = get_granted_filing_years(current)
        for pdf in pdfs:
            current = merge_state(
                current,
                pa.record_batch(
                    [pdf[name].to_numpy() for name in schema.names], schema=schema
                ),
            )
        state.update((current.serialize().to_pybytes(),))
        new_years = get_granted_filing_years(current)
        years, year_indices = np.unique(
            np.concatenate([old_years, new_years]), return_inverse=True
        )
        deltas = np.bincount(
            year_indices, np.repeat([-1, 1], [len(old_years), len(new_years)])
        ).astype(np.int64)
        if deltas.any():
            yield pd.DataFrame(
                {"year": years[deltas != 0], "patents": deltas[deltas != 0]}
            )

    year = coalesce(F.year(iso_date(col("filing_date"))), lit(_NO_YEAR)).alias("year")
    filing_events = applications.select(
        "patent_id", LINE_NO, year, lit(False).alias("granted")
    ).dropna()
    grant_events = grants.select(
        "patent_id", lit(_MAX_LINE_NO), lit(_NO_YEAR), lit(True)
    ).dropna()
    # Deduplicate before the shuffle to avoid skew from patents with very many records.
    events = filing_events.mapInArrow(
        deduplicate_by_patent, filing_events.schema
    ).union(grant_events)
    buckets = events.withColumn(
        "entry", pmod(xxhash64("patent_id"), lit(_ENTRIES))
    ).groupBy("entry")
    deltas = buckets.applyInPandasWithState(
        update_state, "year int, patents long", "patents binary", "append", "NoTimeout"
    )
    return deltas.where(col("year") != _NO_YEAR)
