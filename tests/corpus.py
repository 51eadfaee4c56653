"""Small test corpora. All names, titles and citations are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patentloom import sample_corpus

# Maps each ``write_corpus`` keyword argument to its extract name and columns.
EXTRACT_LAYOUTS = {
    "titles": ("g_patent", ["patent_id", "patent_title", "patent_date"]),
    "abstracts": ("g_patent_abstract", ["patent_id", "patent_abstract"]),
    "applications": ("g_application", ["patent_id", "filing_date"]),
    "locations": ("g_location_disambiguated", ["location_id", "disambig_country"]),
    "assignees": (
        "g_assignee_disambiguated",
        ["patent_id", "assignee_id", "disambig_assignee_organization"],
    ),
    "inventors": (
        "g_inventor_disambiguated",
        [
            "patent_id",
            "inventor_id",
            "disambig_inventor_name_first",
            "disambig_inventor_name_last",
            "location_id",
        ],
    ),
    "classes": (
        "g_cpc_current",
        ["patent_id", "cpc_section", "cpc_subclass", "cpc_type"],
    ),
    "citations": ("g_us_patent_citation", ["patent_id", "citation_patent_id"]),
}

EDGE_CASE_TEXTS = [
    "plain",
    "comma, here",
    'a "quoted" word',
    '"',
    "tab\there",
    "line\nbreak",
    "two\r\n\nbreaks\n",
    "back\\slash\\",
    '\\"',
    "  padded  ",
    "#hash",
    "Ünïcödé 株式会社 𝛌",
]


def write_corpus(
    folder: Path,
    text: bool = False,
    events: Sequence[tuple] = (),
    **records: Sequence[tuple],
) -> str:
    """Write all extracts, using list order as line order and padding short records with nulls.

    Parquet extracts are written in reverse order with a ``line_no`` column; ``text=True`` writes TSV without it.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for keyword, (name, columns) in EXTRACT_LAYOUTS.items():
        rows = [
            row + (None,) * (len(columns) - len(row))
            for row in records.get(keyword, [])
        ]
        if text:
            with open(
                folder / f"{name}.tsv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, delimiter="\t", lineterminator="\n").writerows(
                    [columns, *rows]
                )
            continue
        arrays = {
            column: pa.array([row[n] for row in reversed(rows)], pa.string())
            for n, column in enumerate(columns)
        }
        if keyword != "citations":
            arrays["line_no"] = pa.array(
                [2**33 + 3 * n for n in reversed(range(len(rows)))], pa.int64()
            )
        pq.write_table(pa.table(arrays), folder / f"{name}.parquet")
    schema = pa.schema(
        {
            "event_id": pa.int64(),
            "topic": pa.string(),
            "event_year": pa.int32(),
            "label": pa.string(),
        }
    )
    events_table = pa.Table.from_pylist(
        [dict(zip(schema.names, event)) for event in events], schema
    )
    pq.write_table(events_table, folder / "year_events.parquet")
    return str(folder)


def generate_messy_records(size: int = 600, seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random low-cardinality records with many ties, duplicate names and conflicting values."""
    rng = random.Random(seed)
    ids = [f"{n:04d}" for n in range(size)] + ["7", " 0007", "D12"]
    subclasses = (
        "H04W H04M B60L F02D F02M f02b C10G G06N G06N G06F Y02E H01L H01L H04L G06Q A61K C12N B64U G11B E21B "
        "H02S F03D H01M h01l"
    ).split()
    countries = ["US", "US", "US", "CN", "CN", "JP", "KR", "DE", "TW", "us", "NA", None]
    owner_names = [
        *sample_corpus.RIVALS.names,
        sample_corpus.RIVALS.names[0],
        "Twin",
        "Twin",
        None,
        *EDGE_CASE_TEXTS[:6],
    ]

    def sample_rows(n_rows: int, *column_values: Sequence) -> list[tuple]:
        def sample_value(values: Sequence) -> str | None:
            return (
                rng.choice([None, "", "NA", "null"])
                if rng.random() < 0.03
                else rng.choice(values)
            )

        return [tuple(map(sample_value, column_values)) for _ in range(n_rows)]

    dates = [
        f"{year}-06-15"
        for year in [*range(1974, 2026), *range(2005, 2023), *range(2010, 2020)]
    ]
    dates += ["1990-02-30", "04/12/1985", "1074-08-14", "1879-01-01", "2001-1-1"]
    inventor_ids = [f"i{n}" for n in range(80)] + ["i0"] * 30
    first_names = ["Ada", " Bo", "\u3000", "None", "Çe\t"]
    last_names = ["Kay", "Lo\xa0", "", "NA "]
    location_ids = [f"l{n}" for n in range(len(countries) + 1)]
    owner_ids = [f"c{n}" for n in range(len(owner_names))]
    classes = sample_rows(
        3 * size, ids, subclasses, ["inventional"] * 8 + ["additional", "Inventional"]
    )
    return {
        "titles": sample_rows(2 * size, ids, EDGE_CASE_TEXTS, dates),
        "abstracts": sample_rows(size, ids, EDGE_CASE_TEXTS),
        "applications": sample_rows(3 * size, ids, dates),
        "locations": [
            *zip(location_ids, countries),
            *sample_rows(6, location_ids[:-1], countries),
        ],
        "assignees": [
            *zip(ids, owner_ids, owner_names),
            *sample_rows(2 * size, ids, owner_ids + ["c0"] * 4, ["Renamed"]),
        ],
        "inventors": sample_rows(
            3 * size,
            ids + ids[:1] * 15,
            inventor_ids,
            first_names,
            last_names,
            location_ids,
        ),
        "classes": [
            (
                patent_id,
                (
                    rng.choice(["H", "Z", None])
                    if rng.random() < 0.05
                    else (code or "A")[0]
                ),
                code,
                cpc_type,
            )
            for patent_id, code, cpc_type in classes
        ],
        "citations": sample_rows(
            4 * size, ids, ids + ids[:40] * 10 + ["007", "outside"] * 30
        ),
        "events": [
            (1, "wireless", 2010, "superseded"),
            (5, "wireless", 2010, "standard agreed"),
            (2, "china", 2001, 'a "treaty"'),
            (3, "china", 1985, "a law"),
            (4, "fintech", 2015, "a launch"),
        ],
    }
