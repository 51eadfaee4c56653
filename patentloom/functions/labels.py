"""Human-readable labels for codes and value ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

# Short labels for the Cooperative Patent Classification (CPC) sections.
SECTION_LABELS = {
    "A": "Human Necessities",
    "B": "Operations & Transport",
    "C": "Chemistry & Metallurgy",
    "D": "Textiles & Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering",
    "G": "Physics",
    "H": "Electricity",
    "Y": "New Technologies",
}

# Full CPC section titles.
SECTION_TITLES = {
    "A": "Human necessities",
    "B": "Performing operations; transporting",
    "C": "Chemistry; metallurgy",
    "D": "Textiles; paper",
    "E": "Fixed constructions",
    "F": "Mechanical engineering; lighting; heating; weapons; blasting",
    "G": "Physics",
    "H": "Electricity",
    "Y": "General tagging of new technological developments (cross-sectional)",
}


def section_label(code: Column, labels: Mapping[str, str] = SECTION_LABELS) -> Column:
    """Look up the label for a section code, returning null for unknown codes."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def section_label_or_code(
    code: Column, labels: Mapping[str, str] = SECTION_LABELS
) -> Column:
    """Look up the label for a section code, falling back to the code itself."""
    return coalesce(section_label(code, labels), code)


def bucket_label(rules: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(default)
    )
