"""Patent analytics on Spark: from raw bulk extracts to a warehouse, analyses, forecasts and reports."""

from patentloom.session import build_session
from patentloom.warehouse import Warehouse, open_warehouse

__all__ = ["Warehouse", "build_session", "open_warehouse"]
