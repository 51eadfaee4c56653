"""The seven warehouse tables: their schemas, build logic, and the views used by analyses."""

from patentloom.warehouse.views import (
    DerivedWarehouse,
    Source,
    StoredWarehouse,
    Warehouse,
    open_warehouse,
)

__all__ = [
    "DerivedWarehouse",
    "Source",
    "StoredWarehouse",
    "Warehouse",
    "open_warehouse",
]
