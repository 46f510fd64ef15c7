"""Warehouse layers, from staging to published reports, and the restartable steps that load them."""

from adlens.warehouse.store import (
    ConcurrentUpdateError,
    MissingTableError,
    Route,
    Snapshot,
    Table,
    Update,
    Warehouse,
)

__all__ = [
    "ConcurrentUpdateError",
    "MissingTableError",
    "Route",
    "Snapshot",
    "Table",
    "Update",
    "Warehouse",
]
