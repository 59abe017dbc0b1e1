"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from timepoint.sources.warehouse import StoredTable, Warehouse
from timepoint.tables import Table


class Stopped(Exception):
    """Raised to simulate a process crash."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that patches one method of one table to call ``replacement`` and then raise ``Stopped``.

    ``replacement`` receives the original method followed by the call's arguments.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, method: str, replacement: Callable
    ):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table
        self._method = method
        self._instead = replacement

    def __getitem__(self, table: Table) -> StoredTable:
        stored_table = super().__getitem__(table)
        if table == self._table:
            setattr(
                stored_table,
                self._method,
                partial(self._stop, getattr(stored_table, self._method)),
            )
        return stored_table

    def _stop(self, *args, **kwargs):
        self._instead(*args, **kwargs)
        raise Stopped
