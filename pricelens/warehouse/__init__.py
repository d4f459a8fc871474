"""The star schema on Parquet: two dimensions, two facts, keyed upserts."""

from pricelens.warehouse.keyed_table import KeyedTable
from pricelens.warehouse.store import Warehouse

__all__ = ["KeyedTable", "Warehouse"]
