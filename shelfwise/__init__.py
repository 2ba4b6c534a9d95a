"""Inventory and fulfilment analytics on Spark.

Raw extracts of master data, purchase orders, sales orders, opening stock,
cycle counts and carrier dispatch plans go in; the daily stock ledger,
allocations, in-transit quantities, cycle-count schedules, shipments and the
service measures built on them come out.  Every operator is a plain function
from DataFrames to a DataFrame, expressed with Spark's built-in joins,
aggregates and windows so that Catalyst plans it and it scales with the
cluster.
"""

from shelfwise.horizon import Horizon

__all__ = ["Horizon"]
