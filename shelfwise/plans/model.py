"""The inventory model: raw tables in, every derived table as a lazy DataFrame.

``InventoryModel`` wires the operators together once, so that every job and
the full build share the same plans.  Nothing runs until a result is written
or collected, except that tables which several branches of a plan read are
staged: written once to a new folder and read back.  Every later use scans
those files, with column pruning and filter pushdown, and a lost executor does
not send Spark back to the raw scans.  With ``staged=True``, as for the full
build, that holds for all shared tables; otherwise only allocation stages its
inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.horizon import YEAR_2026, Horizon
from shelfwise.operators import counts, ledger, logistics, purchasing, supply, validation
from shelfwise.plans.storage import stage_table
from shelfwise.sources.raw import RawTables

KEY = ["sku_id", "warehouse_id"]
LEDGER_COLUMNS = [
    "sku_id", "warehouse_id", "snapshot_date", "received_qty", "requested_qty", "fulfilled_qty", "theoretical_stock",
]
# What allocation and the ledger take from the validated orders.
ORDER_COLUMNS = [
    "order_id", "sku_id", "store_id", "warehouse_id", "store_warehouse_id", "order_date", "requested_qty", "sla_days",
    "delivery_lag_days", "status",
]


class InventoryModel:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        horizon: Horizon = YEAR_2026,
        literal_transit: bool = False,
        staged: bool = False,
    ):
        self.spark = spark
        self.raw = RawTables(spark, tables_dir)
        self.horizon = horizon
        self.literal_transit = literal_transit
        self.staged = staged

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        return stage_table(df, name) if self.staged else df

    # -- validated inputs -------------------------------------------------
    @cached_property
    def validated_orders(self) -> DataFrame:
        r = self.raw
        return self._stage(
            "validated_orders", validation.validate_sales_orders(r.sales_orders, r.products, r.stores, r.warehouses)
        )

    @cached_property
    def valid_orders(self) -> DataFrame:
        return validation.valid_orders(self.validated_orders)

    @cached_property
    def validated_pos(self) -> DataFrame:
        r = self.raw
        return self._stage(
            "validated_pos", validation.validate_purchase_orders(r.purchase_orders, r.products, r.warehouses)
        )

    @cached_property
    def valid_pos(self) -> DataFrame:
        return validation.valid_purchase_orders(self.validated_pos)

    @cached_property
    def opening(self) -> DataFrame:
        return validation.dedupe_opening_stock(self.raw.opening_stock)

    # -- ledger -----------------------------------------------------------
    @cached_property
    def keys(self) -> DataFrame:
        return ledger.stock_keys(self.valid_orders, self.valid_pos)

    @cached_property
    def policy(self) -> DataFrame:
        return ledger.stock_policy(self.keys, self.valid_orders)

    @cached_property
    def busy_days(self) -> DataFrame:
        """The ledger's days on which something happens: a fraction of all days, so this is what gets stored."""
        return self._stage(
            "busy_days",
            ledger.busy_days(
                self.keys, self.valid_orders, self.valid_pos, self.opening, self.horizon, self.literal_transit
            ),
        )

    @cached_property
    def positions(self) -> DataFrame:
        """Dense daily ledger."""
        return ledger.with_available(ledger.every_day(self.busy_days))

    @cached_property
    def ledger(self) -> DataFrame:
        return self.positions.select(*LEDGER_COLUMNS)

    def stage_orders(self, *more: str) -> None:
        """Store the validated orders, for results that read them repeatedly.

        Of their columns, only ``ORDER_COLUMNS`` and ``more`` are kept: their notes and load times are most of their bytes.
        """
        if not self.staged:
            self.validated_orders = stage_table(self.validated_orders.select(*ORDER_COLUMNS, *more), "validated_orders")
            for name in ("valid_orders", "keys", "policy", "busy_days", "positions", "ledger"):
                self.__dict__.pop(name, None)

    def stage_ledger(self, *more: str) -> None:
        """Store the validated orders, as ``stage_orders`` does, and the ledger."""
        self.stage_orders(*more)
        if not self.staged:
            self.busy_days = stage_table(self.busy_days, "busy_days")

    @cached_property
    def allocated(self) -> DataFrame:
        """Per-order fills, from staged orders and a staged ledger, as allocation reads both repeatedly."""
        self.stage_ledger()
        return ledger.allocate_orders(self.valid_orders, ledger.with_available(self.busy_days), self.horizon)

    @cached_property
    def sourced(self) -> DataFrame:
        """``allocated``, each order with the delivery that its day's last filled unit came from."""
        self.stage_orders()
        days = supply.with_sources(self.busy_days, self.valid_pos, self.opening, self.horizon)
        return ledger.allocate_orders(
            self.valid_orders, ledger.with_available(days), self.horizon, ["filled_before", "source"]
        )

    @cached_property
    def resolved_orders(self) -> DataFrame:
        return ledger.resolve_sales_orders(self.validated_orders, self.allocated)

    # -- counts -----------------------------------------------------------
    @cached_property
    def scheduled(self) -> DataFrame:
        return counts.count_schedule(
            self.positions.select("sku_id", "warehouse_id", "snapshot_date", "theoretical_stock"),
            self.raw.products,
            self.horizon,
        )

    @cached_property
    def expected(self) -> DataFrame:
        return counts.expected_counts(self.scheduled)

    @cached_property
    def snapshots(self) -> DataFrame:
        """The daily snapshot table: book stock, policy, in-transit, class and expected count."""
        per_key = self.policy.join(counts.count_classes(self.raw.products), "sku_id", "left")
        # Joined before the idle days are added, when the ledger has the fewest rows.
        busy = self.busy_days.select(*KEY, "snapshot_date", "last_date", "theoretical_stock", "in_transit_qty")
        base = counts.add_count_days(ledger.every_day(busy.join(per_key, KEY, "left")), self.horizon)
        t, n = F.col("theoretical_stock"), F.col("days_since_count")
        return base.select(
            "snapshot_date",
            "sku_id",
            "warehouse_id",
            "theoretical_stock",
            "safety_stock",
            "reorder_point",
            "in_transit_qty",
            "avg_daily_demand",
            "curve",
            F.when(F.col("is_counted"), counts.expected_count_qty(t, n)).alias("physical_stock"),
            "is_counted",
        )

    # -- logistics --------------------------------------------------------
    @cached_property
    def shipment_candidates(self) -> DataFrame:
        return logistics.shipment_candidates(self.allocated, self.raw.dispatches, self.raw.carriers)

    @cached_property
    def shipments_with_plan(self) -> DataFrame:
        """Shipment rows with the unrounded distance and planned delay, without ids."""
        return logistics.shipment_rows(self.shipment_candidates)

    @cached_property
    def shipments(self) -> DataFrame:
        """The numbered shipment table."""
        return logistics.build_shipments(self.shipment_candidates)

    @cached_property
    def receipt_performance(self) -> DataFrame:
        return purchasing.receipt_performance(self.valid_pos)
