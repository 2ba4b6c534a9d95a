"""Planning on top of the ledger: a demand forecast and a ledger whose reorder points place POs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ids import date_spine
from shelfwise.horizon import Horizon

KEY = ["sku_id", "warehouse_id"]


def demand_forecast(
    valid_orders: DataFrame, keys: DataFrame, as_of: dt.date, history_weeks: int = 8, horizon_days: int = 28
) -> DataFrame:
    """Daily requested units per stock key for ``horizon_days`` after ``as_of``.

    Seasonal average by weekday: the forecast for a day is the key's mean
    requested units on the same weekday over the last ``history_weeks`` weeks
    up to ``as_of`` (days without orders count as 0).  The history is
    aggregated per key and weekday first, so the work is one pass over the
    recent orders and a join against (keys x forecast days).
    """
    spark = valid_orders.sparkSession
    start = as_of - dt.timedelta(days=7 * history_weeks - 1)
    recent = valid_orders.filter(F.col("order_date").between(F.lit(start), F.lit(as_of)))
    by_weekday = recent.groupBy(*KEY, F.weekday("order_date").alias("wd")).agg(
        (F.sum("requested_qty") / F.lit(float(history_weeks))).alias("forecast_qty")
    )
    days = date_spine(spark, as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=horizon_days), "forecast_date")
    grid = keys.select(*KEY).crossJoin(F.broadcast(days)).withColumn("wd", F.weekday("forecast_date"))
    return grid.join(by_weekday, KEY + ["wd"], "left").select(
        *KEY, "forecast_date", F.coalesce("forecast_qty", F.lit(0.0)).alias("forecast_qty")
    )


FEEDBACK_SCHEMA = (
    "sku_id bigint, warehouse_id bigint, snapshot_date date, requested_qty bigint, received_qty bigint, "
    "triggered_receipt_qty bigint, fulfilled_qty bigint, theoretical_stock bigint, on_order_qty bigint, "
    "triggered_order_qty bigint"
)


# Keys that a task steps through side by side; bounds its memory.
KEYS_AT_ONCE = 1000


def reorder_feedback_ledger(
    busy_days: DataFrame,
    policy: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    default_lead_days: int = 7,
    review_days: int = 7,
) -> DataFrame:
    """Daily ledger in which reaching the reorder point places a PO that arrives after the lead time.

    Per key and day: the day's existing receipts and the receipts of POs placed
    earlier by this rule are added, the day's demand is served (unmet demand
    is lost), and if stock plus everything on order is at or below the
    reorder point, a PO for ``order-up-to - position`` units is placed, where
    ``order-up-to = reorder_point + ceil(avg_daily_demand * (lead + review))``.
    The lead time is the product's main supplier's promised lead time.  POs are
    placed at the end of a day, so one with a lead time of 0 arrives the next day.

    This is a true day-by-day recurrence, but keys are independent: each task
    steps through the days for many keys at once.  A key arrives as one row that
    lists its ``busy_days`` (see ``ledger.busy_days``), which together span the
    horizon; the idle days between them are added here.
    """
    lead = products.select("sku_id", "supplier_id").join(
        suppliers.select("supplier_id", "promised_lead_time_days"), "supplier_id", "left"
    ).select("sku_id", F.coalesce("promised_lead_time_days", F.lit(default_lead_days)).cast("int").alias("lead_days"))
    policies = (
        policy.join(lead, "sku_id", "left")
        .withColumn("lead_days", F.coalesce("lead_days", F.lit(default_lead_days)))
        .select(
            *KEY,
            "reorder_point",
            (F.col("reorder_point") + F.ceil(F.col("avg_daily_demand") * (F.col("lead_days") + F.lit(review_days))))
            .cast("long")
            .alias("order_up_to"),
            F.greatest("lead_days", F.lit(1)).alias("lead_days"),
        )
    )
    span = (F.datediff("last_date", "snapshot_date") + 1).alias("span")
    listed = ("snapshot_date", "span", "received_qty", "requested_qty", "in_transit_qty")
    days = F.array_sort(F.collect_list(F.struct("snapshot_date", span, *listed[2:])))
    per_key = (
        busy_days.groupBy(*KEY)
        .agg(F.max("opening_stock").alias("opening_stock"), days.alias("days"))
        .join(policies, KEY)
        .select(
            *KEY, "opening_stock", "reorder_point", "order_up_to", "lead_days", *[F.col(f"days.{c}").alias(c) for c in listed]
        )
    )
    # Defined here so that Spark ships the functions themselves to the Python
    # workers, which need not have this package installed.
    def _run_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Day-by-day ledger of many keys side by side, as arrays of (day, key)."""
        n_keys = batch.num_rows
        span = batch["span"].flatten().to_numpy()
        first = np.cumsum(span) - span
        n_days = int(span.sum()) // n_keys

        def by_day(flat: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(flat.reshape(n_keys, n_days).T)

        def on_first(name: str) -> np.ndarray:
            flat = np.zeros(n_keys * n_days, dtype=np.int64)
            flat[first] = batch[name].flatten().to_numpy()
            return by_day(flat)

        received, requested = on_first("received_qty"), on_first("requested_qty")
        transit = by_day(np.repeat(batch["in_transit_qty"].flatten().to_numpy(), span))
        stock, point, up_to, lead_days = (
            batch[c].to_numpy().astype(np.int64)
            for c in ("opening_stock", "reorder_point", "order_up_to", "lead_days")
        )
        arriving, filled, left, on_order, placed = (np.zeros((n_days, n_keys), dtype=np.int64) for _ in range(5))
        outstanding = np.zeros(n_keys, dtype=np.int64)
        for day in range(n_days):
            outstanding -= arriving[day]
            stock = stock + received[day] + arriving[day]
            filled[day] = np.minimum(requested[day], np.maximum(stock, 0))
            stock = stock - filled[day]
            position = stock + transit[day] + outstanding
            placed[day] = np.where(position <= point, np.maximum(up_to - position, 0), 0)
            outstanding += placed[day]
            due = day + lead_days
            inside = np.flatnonzero(due < n_days)
            arriving[due[inside], inside] += placed[day][inside]
            left[day], on_order[day] = stock, transit[day] + outstanding
        columns = [np.repeat(batch[c].to_numpy(), n_days) for c in KEY]
        columns.append(np.tile(np.datetime64(batch["snapshot_date"].flatten()[0].as_py()) + np.arange(n_days), n_keys))
        columns += [grid.T.ravel() for grid in (requested, received, arriving, filled, left, on_order, placed)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = [c.split()[0] for c in FEEDBACK_SCHEMA.split(", ")]

    def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, KEYS_AT_ONCE):
                yield _run_keys(batch.slice(start, KEYS_AT_ONCE))

    return per_key.mapInArrow(_run, FEEDBACK_SCHEMA)
