"""The ledger run again with other knowledge: counts that correct the stock, and months as they looked at their close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.horizon import Horizon

KEY = ["sku_id", "warehouse_id"]


def count_corrections(physical_counts: DataFrame) -> DataFrame:
    """Units by which each key's count of a day differs from book stock; of several finished counts the last id wins."""
    difference = F.col("counted_qty") - F.col("theoretical_qty_at_count")
    return (
        physical_counts.filter(difference.isNotNull())
        .groupBy(*KEY, F.col("count_date").alias("snapshot_date"))
        .agg(F.max_by(difference, "count_id").cast("long").alias("adjustment_qty"))
    )


def count_corrected_ledger(positions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Daily fills and stock when each count corrects the stock that later orders draw on.

    With stock ``x`` at the start, a day of receipts ``r``, demand ``d`` and a
    count that finds ``c`` units more ends at ``max(0, max(x + r - d, 0) + c)``.
    That is ``max(x + a, b)`` with ``a = r - d + c`` and ``b = max(c, 0)``, and
    such rules compose: after several days the stock is the sum of all ``a`` plus
    the largest of ``x`` and each day's ``b`` less the sum of ``a`` up to it.  So
    two running windows per key replace the loop over days.

    Stock that opens below zero serves nobody until receipts or a count lift
    it; on those days demand is left out and no floor applies without a count.
    """
    ordered = Window.partitionBy(*KEY).orderBy("snapshot_date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    zero, change = F.lit(0), F.coalesce("adjustment_qty", F.lit(0))
    days = positions.select(*KEY, "snapshot_date", "opening_stock", "received_qty", "requested_qty").join(
        corrections, [*KEY, "snapshot_date"], "left"
    )
    owed = (F.col("opening_stock") + F.sum("received_qty").over(so_far) < 0) & (F.count("adjustment_qty").over(earlier) == 0)
    days = days.withColumn("owed", owed)
    days = days.withColumn(
        "moved", F.sum(F.col("received_qty") - F.when(F.col("owed"), zero).otherwise(F.col("requested_qty")) + change).over(so_far)
    ).withColumn(
        "floor",
        F.when(~F.col("owed"), F.greatest(change, zero)).when(F.col("adjustment_qty").isNotNull(), zero),
    )
    lifted = F.greatest("opening_stock", F.max(F.col("floor") - F.col("moved")).over(so_far))
    days = days.withColumn("corrected_stock", (F.col("moved") + lifted).cast("long"))
    at_start = F.coalesce(F.lag("corrected_stock").over(ordered), "opening_stock")
    return days.select(
        *KEY,
        "snapshot_date",
        F.least("requested_qty", F.greatest(at_start + F.col("received_qty"), zero)).cast("long").alias("fulfilled_qty"),
        "adjustment_qty",
        "corrected_stock",
    )


def month_close_restatement(valid_orders: DataFrame, positions: DataFrame, horizon: Horizon) -> DataFrame:
    """Per warehouse and month, fills and closing stock as known at the month's close, and as they finally are.

    A month closes when it ends; order lines loaded later were not known.
    Only keys with such lines differ, and only from the first missing line's
    day on.  So each close replays those keys over those days alone, from the
    final ledger's stock of the day before, and the differences are added to
    the final figures.
    """
    month, loaded = month_start("order_date"), month_start(F.col("loaded_at").cast("date"))
    unseen = F.sequence(month, F.least(F.add_months(loaded, -1), month_start(horizon.end_lit())), F.expr("interval 1 month"))
    missing = (
        valid_orders.filter(horizon.contains("order_date") & (loaded > month))
        .select(*KEY, F.col("order_date").alias("snapshot_date"), "requested_qty", F.explode(unseen).alias("month"))
        .groupBy(*KEY, "month", "snapshot_date")
        .agg(F.sum("requested_qty").alias("unseen_qty"))
    )
    spans = missing.groupBy(*KEY, "month").agg(F.min("snapshot_date").alias("first_day"))
    final = positions.select(*KEY, "snapshot_date", "received_qty", "requested_qty", "fulfilled_qty", "theoretical_stock")
    days = (
        final.join(spans, KEY)
        .filter(F.col("snapshot_date").between(F.col("first_day"), F.last_day("month")))
        .join(missing, [*KEY, "month", "snapshot_date"], "left")
        .withColumn("known_qty", F.col("requested_qty") - F.coalesce("unseen_qty", F.lit(0)))
    )
    ordered = Window.partitionBy(*KEY, "month").orderBy("snapshot_date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_before = F.col("theoretical_stock") - F.col("received_qty") + F.col("fulfilled_qty")
    days = days.withColumn(
        "supply", F.first(day_before).over(so_far) + F.sum("received_qty").over(so_far)
    ).withColumn("demand", F.sum("known_qty").over(so_far))
    lost = F.greatest(F.max(F.col("demand") - F.greatest("supply", F.lit(0))).over(so_far), F.lit(0))
    days = days.withColumn("lost", lost)
    filled = F.col("known_qty") - F.col("lost") + F.coalesce(F.lag("lost").over(ordered), F.lit(0))
    replayed = days.select(
        "warehouse_id",
        "month",
        "snapshot_date",
        "unseen_qty",
        (filled - F.col("fulfilled_qty")).alias("filled"),
        (F.col("supply") - F.col("demand") + F.col("lost") - F.col("theoretical_stock")).alias("stock"),
    )
    at_close = F.col("snapshot_date") == F.last_day("snapshot_date")
    changes = (
        replayed.filter(month_start("snapshot_date") == F.col("month"))
        .groupBy("warehouse_id", "month")
        .agg(F.sum("unseen_qty").alias("late"), F.sum("filled").alias("filled"), F.sum(F.when(at_close, F.col("stock"))).alias("stock"))
    )
    months = final.groupBy("warehouse_id", month_start("snapshot_date").alias("month")).agg(
        F.sum("fulfilled_qty").alias("final_filled"), F.sum(F.when(at_close, F.col("theoretical_stock"))).alias("final_stock")
    )

    def closed(total: str, change: str) -> Column:
        return F.col(total) + F.coalesce(change, F.lit(0))

    figures = {
        "late_units": F.coalesce("late", F.lit(0)),
        "closed_filled": closed("final_filled", "filled"),
        "final_filled": F.col("final_filled"),
        "closed_stock": closed("final_stock", "stock"),
        "final_stock": F.col("final_stock"),
    }
    return months.join(changes, ["warehouse_id", "month"], "left").select(
        "warehouse_id", "month", *[c.cast("long").alias(name) for name, c in figures.items()]
    )
