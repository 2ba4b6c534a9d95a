"""Where stock came from, how old it is, and why it was missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.functions.ids import earlier_total, next_in_group
from shelfwise.horizon import Horizon
from shelfwise.operators.ledger import daily_receipts

KEY = ["sku_id", "warehouse_id"]


def deliveries(valid_pos: DataFrame, opening: DataFrame, horizon: Horizon) -> DataFrame:
    """All that brought stock, per stock key in the order of ``turn``: opening stock, then POs by receipt date and id."""
    received = valid_pos.filter(horizon.contains("received_date") & (F.col("received_qty") > 0)).select(
        *KEY,
        F.struct(F.col("received_date").alias("day"), F.col("po_id").alias("id")).alias("turn"),
        F.struct("po_id", "supplier_id").alias("delivery"),
        F.col("received_qty").alias("units"),
    )
    nothing = F.lit(None).cast("long")
    first = opening.filter(F.col("opening_stock") != 0).select(
        *KEY,
        F.struct(F.date_sub(horizon.start_lit(), 1).alias("day"), nothing.alias("id")).alias("turn"),
        F.struct(nothing.alias("po_id"), nothing.alias("supplier_id")).alias("delivery"),
        F.col("opening_stock").alias("units"),
    )
    return first.unionByName(received)


def with_sources(days: DataFrame, valid_pos: DataFrame, opening: DataFrame, horizon: Horizon) -> DataFrame:
    """The ledger's busy ``days`` with the delivery that each day's last filled unit came from, as ``source``.

    Per stock key, all units that ever left are counted through.
    ``filled_before`` is that count before the day, and ``source.start`` the
    count at which the delivery's units begin: a day that starts later was
    filled from this delivery alone.  A key's window holds its busy days and
    its deliveries, however many orders it has.
    """
    brought = deliveries(valid_pos, opening, horizon).select(
        *KEY, F.col("turn.day").alias("snapshot_date"), F.col("turn.id").alias("id"), "delivery", "units"
    )
    of_key = Window.partitionBy(*KEY)
    so_far = of_key.orderBy("snapshot_date", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_day = F.col("delivery").isNull()
    counted = days.unionByName(brought, allowMissingColumns=True).withColumn(
        "end", F.when(is_day, F.sum("fulfilled_qty").over(so_far)).otherwise(F.sum("units").over(so_far))
    )
    later = of_key.orderBy(F.desc("end"), is_day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.when(~is_day, F.struct("delivery.*", (F.col("end") - F.col("units")).alias("start")))
    return counted.withColumn("source", F.last(source, ignorenulls=True).over(later)).filter(is_day).select(
        *days.columns, (F.col("end") - F.col("fulfilled_qty")).alias("filled_before"), "source"
    )


def trace_receipts_to_orders(
    allocated: DataFrame, valid_pos: DataFrame, opening: DataFrame, horizon: Horizon
) -> DataFrame:
    """Units that each order got from each received PO, when stock leaves in the order in which it came.

    ``allocated`` has the columns that ``with_sources`` adds.  Most days are
    filled from one delivery, which is then that of all their orders.  On the
    other days, an order covers one stretch of the count of all units that ever
    left its stock key, and so does each delivery.  The ends of all stretches
    cut the count into pieces that belong to one order and one delivery each.
    A negative opening stock moves the deliveries back, so that the first units
    received reach no order.  No step holds all orders of a stock key in one task.
    """
    filled = allocated.filter(F.col("fulfilled_qty") > 0)
    one_source = F.col("filled_before") >= F.col("source.start")
    whole = filled.filter(one_source & F.col("source.po_id").isNotNull()).select(
        "source.po_id", "order_id", *KEY, "source.supplier_id", "store_id", F.col("fulfilled_qty").alias("units")
    )
    day = [*KEY, "order_date"]
    mixed = filled.filter(~one_source).select(*day, "order_id", "store_id", "filled_before", F.col("fulfilled_qty").alias("units"))
    start = F.col("filled_before") + F.col("before")
    taken = earlier_total(mixed, day, "order_id", "units", "before").select(
        *KEY, (start + F.col("units")).alias("end"), F.struct("order_id", "store_id", start.alias("start")).alias("order")
    )
    brought = earlier_total(deliveries(valid_pos, opening, horizon), KEY, "turn", "units", "before").select(
        *KEY, (F.col("before") + F.col("units")).alias("end"), "delivery"
    )
    ends = taken.unionByName(brought.filter("end > 0"), allowMissingColumns=True)
    cuts = ends.groupBy(*KEY, "end").agg(F.max("order").alias("order"), F.max("delivery").alias("delivery"))
    pieces = next_in_group(cuts, KEY, "end", ["order", "delivery"], "previous")
    shared = pieces.filter(F.col("order").isNotNull() & F.col("delivery.po_id").isNotNull()).select(
        "delivery.po_id",
        "order.order_id",
        *KEY,
        "delivery.supplier_id",
        "order.store_id",
        (F.col("end") - F.greatest("previous", "order.start")).cast("long").alias("units"),
    )
    return whole.unionByName(shared.filter("units > 0"))


def stock_age(positions: DataFrame, valid_pos: DataFrame, horizon: Horizon) -> DataFrame:
    """Age of the stock left on the horizon's last day, per stock key with any, when the oldest units leave first.

    What is left came in last: receipts are counted back from the latest day
    until they make up the closing stock.  Units still missing are opening
    stock, dated the day before the horizon.
    """
    closing = positions.filter((F.col("snapshot_date") == horizon.end_lit()) & (F.col("theoretical_stock") > 0)).select(
        *KEY, F.col("theoretical_stock").alias("closing_stock")
    )
    receipts = daily_receipts(valid_pos.filter(horizon.contains("received_date"))).filter("received_qty > 0")
    later = Window.partitionBy(*KEY).orderBy(F.desc("received_date")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("closing_stock") - F.coalesce(F.sum("received_qty").over(later), F.lit(0)), F.lit(0))
    layers = closing.join(receipts, KEY, "left").withColumn(
        "units", F.coalesce(F.least("received_qty", left), F.lit(0))
    )
    age = F.datediff(horizon.end_lit(), "received_date")
    start = F.date_sub(horizon.start_lit(), 1)
    summed = layers.groupBy(*KEY, "closing_stock").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.col("units") * age), F.lit(0)).alias("unit_days"),
        F.min(F.when(F.col("units") > 0, F.col("received_date"))).alias("oldest"),
    )
    rest = F.col("closing_stock") - F.col("units")
    return summed.select(
        *KEY,
        "closing_stock",
        F.when(rest > 0, start).otherwise(F.col("oldest")).alias("oldest_date"),
        ((F.col("unit_days") + rest * F.datediff(horizon.end_lit(), start)) / F.col("closing_stock")).alias("mean_age_days"),
    )


def lost_sales_causes(positions: DataFrame, valid_pos: DataFrame, horizon: Horizon) -> DataFrame:
    """Lost units per warehouse, month and cause: what supply was doing on the day they were lost.

    The first that holds of: ``late``, a PO is past its promised date and not
    received; ``short``, the key's latest receipt of the horizon brought less
    than ordered; ``not_due``, a PO is open; ``none_open``.  Both conditions
    are carried from day to day as events: a PO becomes overdue and stops being
    so, a receipt is short or full until the next one.
    """
    zero = F.lit(0)
    received = F.col("received_date")
    overdue = F.greatest("order_date", "promised_date", horizon.start_lit())
    was_late = received.isNull() | (overdue < received)
    short = F.coalesce("received_qty", zero) < F.col("ordered_qty")
    no_receipt = F.lit(None).cast("boolean")
    events = F.array(
        F.struct(F.when(was_late, overdue).alias("snapshot_date"), F.lit(1).alias("late"), no_receipt.alias("short")),
        F.struct(received.alias("snapshot_date"), F.when(was_late, -1).otherwise(0).alias("late"), short.alias("short")),
    )
    daily = (
        valid_pos.select(*KEY, F.inline(events))
        .filter(horizon.contains("snapshot_date"))
        .groupBy(*KEY, "snapshot_date")
        .agg(F.sum("late").alias("late"), F.max("short").alias("short"))
    )
    so_far = Window.partitionBy(*KEY).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cause = (
        F.when(F.sum("late").over(so_far) > 0, "late")
        .when(F.last("short", ignorenulls=True).over(so_far), "short")
        .when(F.col("open_po_count") > 0, "not_due")
        .otherwise("none_open")
    )
    days = positions.select(
        *KEY, "snapshot_date", "open_po_count", (F.col("requested_qty") - F.col("fulfilled_qty")).alias("lost")
    ).join(daily, [*KEY, "snapshot_date"], "left")
    return (
        days.withColumn("cause", cause)
        .filter("lost > 0")
        .groupBy("warehouse_id", month_start("snapshot_date").alias("month"), "cause")
        .agg(F.count("*").alias("key_days"), F.sum("lost").cast("long").alias("lost_units"))
    )
