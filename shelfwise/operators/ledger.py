"""Stock keys, demand policy, allocation of stock to orders, and the daily ledger.

A stock key ``K`` is ``(sku_id, warehouse_id)``.  Keys never exchange stock,
so every sequential rule below is a window partitioned by ``K``.

Allocation serves each day's orders first come, first served after that day's
receipts, with no backorders.  The day-by-day loop has a closed form (the
running-maximum solution of Lindley's recursion).  Per key, with opening stock
``S0`` and running sums ``R_t`` of receipts and ``D_t`` of requested units up to
day ``t``::

    L_t = max(0, max_{k <= t} (D_k - max(S0 + R_k, 0)))   cumulative lost units
    F_t = D_t - L_t                                       cumulative filled units
    stock_t = S0 + R_t - F_t                              end-of-day book stock

It is solved on *daily totals*, so a key's window holds one row per day of the
horizon however many orders the key has: a hot SKU with a third of all order
lines does not create an oversized window task.  The day's available stock is
then split between that day's orders.  Only days that run out midway need a
running sum over their orders; it is computed in range partitions with exact
offsets, so that no day is too large for one task.

Receipts, demand and purchase-order intervals are folded into one union and
one aggregate per ``(K, day)``, then one window per ``K`` produces book stock,
fills and in-transit quantity together: one exchange for the aggregate and
one for the window, whatever is asked of the ledger.  Both hold only days on
which something happens; the idle days between them repeat the balance of the
day before and are added after the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import add_days, round_half_up
from shelfwise.functions.ids import earlier_total
from shelfwise.horizon import Horizon
from shelfwise.plans.storage import stage_table
from shelfwise.session import shuffle_partitions

KEY = ["sku_id", "warehouse_id"]


def stock_keys(valid_orders: DataFrame, valid_pos: DataFrame) -> DataFrame:
    """Every stock key seen in valid orders or valid POs, whatever the date.

    Not the full product by warehouse grid: keys without any valid movement are
    absent.  ``has_orders`` and ``has_pos`` tell which source holds the key.
    """
    o = valid_orders.select(*KEY, F.lit(True).alias("o"), F.lit(False).alias("p"))
    p = valid_pos.select(*KEY, F.lit(False).alias("o"), F.lit(True).alias("p"))
    return o.unionByName(p).groupBy(*KEY).agg(
        F.max("o").alias("has_orders"), F.max("p").alias("has_pos")
    )


def stock_policy(
    keys: DataFrame,
    valid_orders: DataFrame,
    safety_stock_days: int = 5,
    fallback_mean: float = 5.0,
    demand_divisor: int = 30,
    demand_floor: float = 0.5,
    reorder_multiplier: float = 1.5,
) -> DataFrame:
    """Demand rate, safety stock and reorder point per stock key.

    ``d = max(mean order size / 30, 0.5)``, with a mean of 5 for keys without
    orders.  This is the mean *order size* over 30, not a true daily rate; the
    rule is kept as the project defines it, so safety stock stays small.
    ``safety_stock = trunc(d * days)`` and ``reorder_point =
    trunc(safety_stock * 1.5)`` from the truncated safety stock.
    ``avg_daily_demand`` is ``d`` rounded half up to 2 decimals.
    """
    means = valid_orders.groupBy(*KEY).agg(
        F.avg("requested_qty").alias("_mean"),
        F.sum("requested_qty").alias("_units"),
        F.count("requested_qty").alias("_orders"),
    )
    # Hundredths of units / (orders * divisor), rounded half up in whole numbers.
    hundredths = F.expr(
        f"(200 * _units + {demand_divisor} * _orders) div (2 * {demand_divisor} * _orders)"
    )
    rounded = F.when(F.col("_d") > demand_floor, F.coalesce(hundredths / 100, round_half_up("_d", 2))).otherwise(
        round_half_up("_d", 2)
    )
    d = F.greatest(
        F.coalesce(F.col("_mean"), F.lit(float(fallback_mean))) / F.lit(float(demand_divisor)),
        F.lit(float(demand_floor)),
    )
    ss = (F.col("_d") * F.lit(float(safety_stock_days))).cast("long")
    return (
        keys.select(*KEY)
        .join(means, KEY, "left")
        .withColumn("_d", d)
        .withColumn("safety_stock", ss)
        .select(
            *KEY,
            rounded.alias("avg_daily_demand"),
            "safety_stock",
            (F.col("safety_stock") * F.lit(float(reorder_multiplier))).cast("long").alias("reorder_point"),
        )
    )


def daily_receipts(valid_pos: DataFrame) -> DataFrame:
    """Units received per stock key and day, any date; a null received quantity counts 0."""
    return (
        valid_pos.filter(F.col("received_date").isNotNull())
        .groupBy(*KEY, "received_date")
        .agg(
            F.sum(F.coalesce("received_qty", F.lit(0))).cast("long").alias("received_qty"),
            F.count_distinct("po_id").alias("po_count"),
        )
    )


def _movements(
    keys: DataFrame,
    valid_orders: DataFrame,
    valid_pos: DataFrame,
    opening: DataFrame,
    horizon: Horizon,
    literal_transit: bool,
) -> DataFrame:
    """All movements of the horizon as one union, one row per event; every key opens on the first day."""
    zero = F.lit(0).cast("long")
    cols = ["s0", "r", "d", "t", "n", "oc"] + (["tl"] if literal_transit else [])

    def pad(df: DataFrame) -> DataFrame:
        return df.select(
            *KEY,
            "snapshot_date",
            *[(F.col(c) if c in df.columns else zero).alias(c) for c in cols],
        )

    opened_keys = (
        keys.select(*KEY)
        .join(opening, KEY, "left")
        .select(*KEY, horizon.start_lit().alias("snapshot_date"), F.coalesce("opening_stock", zero).alias("s0"))
    )
    demand = valid_orders.filter(horizon.contains("order_date")).select(
        *KEY,
        F.col("order_date").alias("snapshot_date"),
        F.col("requested_qty").alias("d"),
        F.lit(1).cast("long").alias("oc"),
    )

    # One scan of the POs gives every PO event: the start of its transit (from
    # the later of its order date and the horizon start) and its receipt, which
    # adds stock and ends the transit.
    opened = F.greatest(F.col("order_date"), horizon.start_lit())
    received = F.col("received_date")
    in_transit = (opened <= horizon.end_lit()) & (received.isNull() | (opened < received))
    q = F.col("ordered_qty")
    open_ev = F.struct(
        F.when(in_transit, opened).alias("snapshot_date"),
        zero.alias("r"),
        q.alias("t"),
        F.lit(1).cast("long").alias("n"),
        *([zero.alias("tl")] if literal_transit else []),
    )
    close_ev = F.struct(
        F.when(horizon.contains(received), received).alias("snapshot_date"),
        F.coalesce(F.col("received_qty"), zero).alias("r"),
        F.when(opened < received, -q).otherwise(zero).alias("t"),
        F.when(opened < received, F.lit(-1)).otherwise(F.lit(0)).cast("long").alias("n"),
        *([(-q).alias("tl")] if literal_transit else []),
    )
    # The literal rule only sees events dated inside the horizon.
    literal_open = (
        [F.struct(
            F.when(horizon.contains("order_date"), F.col("order_date")).alias("snapshot_date"),
            zero.alias("r"), zero.alias("t"), zero.alias("n"), q.alias("tl"),
        )]
        if literal_transit
        else []
    )
    po_events = (
        valid_pos.select(*KEY, F.inline(F.array(open_ev, close_ev, *literal_open)))
        .filter(F.col("snapshot_date").isNotNull())
    )
    return pad(opened_keys).unionByName(pad(demand)).unionByName(pad(po_events))


def with_available(days: DataFrame) -> DataFrame:
    """Add ``available_qty``, the stock usable by the day's orders: end-of-day stock plus what they took, floored at 0."""
    return days.withColumn("available_qty", F.greatest(F.col("theoretical_stock") + F.col("fulfilled_qty"), F.lit(0)))


def daily_positions(
    keys: DataFrame,
    valid_orders: DataFrame,
    valid_pos: DataFrame,
    opening: DataFrame,
    horizon: Horizon,
    literal_transit: bool = False,
) -> DataFrame:
    """Dense daily ledger: one row per stock key and day of the horizon.

    Columns: ``opening_stock``, the day's ``received_qty`` (valid POs received
    that day), ``requested_qty`` and ``fulfilled_qty`` (valid orders dated that
    day), end-of-day ``theoretical_stock``, ``available_qty`` (stock usable by
    that day's orders after its receipts), ``in_transit_qty`` and
    ``open_po_count`` (POs with ``order_date <= day < received_date``, a PO
    ordered before the horizon counting from its first day).  With
    ``literal_transit`` also ``literal_transit_qty``: +ordered on the order
    date and -ordered on the receipt date, only for events inside the horizon,
    summed and floored at 0.
    """
    return with_available(every_day(busy_days(keys, valid_orders, valid_pos, opening, horizon, literal_transit)))


def busy_days(
    keys: DataFrame,
    valid_orders: DataFrame,
    valid_pos: DataFrame,
    opening: DataFrame,
    horizon: Horizon,
    literal_transit: bool = False,
) -> DataFrame:
    """The daily ledger's rows on which something happens, each with the ``last_date`` that its balance holds for."""
    moves = _movements(keys, valid_orders, valid_pos, opening, horizon, literal_transit)
    sums = [F.sum(c).cast("long").alias(c) for c in ["s0", "r", "d", "t", "n", "oc"] + (["tl"] if literal_transit else [])]
    # A row here becomes many days below, which adaptive execution cannot foresee when it merges partitions.
    daily = moves.groupBy(*KEY, "snapshot_date").agg(*sums).repartition(shuffle_partitions(keys.sparkSession), *KEY)

    w = Window.partitionBy(*KEY).orderBy("snapshot_date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    R = F.sum("r").over(run)
    D = F.sum("d").over(run)
    staged = daily.select(
        "*",
        R.alias("_R"),
        D.alias("_D"),
        F.sum("s0").over(run).alias("opening_stock"),
    ).withColumn("_gap", F.col("_D") - F.greatest(F.col("opening_stock") + F.col("_R"), F.lit(0)))
    staged = staged.withColumn("_L", F.greatest(F.max("_gap").over(run), F.lit(0)))
    lost_today = F.col("_L") - F.lag("_L", 1, 0).over(w)
    next_date = F.coalesce(F.lead("snapshot_date").over(w), F.date_add(horizon.end_lit(), 1))
    return staged.select(
        *KEY,
        "snapshot_date",
        F.date_sub(next_date, 1).alias("last_date"),
        "opening_stock",
        F.col("r").alias("received_qty"),
        F.col("d").alias("requested_qty"),
        (F.col("d") - lost_today).cast("long").alias("fulfilled_qty"),
        (F.col("opening_stock") + F.col("_R") - F.col("_D") + F.col("_L")).cast("long").alias("theoretical_stock"),
        F.greatest(F.sum("t").over(run), F.lit(0)).cast("long").alias("in_transit_qty"),
        F.greatest(F.sum("n").over(run), F.lit(0)).cast("long").alias("open_po_count"),
        *([F.greatest(F.sum("tl").over(run), F.lit(0)).cast("long").alias("literal_transit_qty")] if literal_transit else []),
        F.col("oc").alias("order_count"),
    )


DAY_FLOWS = ("received_qty", "requested_qty", "fulfilled_qty", "order_count")


def every_day(busy: DataFrame) -> DataFrame:
    """Add the idle days that follow each busy one: they repeat its row, with no receipts or orders."""
    days = busy.withColumn("_day", F.explode(F.sequence("snapshot_date", "last_date")))
    own = F.col("_day") == F.col("snapshot_date")
    return days.select(
        *KEY,
        F.col("_day").alias("snapshot_date"),
        *[
            F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) if c in DAY_FLOWS else c
            for c in busy.columns
            if c not in (*KEY, "snapshot_date", "last_date")
        ],
    )


def fill_orders(
    valid_orders: DataFrame, positions: DataFrame, horizon: Horizon, day_columns: Sequence[str] = ()
) -> DataFrame:
    """``valid_orders`` with ``fulfilled_qty``, a first come, first served fill of every order.

    Within a day and key, orders are served in ascending ``order_id`` from the
    stock available after that day's receipts:
    ``fulfilled_qty = min(requested, max(available - requested by earlier orders, 0))``.
    Orders dated outside the horizon get 0.  ``day_columns`` of ``positions``
    are added to the orders of their key and day.

    The daily ledger already tells how much of each (key, day) is filled, which
    settles the orders of days with enough stock or none.  Only days that run
    out midway need a running sum over their orders (``earlier_total``).
    """
    day = KEY + ["order_date"]
    avail = positions.filter(F.col("order_count") > 0).select(
        *KEY,
        F.col("snapshot_date").alias("order_date"),
        "available_qty",
        F.when(F.col("fulfilled_qty") == F.col("requested_qty"), "all")
        .when(F.col("fulfilled_qty") == 0, "none")
        .otherwise("some")
        .alias("_filled"),
        *day_columns,
    )
    # Ledger files are small for their rows, so Spark would take them for a table to send whole to every task.
    dealt = valid_orders.join(avail.hint("merge"), day, "left").filter(
        F.col("_filled").isNotNull() | ~horizon.contains("order_date")
    )
    # Stored, as the days that run out midway are read apart from the others.
    dealt = stage_table(dealt, "order_days")
    settled = dealt.filter(~F.col("_filled").eqNullSafe("some")).withColumn(
        "fulfilled_qty", F.when(F.col("_filled") == "all", F.col("requested_qty")).otherwise(F.lit(0)).cast("long")
    )
    short = earlier_total(dealt.filter(F.col("_filled") == "some"), day, "order_id", "requested_qty", "_before")
    shared = short.withColumn(
        "fulfilled_qty",
        F.least("requested_qty", F.greatest(F.col("available_qty") - F.col("_before"), F.lit(0))).cast("long"),
    ).drop("_before")
    return settled.unionByName(shared).drop("available_qty", "_filled")


def allocate_orders(
    valid_orders: DataFrame, positions: DataFrame, horizon: Horizon, day_columns: Sequence[str] = ()
) -> DataFrame:
    """The fill of every valid order (``fill_orders``) with its promised and actual delivery date, and ``day_columns``.

    ``actual_delivery_date`` is the order date plus ``delivery_lag_days`` when
    anything was filled.
    """
    orders = valid_orders.select(
        "order_id", "sku_id", "store_id", "warehouse_id", "order_date", "requested_qty", "sla_days", "delivery_lag_days"
    )
    return fill_orders(orders, positions, horizon, day_columns).select(
        "order_id",
        "sku_id",
        "store_id",
        "warehouse_id",
        "order_date",
        "requested_qty",
        "fulfilled_qty",
        add_days("order_date", "sla_days").alias("promised_delivery_date"),
        F.when(F.col("fulfilled_qty") > 0, add_days("order_date", "delivery_lag_days")).alias("actual_delivery_date"),
        *day_columns,
    )


def daily_demand(allocated: DataFrame) -> DataFrame:
    """Requested, filled and lost units per stock key and order day (days with orders only)."""
    return allocated.groupBy(*KEY, "order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("requested_qty").cast("long").alias("requested_qty"),
        F.sum("fulfilled_qty").cast("long").alias("fulfilled_qty"),
        F.sum(F.col("requested_qty") - F.col("fulfilled_qty")).cast("long").alias("lost_qty"),
        F.count_if(F.col("fulfilled_qty") < F.col("requested_qty")).alias("stockout_orders"),
    )


def route_orders(validated_orders: DataFrame) -> DataFrame:
    """Valid orders with their store's warehouse, region and promised delivery date."""
    return validated_orders.filter(F.col("status") == "valid").select(
        "order_id",
        "sku_id",
        "store_id",
        "warehouse_id",
        F.col("store_region").alias("region"),
        "order_date",
        "requested_qty",
        add_days("order_date", "sla_days").alias("promised_delivery_date"),
    )


def resolve_sales_orders(validated_orders: DataFrame, allocated: DataFrame) -> DataFrame:
    """Every distinct order with its allocation merged in by ``order_id``.

    Valid orders carry their fill and delivery date; every other order gets a
    fill of 0 and no delivery date.  ``warehouse_id`` is the one stored on the
    order's store.  Built as a union of the allocated rows and the rejected
    rows, both derived from the same validated table, so no join is needed.
    """
    cols = [
        "order_id", "sku_id", "store_id", "warehouse_id", "order_date", "requested_qty",
        "fulfilled_qty", "promised_delivery_date", "actual_delivery_date", "status",
    ]
    valid = allocated.withColumn("status", F.lit("valid")).select(*cols)
    rejected = validated_orders.filter(F.col("status") != "valid").select(
        "order_id",
        "sku_id",
        "store_id",
        F.col("store_warehouse_id").alias("warehouse_id"),
        "order_date",
        "requested_qty",
        F.lit(0).cast("long").alias("fulfilled_qty"),
        add_days("order_date", "sla_days").alias("promised_delivery_date"),
        F.lit(None).cast("date").alias("actual_delivery_date"),
        "status",
    )
    return valid.unionByName(rejected)


def ledger_balance_check(positions: DataFrame, allocated: DataFrame, valid_pos: DataFrame, horizon: Horizon) -> DataFrame:
    """Per key: opening + receipts - fills against the ledger's closing stock.

    Receipts and fills are summed from the POs and the per-order allocation,
    independently of the ledger's own daily columns.
    """
    ledger = positions.groupBy(*KEY).agg(
        F.max("opening_stock").alias("opening_stock"),
        F.max_by("theoretical_stock", "snapshot_date").alias("closing_stock"),
        F.min("theoretical_stock").alias("min_stock"),
    )
    receipts = (
        valid_pos.filter(horizon.contains("received_date"))
        .groupBy(*KEY)
        .agg(F.sum(F.coalesce("received_qty", F.lit(0))).cast("long").alias("receipts_2026"))
    )
    fills = (
        allocated.filter(horizon.contains("order_date"))
        .groupBy(*KEY)
        .agg(F.sum("fulfilled_qty").cast("long").alias("fills_2026"))
    )
    out = (
        ledger.join(receipts, KEY, "left")
        .join(fills, KEY, "left")
        .fillna(0, ["receipts_2026", "fills_2026"])
    )
    return out.select(
        *KEY,
        "opening_stock",
        "receipts_2026",
        "fills_2026",
        "closing_stock",
        "min_stock",
        (F.col("opening_stock") + F.col("receipts_2026") - F.col("fills_2026") == F.col("closing_stock")).alias("balanced"),
    )
