"""Service, stock and flow measures over the allocation and the daily ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import clean_label, month_start, safe_ratio
from shelfwise.functions.ids import date_spine, month_spine
from shelfwise.horizon import Horizon

KEY = ["sku_id", "warehouse_id"]
#: Log2 of the hashes that a distinct-count sketch keeps.
SKETCH_LOG_SIZE = 12


def _in(allocated: DataFrame, horizon: Horizon) -> DataFrame:
    return allocated.filter(horizon.contains("order_date"))


def fill_rate_by_key(allocated: DataFrame, horizon: Horizon) -> DataFrame:
    """Unit fill rate, lost units and stock-out orders per stock key over the horizon."""
    req, ful = F.col("requested_qty"), F.col("fulfilled_qty")
    return (
        _in(allocated, horizon)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(req).cast("long").alias("requested_units"),
            F.sum(ful).cast("long").alias("filled_units"),
            F.count_if(ful < req).alias("stockout_orders"),
            F.count_if(ful == 0).alias("unfilled_orders"),
        )
        .select(
            *KEY,
            "order_count",
            "requested_units",
            "filled_units",
            (F.col("requested_units") - F.col("filled_units")).alias("lost_units"),
            safe_ratio("filled_units", "requested_units").alias("fill_rate"),
            "stockout_orders",
            "unfilled_orders",
        )
    )


def store_service_level(allocated: DataFrame, horizon: Horizon) -> DataFrame:
    """Monthly fill rate, fully filled orders and on-time delivery per store."""
    delivered = F.col("actual_delivery_date").isNotNull()
    on_time = delivered & (F.col("actual_delivery_date") <= F.col("promised_delivery_date"))
    return (
        _in(allocated, horizon)
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("fulfilled_qty").alias("_f"),
            F.sum("requested_qty").alias("_r"),
            F.count_if(F.col("fulfilled_qty") == F.col("requested_qty")).alias("full_orders"),
            F.count_if(delivered).alias("delivered_orders"),
            F.count_if(F.coalesce(on_time, F.lit(False))).alias("_on_time"),
        )
        .select(
            "store_id",
            "month",
            "order_count",
            safe_ratio("_f", "_r").alias("fill_rate"),
            "full_orders",
            "delivered_orders",
            safe_ratio("_on_time", "delivered_orders").alias("on_time_share"),
        )
    )


def lost_sales_value(allocated: DataFrame, products: DataFrame, horizon: Horizon) -> DataFrame:
    """Lost units and their value at unit cost per category and month."""
    prod = products.select("sku_id", clean_label("category").alias("category"), "unit_cost")
    lost = F.col("requested_qty") - F.col("fulfilled_qty")
    return (
        _in(allocated, horizon)
        .join(prod, "sku_id", "left")
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            F.sum("requested_qty").cast("long").alias("requested_units"),
            F.sum(lost).cast("long").alias("lost_units"),
            F.sum(F.coalesce(lost * F.col("unit_cost"), F.lit(0.0))).alias("lost_value"),
        )
        .withColumn("lost_share", safe_ratio("lost_units", "requested_units"))
    )


def order_delivery_performance(allocated: DataFrame) -> DataFrame:
    """Early, on-day and late deliveries of filled orders per warehouse and order month."""
    lateness = F.datediff("actual_delivery_date", "promised_delivery_date")
    return (
        allocated.filter(F.col("actual_delivery_date").isNotNull() & F.col("promised_delivery_date").isNotNull())
        .withColumn("_late", lateness)
        .groupBy("warehouse_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(F.col("_late") < 0).alias("early"),
            F.count_if(F.col("_late") == 0).alias("on_day"),
            F.count_if(F.col("_late") > 0).alias("late"),
            F.avg("_late").alias("mean_lateness"),
            F.max("_late").cast("int").alias("max_lateness"),
        )
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``n`` rows per partition, so the final ranking runs on ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_lost_sales_skus(allocated: DataFrame, horizon: Horizon, n: int = 50) -> DataFrame:
    """The ``n`` SKUs that lost the most units in the horizon (ties by sku_id)."""
    per_sku = (
        _in(allocated, horizon)
        .groupBy("sku_id")
        .agg(
            F.sum("requested_qty").cast("long").alias("requested_units"),
            F.sum(F.col("requested_qty") - F.col("fulfilled_qty")).cast("long").alias("lost_units"),
        )
        .withColumn("lost_share", safe_ratio("lost_units", "requested_units"))
    )
    return _ranked(per_sku, [F.col("lost_units").desc(), F.col("sku_id").asc()], n).select(
        "rank", "sku_id", "requested_units", "lost_units", "lost_share"
    )


def demand_concentration(valid_orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the most requested units and their share of all demand."""
    per_sku = valid_orders.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("requested_qty").cast("long").alias("requested_units"),
        F.count_distinct("warehouse_id").alias("warehouse_count"),
    )
    total = valid_orders.agg(F.sum("requested_qty").alias("_total"))
    top = _ranked(per_sku, [F.col("requested_units").desc(), F.col("sku_id").asc()], n)
    shared = top.crossJoin(total).withColumn("share", F.col("requested_units") / F.col("_total"))
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shared.select(
        "rank", "sku_id", "order_count", "requested_units", "share",
        F.sum("share").over(run).alias("cumulative_share"), "warehouse_count",
    )


def stockout_days(ledger: DataFrame, horizon: Horizon) -> DataFrame:
    """Days ending with no usable stock per key, the longest run of them, and lost units."""
    out = ledger.filter(F.col("theoretical_stock") <= 0)
    # Consecutive stock-out days share the value (day index - position among stock-out days).
    island = horizon.day_index("snapshot_date") - F.row_number().over(
        Window.partitionBy(*KEY).orderBy("snapshot_date")
    )
    runs = (
        out.withColumn("_island", island)
        .groupBy(*KEY, "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("snapshot_date").alias("_first"))
        .groupBy(*KEY)
        .agg(
            F.sum("_len").cast("long").alias("stockout_days"),
            F.max("_len").cast("long").alias("longest_run"),
            F.min("_first").alias("first_stockout"),
        )
    )
    lost = ledger.groupBy(*KEY).agg(
        F.sum(F.col("requested_qty") - F.col("fulfilled_qty")).cast("long").alias("lost_units")
    )
    return lost.join(runs, KEY, "left").select(
        *KEY,
        F.coalesce("stockout_days", F.lit(0)).cast("long").alias("stockout_days"),
        F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"),
        "first_stockout",
        "lost_units",
    )


def reorder_alerts(snapshots: DataFrame) -> DataFrame:
    """Key-days where book stock plus stock on order is at or below the reorder point."""
    position = F.col("theoretical_stock") + F.col("in_transit_qty")
    return snapshots.filter(position <= F.col("reorder_point")).select(
        *KEY,
        "snapshot_date",
        "theoretical_stock",
        "in_transit_qty",
        position.alias("position"),
        "reorder_point",
        (F.col("theoretical_stock") < F.col("safety_stock")).alias("below_safety"),
    )


def _month_end_stock(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("snapshot_date") == F.last_day("snapshot_date")).select(
        *KEY, month_start("snapshot_date").alias("month"), F.col("theoretical_stock").alias("closing_stock")
    )


def days_of_cover(ledger: DataFrame) -> DataFrame:
    """Month-end stock per key expressed as days of that month's mean daily demand."""
    monthly = ledger.groupBy(*KEY, month_start("snapshot_date").alias("month")).agg(
        F.max_by("theoretical_stock", "snapshot_date").alias("closing_stock"),
        F.sum("requested_qty").alias("_req"),
    )
    daily = F.col("_req") / F.dayofmonth(F.last_day("month"))
    return monthly.select(
        *KEY,
        "month",
        "closing_stock",
        daily.alias("daily_demand"),
        F.when(daily != 0, F.col("closing_stock") / daily).alias("days_of_cover"),
    )


def inventory_value_by_warehouse(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Month-end units and value of book stock per warehouse and category."""
    prod = products.select("sku_id", clean_label("category").alias("category"), "unit_cost")
    return (
        _month_end_stock(ledger)
        .join(prod, "sku_id", "left")
        .groupBy("warehouse_id", "category", "month")
        .agg(
            F.sum("closing_stock").cast("long").alias("units"),
            F.sum(F.coalesce(F.col("closing_stock") * F.col("unit_cost"), F.lit(0.0))).alias("value"),
        )
    )


def warehouse_capacity_utilisation(ledger: DataFrame, warehouses: DataFrame, horizon: Horizon) -> DataFrame:
    """Daily book stock per warehouse against its capacity, every warehouse and day."""
    spark = ledger.sparkSession
    daily = ledger.groupBy("warehouse_id", "snapshot_date").agg(F.sum("theoretical_stock").alias("_units"))
    grid = warehouses.select("warehouse_id", "capacity_units").crossJoin(
        F.broadcast(date_spine(spark, horizon.start, horizon.end))
    )
    return grid.join(daily, ["warehouse_id", "snapshot_date"], "left").select(
        "warehouse_id",
        "snapshot_date",
        F.coalesce("_units", F.lit(0)).cast("long").alias("stock_units"),
        "capacity_units",
        safe_ratio(F.coalesce("_units", F.lit(0)), "capacity_units").alias("utilisation"),
        (F.coalesce("_units", F.lit(0)) > F.col("capacity_units")).alias("over_capacity"),
    )


def inventory_turnover(ledger: DataFrame, horizon: Horizon) -> DataFrame:
    """Filled units over mean daily book stock per key, and the implied days of cover."""
    per = ledger.groupBy(*KEY).agg(
        F.sum("fulfilled_qty").cast("long").alias("filled_units"),
        F.avg("theoretical_stock").alias("mean_stock"),
    )
    turnover = F.when(F.col("mean_stock") > 0, F.col("filled_units") / F.col("mean_stock"))
    return per.withColumn("turnover", turnover).withColumn(
        "cover_days", F.when(F.col("turnover") != 0, F.lit(float(horizon.days)) / F.col("turnover"))
    )


def slow_moving_keys(ledger: DataFrame, products: DataFrame, horizon: Horizon, quiet_days: int = 90) -> DataFrame:
    """Keys holding stock at the end of the horizon with no fill in its last ``quiet_days`` days."""
    import datetime as dt

    quiet_from = horizon.end - dt.timedelta(days=quiet_days - 1)
    per = ledger.groupBy(*KEY).agg(
        F.max_by("theoretical_stock", "snapshot_date").alias("closing_stock"),
        F.max(F.when(F.col("fulfilled_qty") > 0, F.col("snapshot_date"))).alias("last_fill_date"),
        F.sum(F.when(F.col("snapshot_date") >= F.lit(quiet_from), F.col("fulfilled_qty")).otherwise(0)).alias("_recent"),
    )
    cost = products.select("sku_id", "unit_cost")
    return (
        per.filter((F.col("closing_stock") > 0) & (F.col("_recent") == 0))
        .join(cost, "sku_id", "left")
        .select(
            *KEY,
            "closing_stock",
            "last_fill_date",
            (F.col("closing_stock") * F.col("unit_cost")).alias("closing_value"),
        )
    )


def warehouse_flow_summary(ledger: DataFrame) -> DataFrame:
    """Monthly received, requested, filled and lost units and month-end stock per warehouse."""
    is_end = F.col("snapshot_date") == F.last_day("snapshot_date")
    return (
        ledger.groupBy("warehouse_id", month_start("snapshot_date").alias("month"))
        .agg(
            F.sum("received_qty").cast("long").alias("received_units"),
            F.sum("requested_qty").cast("long").alias("requested_units"),
            F.sum("fulfilled_qty").cast("long").alias("filled_units"),
            F.sum(F.when(is_end, F.col("theoretical_stock")).otherwise(0)).cast("long").alias("closing_units"),
        )
        .select(
            "warehouse_id",
            "month",
            "received_units",
            "requested_units",
            "filled_units",
            (F.col("requested_units") - F.col("filled_units")).alias("lost_units"),
            "closing_units",
        )
    )


def monthly_kpi_mart(
    allocated: DataFrame,
    performance: DataFrame,
    shipments: DataFrame,
    physical_counts: DataFrame,
    horizon: Horizon,
) -> DataFrame:
    """One row per month of the horizon with fill rate, PO OTIF, shipment punctuality and count accuracy."""
    spark = allocated.sparkSession
    months = month_spine(spark, horizon.start, horizon.end)
    fill = _in(allocated, horizon).groupBy(month_start("order_date").alias("month")).agg(
        safe_ratio(F.sum("fulfilled_qty"), F.sum("requested_qty")).alias("fill_rate")
    )
    otif = (
        performance.filter(F.col("received_date").isNotNull())
        .groupBy(month_start("promised_date").alias("month"))
        .agg(safe_ratio(F.count_if(F.coalesce("otif", F.lit(False))), F.count(F.lit(1))).alias("po_otif_rate"))
    )
    ship = shipments.groupBy(month_start("promised_delivery_date").alias("month")).agg(
        F.avg((F.col("actual_delivery_date") <= F.col("promised_delivery_date")).cast("double")).alias(
            "shipment_on_time_rate"
        )
    )
    diff = F.abs(F.col("counted_qty") - F.col("theoretical_qty_at_count"))
    counts = (
        physical_counts.filter(F.col("counted_qty").isNotNull() & F.col("theoretical_qty_at_count").isNotNull())
        .groupBy(month_start("count_date").alias("month"))
        .agg(F.sum(diff).alias("_abs"), F.sum("theoretical_qty_at_count").alias("_theory"))
        .select("month", F.when(F.col("_theory") != 0, 1 - F.col("_abs") / F.col("_theory")).alias("count_accuracy"))
    )
    return (
        months.join(fill, "month", "left")
        .join(otif, "month", "left")
        .join(ship, "month", "left")
        .join(counts, "month", "left")
        .select("month", "fill_rate", "po_otif_rate", "shipment_on_time_rate", "count_accuracy")
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_arrival_profile(sales_orders: DataFrame) -> DataFrame:
    """Distribution of days from order date to load date over distinct order lines."""
    lines = sales_orders.dropDuplicates(["order_id"]).select(
        F.datediff(utc_day("loaded_at"), F.col("order_date")).cast("int").alias("lateness_days")
    )
    hist = lines.groupBy("lateness_days").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    run = Window.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The histogram has one row per distinct lateness value (a few dozen), so the
    # global window runs over a small table.
    return hist.select(
        "lateness_days",
        "rows",
        (F.col("rows") / total).alias("share"),
        (F.sum("rows").over(run) / total).alias("cumulative_share"),
    )


def distinct_skus_per_store(valid_orders: DataFrame, horizon: Horizon) -> DataFrame:
    """Orders and estimated distinct SKUs per store in the horizon.

    Each task sends one theta sketch per store to the shuffle, at most 64 KB,
    however many SKUs and orders it has seen.  The count is exact up to
    ``2 ** SKETCH_LOG_SIZE`` SKUs of a store; beyond, its standard error is 1.6%.
    """
    sketch = F.theta_sketch_agg("sku_id", F.lit(SKETCH_LOG_SIZE))
    return (
        valid_orders.filter(horizon.contains("order_date"))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.theta_sketch_estimate(sketch).alias("distinct_skus"))
    )
