"""Supplier performance measured from purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, safe_ratio
from shelfwise.horizon import Horizon


def receipt_performance(valid_pos: DataFrame) -> DataFrame:
    """Per valid PO: days late, units short, on time, in full, OTIF and lead time (null while open)."""
    rec = F.col("received_date").isNotNull()
    delay = F.datediff("received_date", "promised_date")
    short = F.col("ordered_qty") - F.col("received_qty")
    return valid_pos.select(
        "po_id",
        "supplier_id",
        "sku_id",
        "warehouse_id",
        F.when(rec, delay).cast("int").alias("delay_days"),
        F.when(rec, delay <= 0).alias("on_time"),
        F.when(rec, short).alias("short_qty"),
        F.when(rec, short <= 0).alias("in_full"),
        F.when(rec, (delay <= 0) & (short <= 0)).alias("otif"),
        F.when(rec, F.datediff("received_date", "order_date")).cast("int").alias("lead_time_days"),
        "ordered_qty",
        "order_date",
        "promised_date",
        "received_date",
    )


def received_share(flag: str) -> F.Column:
    """Share of received POs whose flag is true (an unknown flag counts as not true)."""
    rec = F.col("received_date").isNotNull()
    return safe_ratio(F.count_if(rec & F.coalesce(F.col(flag), F.lit(False))), F.count_if(rec))


def _received_shares() -> list[F.Column]:
    return [received_share(f).alias(f"{f}_rate") for f in ("on_time", "in_full", "otif")]


def supplier_scorecard(performance: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Measured on-time, in-full and OTIF rates per supplier beside the declared values."""
    rec = F.col("received_date").isNotNull()
    agg = performance.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.count_if(rec).alias("received_count"),
        *_received_shares(),
        F.avg("lead_time_days").alias("mean_lead_time_days"),
        F.avg("delay_days").alias("mean_delay_days"),
    )
    return suppliers.select(
        "supplier_id",
        F.col("reliability_score").alias("declared_reliability"),
        "promised_lead_time_days",
    ).join(agg, "supplier_id", "left").select(
        "supplier_id",
        F.coalesce("po_count", F.lit(0)).cast("long").alias("po_count"),
        F.coalesce("received_count", F.lit(0)).cast("long").alias("received_count"),
        "on_time_rate",
        "in_full_rate",
        "otif_rate",
        "mean_lead_time_days",
        "mean_delay_days",
        "declared_reliability",
        "promised_lead_time_days",
    )


def po_otif_by_month(performance: DataFrame) -> DataFrame:
    """Monthly OTIF rates of received POs per warehouse, by promised month."""
    return (
        performance.filter(F.col("received_date").isNotNull())
        .groupBy("warehouse_id", month_start("promised_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("received_count"),
            *_received_shares(),
            F.sum(F.when(~F.col("on_time"), F.col("ordered_qty")).otherwise(0)).cast("long").alias("late_units"),
            F.sum(F.greatest(F.col("short_qty"), F.lit(0))).cast("long").alias("short_units"),
        )
    )


def open_purchase_orders(valid_pos: DataFrame, horizon: Horizon) -> DataFrame:
    """POs ordered by the horizon's end and not received by then."""
    end = horizon.end_lit()
    return valid_pos.filter(
        (F.col("order_date") <= end) & (F.col("received_date").isNull() | (F.col("received_date") > end))
    ).select(
        "po_id",
        "sku_id",
        "warehouse_id",
        "supplier_id",
        "ordered_qty",
        "order_date",
        "promised_date",
        F.datediff(end, "order_date").cast("int").alias("days_open"),
        F.datediff(end, "promised_date").cast("int").alias("days_past_promise"),
        F.col("received_date").isNull().alias("never_received"),
    )


def purchase_spend_by_month(valid_pos: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Ordered units and spend at unit cost per supplier region and order month."""
    sup = suppliers.select("supplier_id", F.trim("region").alias("_region"))
    cost = products.select("sku_id", "unit_cost")
    return (
        valid_pos.join(sup, "supplier_id", "left")
        .join(cost, "sku_id", "left")
        .groupBy(F.coalesce("_region", F.lit("unknown")).alias("region"), month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("po_count"),
            F.sum("ordered_qty").cast("long").alias("ordered_units"),
            F.sum(F.coalesce(F.col("ordered_qty") * F.col("unit_cost"), F.lit(0.0))).alias("spend"),
            F.avg(F.col("unit_cost").isNotNull().cast("double")).alias("priced_share"),
        )
    )


def _supplier_leads(valid_pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    known = suppliers.select("supplier_id", "promised_lead_time_days")
    return (
        valid_pos.filter(F.col("received_date").isNotNull())
        .join(known, "supplier_id")
        .withColumn("lead", F.datediff("received_date", "order_date").cast("int"))
    )


def supplier_lead_time_stats(valid_pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Exact lead-time distribution per supplier: min, nearest-rank median and 90th percentile, max, mean.

    The nearest-rank percentiles come from a histogram per (supplier, lead
    days), so a supplier with millions of POs is a few hundred rows, never a
    sorted list in one task.
    """
    leads = _supplier_leads(valid_pos, suppliers)
    hist = leads.groupBy("supplier_id", "lead").agg(F.count(F.lit(1)).alias("_c"))

    per = Window.partitionBy("supplier_id")
    run = per.orderBy("lead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("*", F.sum("_c").over(run).alias("_cum"), F.sum("_c").over(per).alias("_n"))
    pct = cum.groupBy("supplier_id").agg(
        F.min(F.when(F.col("_cum") >= F.col("_n") * 0.5, F.col("lead"))).alias("p50_lead"),
        F.min(F.when(F.col("_cum") >= F.col("_n") * 0.9, F.col("lead"))).alias("p90_lead"),
    )
    basic = leads.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
        F.avg("lead").alias("mean_lead"),
        F.first("promised_lead_time_days").alias("promised_lead_time_days"),
    )
    return basic.join(pct, "supplier_id").select(
        "supplier_id", "n", "min_lead", "p50_lead", "p90_lead", "max_lead", "mean_lead", "promised_lead_time_days"
    )


def lead_time_quantiles(valid_pos: DataFrame, suppliers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of lead time per supplier and warehouse, one pass."""
    leads = _supplier_leads(valid_pos, suppliers)
    return leads.groupBy("supplier_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.percentile_approx("lead", [0.5, 0.95], accuracy).alias("_q"),
    ).select(
        "supplier_id",
        "warehouse_id",
        "po_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
    )
