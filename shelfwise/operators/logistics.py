"""Shipments built from dispatch plans, carrier measures, and the PO calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import add_days, round_half_up, safe_ratio
from shelfwise.functions.ids import sequential_ids
from shelfwise.horizon import Horizon

DISTANCE_SCALE_KM = 400.0
MIN_DELAY_FACTOR = 0.5


def _dispatch_plans(dispatches: DataFrame, carriers: DataFrame) -> DataFrame:
    """One plan per order (repeats are copies) with whether its carrier exists."""
    known = carriers.select("carrier_id", F.lit(True).alias("_carrier_known"))
    return dispatches.dropDuplicates(["order_id"]).join(known, "carrier_id", "left")


def shipment_candidates(allocated: DataFrame, dispatches: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every filled order with its dispatch plan and, when it cannot ship, the reason."""
    filled = allocated.filter(F.col("fulfilled_qty") > 0)
    joined = filled.join(_dispatch_plans(dispatches, carriers), "order_id", "left")
    reason = (
        F.when(F.col("promised_delivery_date").isNull(), "no_promised_date")
        .when(F.col("handling_days").isNull(), "no_dispatch")
        .when(F.col("_carrier_known").isNull(), "unknown_carrier")
        .when(F.col("distance_km").isNull(), "no_distance")
    )
    return joined.withColumn("unshipped_reason", reason)


def delivery_date(promised: str, base_delay: str, early: str, distance: str) -> F.Column:
    """Planned delay scaled by distance (``trunc(delay * max(km / 400, 0.5))``), else early delivery."""
    late_days = (
        F.col(base_delay) * F.greatest(F.col(distance) / F.lit(DISTANCE_SCALE_KM), F.lit(MIN_DELAY_FACTOR))
    ).cast("int")
    return F.when(F.col(base_delay) > 0, F.date_add(F.col(promised), late_days)).otherwise(
        F.date_sub(F.col(promised), F.col(early).cast("int"))
    )


def shipment_rows(candidates: DataFrame) -> DataFrame:
    """Shippable filled orders with ship and delivery dates, not yet numbered.

    Carries the unrounded distance (``raw_distance_km``), the planned delay and
    the order's own delivery date (``order_day``) for the carrier measures,
    which need no shipment ids.
    """
    ok = candidates.filter(F.col("unshipped_reason").isNull())
    return ok.select(
        "order_id",
        "order_date",
        "carrier_id",
        "warehouse_id",
        "store_id",
        add_days("order_date", "handling_days").alias("ship_date"),
        "promised_delivery_date",
        delivery_date("promised_delivery_date", "base_delay_days", "early_days", "distance_km").alias(
            "actual_delivery_date"
        ),
        round_half_up("distance_km", 1).alias("distance_km"),
        F.col("distance_km").alias("raw_distance_km"),
        "base_delay_days",
        F.col("actual_delivery_date").alias("order_day"),
    )


SHIPMENT_COLUMNS = [
    "shipment_id", "order_id", "carrier_id", "warehouse_id", "store_id", "ship_date",
    "promised_delivery_date", "actual_delivery_date", "distance_km",
]


def build_shipments(candidates: DataFrame) -> DataFrame:
    """One shipment per shippable filled order, ``shipment_id`` 1..n in (order_date, order_id) order."""
    stored = [c for c in SHIPMENT_COLUMNS if c != "shipment_id"]
    numbered = sequential_ids(shipment_rows(candidates).select("order_date", *stored), ["order_date", "order_id"], "shipment_id")
    return numbered.select(*SHIPMENT_COLUMNS)


def unshipped_orders(candidates: DataFrame) -> DataFrame:
    """Filled orders left without a shipment, with the reason."""
    return candidates.filter(F.col("unshipped_reason").isNotNull()).select(
        "order_id", "order_date", "warehouse_id", "store_id", "fulfilled_qty", "unshipped_reason"
    )


def _days_late() -> F.Column:
    return F.datediff("actual_delivery_date", "promised_delivery_date")


def carrier_scorecard(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Measured punctuality per carrier beside its declared reliability; carriers without shipments included.

    ``shipments`` must carry the unrounded distance as ``raw_distance_km``.
    """
    late = _days_late()
    agg = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg((late <= 0).cast("double")).alias("on_time_rate"),
        F.avg(F.when(late > 0, late)).alias("mean_days_late"),
        F.avg("raw_distance_km").alias("mean_distance_km"),
    )
    return (
        carriers.select("carrier_id", F.col("on_time_reliability").alias("declared_reliability"))
        .join(agg, "carrier_id", "left")
        .select(
            "carrier_id",
            F.coalesce("shipment_count", F.lit(0)).cast("long").alias("shipment_count"),
            "on_time_rate",
            "mean_days_late",
            "mean_distance_km",
            "declared_reliability",
        )
    )


def shipment_distance_bands(shipments: DataFrame) -> DataFrame:
    """On-time rate and lateness by distance band of the unrounded distance."""
    km = F.col("raw_distance_km")
    band = (
        F.when(km < 200, "0-200").when(km < 400, "200-400").when(km < 800, "400-800").otherwise("800+")
    )
    late = _days_late()
    return shipments.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg((late <= 0).cast("double")).alias("on_time_rate"),
        F.avg(F.when(late > 0, late)).alias("mean_days_late"),
        F.avg((F.col("base_delay_days") > 0).cast("double")).alias("planned_delay_share"),
    )


def carrier_delay_distribution(shipments: DataFrame) -> DataFrame:
    """Histogram of days late per carrier, with share and cumulative share."""
    hist = shipments.groupBy("carrier_id", _days_late().cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).alias("shipment_count")
    )
    per_carrier = Window.partitionBy("carrier_id")
    run = per_carrier.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("shipment_count").over(per_carrier)
    return hist.select(
        "carrier_id",
        "days_late",
        "shipment_count",
        (F.col("shipment_count") / total).alias("share"),
        (F.sum("shipment_count").over(run) / total).alias("cumulative_share"),
    )


def delivery_delay_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of days late per carrier, in one aggregate pass."""
    q = F.percentile_approx(_days_late(), [0.5, 0.9, 0.99], accuracy)
    return shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipment_count"), q.alias("_q")
    ).select(
        "carrier_id",
        "shipment_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def replenishment_calendar(
    products: DataFrame,
    suppliers: DataFrame,
    horizon: Horizon,
    jitter: DataFrame | None = None,
    orders_per_year: int = 12,
    end_margin_days: int = 5,
) -> DataFrame:
    """Evenly spaced planned POs per SKU from its supplier's promised lead time.

    ``span = (end - start) - lead - 5``; slot ``i`` is ordered
    ``trunc(clip(i * span / (n - 1) + jitter, 0, span))`` days after the
    start and promised ``lead`` days later.  ``po_id`` runs 1..n in
    (sku_id, slot) order.
    """
    n = orders_per_year
    lead = F.col("promised_lead_time_days")
    span = F.lit((horizon.end - horizon.start).days) - lead - F.lit(end_margin_days)
    sup = suppliers.select("supplier_id", "promised_lead_time_days")
    base = products.select("sku_id", "supplier_id").join(sup, "supplier_id").withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    )
    if jitter is not None:
        j = jitter.groupBy("sku_id", "slot").agg(F.max("jitter_days").alias("jitter_days"))
        base = base.join(j, ["sku_id", "slot"], "left")
    else:
        base = base.withColumn("jitter_days", F.lit(None).cast("int"))
    step = (F.col("slot") * span / F.lit(float(n - 1))) if n > 1 else F.lit(0.0)
    offset = F.least(F.greatest(step + F.coalesce("jitter_days", F.lit(0)), F.lit(0.0)), span.cast("double")).cast("int")
    planned = base.select(
        "sku_id",
        "supplier_id",
        F.col("slot").cast("int").alias("slot"),
        F.date_add(horizon.start_lit(), offset).alias("order_date"),
        lead.cast("int").alias("_lead"),
    ).withColumn("promised_date", F.date_add("order_date", F.col("_lead")))
    numbered = sequential_ids(planned, ["sku_id", "slot"], "po_id")
    return numbered.select("po_id", "sku_id", "supplier_id", "slot", "order_date", "promised_date")


def delivery_date_agreement(shipments: DataFrame) -> DataFrame:
    """Per carrier and order month, how often a shipment's delivery date is the one its order gives.

    The two are computed apart: from the dispatch plan, and from the order's own
    delivery lag.  Orders without a date of their own are counted, not compared.
    """
    gap = F.datediff("actual_delivery_date", "order_day")
    out = (
        shipments.groupBy("carrier_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.count(gap).alias("compared"),
            F.count_if(gap == 0).alias("agreed"),
            F.count_if(gap < 0).alias("earlier"),
            F.count_if(gap > 0).alias("later"),
            F.avg(gap).alias("mean_gap_days"),
        )
    )
    return out.select(
        "carrier_id", "month", "shipment_count", "compared", "agreed", "earlier", "later",
        safe_ratio("agreed", "compared").alias("agreement_rate"), "mean_gap_days",
    )
