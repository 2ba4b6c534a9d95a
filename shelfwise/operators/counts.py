"""Cycle counts: the ABC count calendar, expected counts, and observed counts.

The count calendar depends only on the SKU's class and the day (A every day,
B on Mondays, C on the 1st of the month), so ``is_counted`` and
``days_since_count`` are closed-form column expressions: no window, no join
beyond the product class lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import clean_class, month_start, safe_ratio
from shelfwise.functions.ids import date_spine, sequential_ids
from shelfwise.horizon import Horizon

KEY = ["sku_id", "warehouse_id"]
COUNT_TYPES = {"A": "daily", "B": "weekly", "C": "monthly"}


def is_count_day(curve: Column, day: Column) -> Column:
    """A every day, B on Mondays, C on the 1st; never for any other class."""
    return (
        F.when(curve == "A", F.lit(True))
        .when(curve == "B", F.weekday(day) == 0)
        .when(curve == "C", F.dayofmonth(day) == 1)
        .otherwise(F.lit(False))
    )


def days_since_previous_count(curve: Column, day: Column, horizon: Horizon) -> Column:
    """Days from the latest count day strictly before ``day`` (inside the horizon).

    With ``i`` the day's index in the horizon, this is ``i - p`` where ``p`` is
    the index of the previous count day, or -1 when there is none; so it
    counts rows, includes today, and is 1 on the first day.
    """
    since_start = F.datediff(day, horizon.start_lit()) + 1
    weekly = F.when(F.weekday(day) == 0, F.lit(7)).otherwise(F.weekday(day))
    monthly = F.when(
        F.dayofmonth(day) == 1, F.datediff(day, F.add_months(day, -1))
    ).otherwise(F.dayofmonth(day) - 1)
    gap = (
        F.when(curve == "A", F.lit(1))
        .when(curve == "B", F.least(weekly, since_start))
        .when(curve == "C", F.least(monthly, since_start))
        .otherwise(since_start)
    )
    return gap.cast("long")


def count_classes(products: DataFrame) -> DataFrame:
    """Each product's class, which sets its count days."""
    return products.select("sku_id", clean_class("abc_curve").alias("curve"))


def add_count_days(days: DataFrame, horizon: Horizon) -> DataFrame:
    """Add ``is_counted`` and ``days_since_count`` to ledger rows that carry their class as ``curve``."""
    curve, day = F.col("curve"), F.col("snapshot_date")
    return days.select(
        "*",
        is_count_day(curve, day).alias("is_counted"),
        days_since_previous_count(curve, day, horizon).alias("days_since_count"),
    )


def count_schedule(ledger: DataFrame, products: DataFrame, horizon: Horizon) -> DataFrame:
    """Ledger rows with ``curve``, ``is_counted`` and ``days_since_count``."""
    classed = ledger.join(count_classes(products), "sku_id", "left").select(*ledger.columns, "curve")
    return add_count_days(classed, horizon)


def expected_count_qty(
    stock: Column, days_since: Column, daily_rate: float = 0.003, noise: Column | None = None
) -> Column:
    """``max(0, trunc(t - t * rate * n + noise))`` in double precision, in that order; null noise counts as 0."""
    expected = stock - stock * F.lit(daily_rate) * days_since
    if noise is not None:
        expected = expected + F.coalesce(noise, F.lit(0.0))
    return F.greatest(F.lit(0).cast("long"), expected.cast("long"))


def expected_counts(scheduled: DataFrame, daily_rate: float = 0.003, noise_col: str | None = None) -> DataFrame:
    """Expected shelf quantity on each count day after linear shrinkage since the previous count.

    ``noise_col`` names a column of ``scheduled`` with the counting error, in
    units, to add to each expected count.
    """
    t, n = F.col("theoretical_stock"), F.col("days_since_count")
    noise = F.col(noise_col) if noise_col else None
    return (
        scheduled.filter(F.col("is_counted"))
        .withColumn("counted_qty", expected_count_qty(t, n, daily_rate, noise))
        .withColumn("shrinkage_qty", t - F.col("counted_qty"))
    )


def count_events(expected: DataFrame) -> DataFrame:
    """The emitted count table: ``count_id`` 1..n in (sku, warehouse, day) order."""
    types = F.create_map(*[x for kv in COUNT_TYPES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    base = expected.select(
        F.col("snapshot_date").alias("count_date"),
        *KEY,
        "counted_qty",
        F.col("theoretical_stock").alias("theoretical_qty_at_count"),
        types[F.col("curve")].alias("count_type"),
    )
    numbered = sequential_ids(base, ["sku_id", "warehouse_id", "count_date"], "count_id")
    return numbered.select(
        "count_id", "count_date", *KEY, "counted_qty", "theoretical_qty_at_count", "count_type"
    )


def observed_counts_by_day(physical_counts: DataFrame) -> DataFrame:
    """One applicable count per key and day: finished counts only, the largest count_id wins."""
    return (
        physical_counts.filter(F.col("counted_qty").isNotNull())
        .groupBy(*KEY, F.col("count_date").alias("snapshot_date"))
        .agg(
            F.max_by("counted_qty", "count_id").alias("physical_stock"),
            F.max("count_id").alias("count_id"),
        )
    )


def attach_counts(ledger: DataFrame, physical_counts: DataFrame) -> DataFrame:
    """Ledger rows with the day's observed count (``physical_stock``, ``is_counted``, ``count_id``)."""
    counts = observed_counts_by_day(physical_counts)
    return ledger.join(counts, KEY + ["snapshot_date"], "left").select(
        *ledger.columns,
        "physical_stock",
        F.col("physical_stock").isNotNull().alias("is_counted"),
        "count_id",
    )


def last_known_physical(attached: DataFrame) -> DataFrame:
    """Latest observed count carried forward per key; null before the first count."""
    run = Window.partitionBy(*KEY).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_date = F.last(F.when(F.col("physical_stock").isNotNull(), F.col("snapshot_date")), ignorenulls=True).over(run)
    return attached.select(
        *KEY,
        "snapshot_date",
        F.last("physical_stock", ignorenulls=True).over(run).alias("last_physical_stock"),
        last_date.alias("last_count_date"),
    ).withColumn("days_since_physical", F.datediff("snapshot_date", "last_count_date").cast("int"))


def _finished(physical_counts: DataFrame) -> DataFrame:
    return physical_counts.filter(
        F.col("counted_qty").isNotNull() & F.col("theoretical_qty_at_count").isNotNull()
    )


def count_accuracy(physical_counts: DataFrame) -> DataFrame:
    """Net and absolute variance and accuracy per count type (trimmed, lower-cased)."""
    diff = F.col("counted_qty") - F.col("theoretical_qty_at_count")
    agg = (
        _finished(physical_counts)
        .groupBy(F.lower(F.trim("count_type")).alias("count_type"))
        .agg(
            F.count(F.lit(1)).alias("count_n"),
            F.sum("theoretical_qty_at_count").cast("long").alias("theoretical_sum"),
            F.sum(diff).cast("long").alias("net_variance"),
            F.sum(F.abs(diff)).cast("long").alias("abs_variance"),
        )
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("theoretical_sum") != 0, 1 - F.col("abs_variance") / F.col("theoretical_sum"))
    )


def count_reconciliation(physical_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each finished count beside the ledger's book stock for its key and day."""
    book = ledger.select(*KEY, F.col("snapshot_date").alias("count_date"), F.col("theoretical_stock").alias("ledger_stock"))
    return (
        physical_counts.filter(F.col("counted_qty").isNotNull())
        .join(book, KEY + ["count_date"], "left")
        .select(
            "count_id",
            *KEY,
            "count_date",
            "counted_qty",
            "ledger_stock",
            (F.col("counted_qty") - F.col("ledger_stock")).alias("variance"),
            (F.col("counted_qty") - F.col("theoretical_qty_at_count")).alias("recorded_variance"),
            F.col("ledger_stock").isNotNull().alias("in_ledger"),
        )
    )


def count_schedule_compliance(physical_counts: DataFrame, products: DataFrame, horizon: Horizon) -> DataFrame:
    """Scheduled, done, missed and extra count days per counting key."""
    spark = physical_counts.sparkSession
    classes = products.select("sku_id", clean_class("abc_curve").alias("curve"))
    # Scheduled days per class: a table of at most three rows, built from the day spine.
    per_class = (
        date_spine(spark, horizon.start, horizon.end)
        .crossJoin(spark.createDataFrame([("A",), ("B",), ("C",)], "curve string"))
        .groupBy("curve")
        .agg(F.count_if(is_count_day(F.col("curve"), F.col("snapshot_date"))).alias("scheduled"))
    )
    days = physical_counts.select(*KEY, "count_date").distinct().join(classes, "sku_id", "left")
    scheduled_day = horizon.contains("count_date") & is_count_day(F.col("curve"), F.col("count_date"))
    per_key = days.groupBy(*KEY).agg(
        F.first("curve", ignorenulls=True).alias("curve"),
        F.count_if(scheduled_day).alias("done"),
        F.count_if(~scheduled_day).alias("extra"),
    )
    return (
        per_key.join(F.broadcast(per_class), "curve", "left")
        .withColumn("scheduled", F.coalesce("scheduled", F.lit(0)).cast("long"))
        .select(
            *KEY,
            "curve",
            "scheduled",
            "done",
            (F.col("scheduled") - F.col("done")).alias("missed"),
            "extra",
            safe_ratio("done", "scheduled").alias("compliance"),
        )
    )


def shrinkage_by_warehouse(physical_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly shortfall (book minus counted) per warehouse, in units and at unit cost."""
    cost = products.select("sku_id", "unit_cost")
    shortfall = F.col("theoretical_qty_at_count") - F.col("counted_qty")
    return (
        _finished(physical_counts)
        .join(cost, "sku_id", "left")
        .groupBy("warehouse_id", month_start("count_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("count_n"),
            F.sum(shortfall).cast("long").alias("shortfall_units"),
            F.sum(F.coalesce(shortfall * F.col("unit_cost"), F.lit(0.0))).alias("shortfall_value"),
            F.sum("theoretical_qty_at_count").alias("_theory"),
        )
        .withColumn("shrink_rate", safe_ratio("shortfall_units", "_theory"))
        .drop("_theory")
    )


def days_since_last_count(keys: DataFrame, physical_counts: DataFrame, horizon: Horizon) -> DataFrame:
    """Per stock key, the last finished count in the horizon and the days since, at its end."""
    last = (
        physical_counts.filter(F.col("counted_qty").isNotNull() & horizon.contains("count_date"))
        .groupBy(*KEY)
        .agg(F.max("count_date").alias("last_count_date"))
    )
    return keys.select(*KEY).join(last, KEY, "left").select(
        *KEY,
        "last_count_date",
        F.coalesce(F.datediff(horizon.end_lit(), "last_count_date"), F.lit(horizon.days)).cast("int").alias("days_without_count"),
        F.col("last_count_date").isNull().alias("never_counted"),
    )


def count_cost_by_class(physical_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Cycle-count effort per ABC class against the shrinkage it finds, to tune how often a class is counted.

    Effort takes every count; shrinkage only counts with both quantities.
    ``shortfall`` is book stock minus counted stock, negative where more was
    found; a null or unknown unit cost adds no value.  The class is ``none``
    where the product or its class is unknown.
    """
    classes = products.select("sku_id", clean_class("abc_curve").alias("curve"), "unit_cost")
    short = F.col("theoretical_qty_at_count") - F.col("counted_qty")
    out = (
        physical_counts.join(classes, "sku_id", "left")
        .groupBy(F.coalesce("curve", F.lit("none")).alias("curve"))
        .agg(
            F.count_distinct("sku_id", "warehouse_id").alias("key_count"),
            F.count(F.lit(1)).alias("count_n"),
            F.count(short).alias("measured_n"),
            F.coalesce(F.sum(short), F.lit(0)).cast("long").alias("shortfall_units"),
            F.coalesce(F.sum(short * F.coalesce("unit_cost", F.lit(0.0))), F.lit(0.0)).alias("shortfall_value"),
        )
    )
    return out.select(
        "curve",
        "key_count",
        "count_n",
        safe_ratio("count_n", "key_count").alias("counts_per_key"),
        "measured_n",
        "shortfall_units",
        "shortfall_value",
        safe_ratio("shortfall_units", "measured_n").alias("shortfall_per_count"),
    )
