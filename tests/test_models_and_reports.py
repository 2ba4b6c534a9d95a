"""Queries without reference SQL, checked against brute force, laws or held-out accuracy."""

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.horizon import YEAR_2026
from shelfwise.operators.measures import distinct_skus_per_store
from shelfwise.operators.planning import demand_forecast
from shelfwise.plans.model import InventoryModel
from shelfwise.sources.raw import RAW_TABLES


def test_lateness_model_beats_the_base_rate(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = jobs.po_lateness_model(spark, tables).toPandas()
    assert scored["late_probability"].between(0, 1).all()
    m = InventoryModel(spark, tables)
    train = m.valid_pos.filter(F.col("received_date").isNotNull() & (F.col("promised_date") < F.lit(dt.date(2026, 10, 1))))
    base = train.agg(F.avg((F.col("received_date") > F.col("promised_date")).cast("double"))).first()[0]
    y = scored["late"].astype(float)
    model_brier = ((scored["late_probability"] - y) ** 2).mean()
    base_brier = ((base - y) ** 2).mean()
    assert model_brier <= 0.95 * base_brier


def test_forecast_beats_zero_on_held_out_weeks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    m = InventoryModel(spark, tables)
    as_of = dt.date(2026, 12, 3)
    fc = demand_forecast(m.valid_orders.filter(F.col("order_date") <= F.lit(as_of)), m.keys, as_of)
    actual = (
        m.valid_orders.filter(F.col("order_date").between(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=28))))
        .groupBy("sku_id", "warehouse_id", F.col("order_date").alias("forecast_date"))
        .agg(F.sum("requested_qty").alias("actual"))
    )
    joined = fc.join(actual, ["sku_id", "warehouse_id", "forecast_date"], "left").fillna(0, ["actual"])
    daily = joined.agg(
        F.sqrt(F.avg((F.col("forecast_qty") - F.col("actual")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("actual") ** 2)).alias("zero_rmse"),
    ).first()
    assert daily.rmse < daily.zero_rmse
    # Replenishment plans on the four-week total per key.
    totals = joined.groupBy("sku_id", "warehouse_id").agg(F.sum("forecast_qty").alias("f"), F.sum("actual").alias("a"))
    r = totals.agg(F.avg(F.abs(F.col("f") - F.col("a"))).alias("err"), F.avg(F.col("a")).alias("zero_err")).first()
    assert r.err < r.zero_err


def _check_quantiles(rows: pd.DataFrame, values: pd.DataFrame, group: list[str], value: str, qs: dict[str, float]):
    for key, grp in values.groupby(group):
        key = key if isinstance(key, tuple) else (key,)
        est = rows.set_index(group).loc[key if len(key) > 1 else key[0]]
        v = sorted(grp[value])
        n = len(v)
        for col, q in qs.items():
            lo, hi = math.floor(n * (q - 0.01)), math.ceil(n * (q + 0.01))
            allowed = {v[i - 1] for i in range(max(lo, 1), min(hi, n) + 1)}
            assert int(est[col]) in allowed, (key, col)


def test_approximate_quantiles_stay_within_rank_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    m = InventoryModel(spark, tables)
    ship = m.shipments_with_plan.select("carrier_id", F.datediff("actual_delivery_date", "promised_delivery_date").alias("late")).toPandas()
    est = jobs.approx_delivery_delay_quantiles(spark, tables).toPandas()
    _check_quantiles(est, ship, ["carrier_id"], "late", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    leads = (
        m.valid_pos.filter(F.col("received_date").isNotNull())
        .join(m.raw.suppliers.select("supplier_id"), "supplier_id")
        .select("supplier_id", "warehouse_id", F.datediff("received_date", "order_date").alias("lead"))
        .toPandas()
    )
    est2 = jobs.approx_lead_time_quantiles(spark, tables).toPandas()
    _check_quantiles(est2, leads, ["supplier_id", "warehouse_id"], "lead", {"p50": 0.5, "p95": 0.95})


def test_distinct_skus_per_store_match_exact(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.store_id: r.distinct_skus for r in jobs.approx_distinct_skus_per_store(spark, tables).collect()}
    orders = InventoryModel(spark, tables).valid_orders.filter(F.year("order_date") == 2026).toPandas()
    exact = orders.groupby("store_id")["sku_id"].nunique().to_dict()
    assert got == exact


def test_distinct_skus_of_a_large_store_are_close(spark):
    orders = spark.range(60_000).selectExpr("id % 2 AS store_id", "id % 40000 AS sku_id", "DATE'2026-03-01' AS order_date")
    found = distinct_skus_per_store(orders, YEAR_2026).collect()
    assert all(r.order_count == 30_000 and abs(r.distinct_skus - 20_000) < 2_000 for r in found) and len(found) == 2


def test_duplicate_report_matches_pandas(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {r.table_name: r for r in jobs.duplicate_row_report(spark, tables).collect()}
    for name in RAW_TABLES:
        df = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
        distinct = df.astype(object).where(df.notna(), None).drop_duplicates()
        first = distinct.columns[0]
        per_key = distinct[distinct[first].notna()].groupby(first).size()
        r = got[name]
        assert (r.rows, r.distinct_rows) == (len(df), len(distinct)), name
        assert r.first_column_values == df[first].nunique() and r.conflicting_keys == int((per_key > 1).sum()), name


def test_snapshots_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    snaps = jobs.inventory_snapshots(spark, tables)
    keys = jobs.stock_keys(spark, tables).count()
    assert snaps.count() == keys * 365
    assert snaps.filter(F.col("is_counted") != F.col("physical_stock").isNotNull()).count() == 0
    ledger = jobs.daily_stock_ledger(spark, tables).select("sku_id", "warehouse_id", "snapshot_date", "theoretical_stock")
    assert snaps.select(*ledger.columns).exceptAll(ledger).count() == 0


def test_feedback_ledger_equals_plain_ledger_where_nothing_is_ordered(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    fb = jobs.reorder_feedback_ledger(spark, tables)
    quiet = fb.groupBy("sku_id", "warehouse_id").agg(F.sum("triggered_order_qty").alias("t")).filter("t = 0").select("sku_id", "warehouse_id")
    plain = jobs.daily_stock_ledger(spark, tables).join(quiet, ["sku_id", "warehouse_id"])
    cols = ["sku_id", "warehouse_id", "snapshot_date", "fulfilled_qty", "theoretical_stock"]
    mine = fb.join(quiet, ["sku_id", "warehouse_id"]).select(*cols)
    assert quiet.count() > 0
    assert set(map(tuple, mine.collect())) == set(map(tuple, plain.select(*cols).collect()))
    assert fb.filter(F.col("fulfilled_qty") > F.col("requested_qty")).count() == 0
