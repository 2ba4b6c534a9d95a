"""Gap-free numbering, and plans that stay inside the JVM and partition every window."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.ids import sequential_ids
from shelfwise.operators.validation import validate_sales_orders
from shelfwise.sources.raw import RawTables

from tests.tables import D, base_rows, order, write_tables


def test_sequential_ids_are_gap_free_in_order(spark):
    df = spark.range(0, 50_000).select((F.col("id") * 7919 % 50_021).alias("k"), (F.col("id") % 13).alias("g"))
    ids = sequential_ids(df.repartition(5), ["g", "k"], "rid")
    check = ids.withColumn("expected", F.row_number().over(Window.orderBy("g", "k")))
    assert check.filter(F.col("rid") != F.col("expected")).count() == 0
    assert ids.agg(F.min("rid"), F.max("rid"), F.count_distinct("rid")).first() == (1, 50_000, 50_000)


CORE = ["allocate_orders", "daily_stock_ledger", "in_transit_qty", "count_schedule", "fill_rate_by_key",
        "supplier_scorecard", "ledger_balance_check", "stockout_days"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_and_no_global_windows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in CORE:
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(sku_id" in line or "windowspecdefinition(warehouse_id" in line or \
                    "windowspecdefinition(carrier_id" in line or "windowspecdefinition(supplier_id" in line, (name, line)


def test_raw_scans_are_pruned(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.fill_rate_by_key(spark, tables))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "sales_orders" in line:
            assert "note" not in line.split("ReadSchema:")[-1]


def test_order_ids_are_held_by_more_tasks_when_the_input_has_more_splits(spark):
    raw = RawTables(spark, write_tables(spark, base_rows() | {"sales_orders": [order(i, 1, 100, D(2026, 3, 2), 5) for i in range(90)]}))
    for splits in (1, 3):
        checked = validate_sales_orders(raw.sales_orders.repartition(splits), raw.products, raw.stores, raw.warehouses)
        assert checked.count() == 90
        assert checked.rdd.getNumPartitions() == 8 * splits


def test_idle_days_are_added_after_the_last_shuffle_of_the_ledger(spark):
    plan = _plan(jobs.daily_stock_ledger(spark, write_tables(spark, base_rows())))
    assert "explode(sequence(" in plan.split("Exchange")[0]
