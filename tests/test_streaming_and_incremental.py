"""Streaming jobs rerun safely and agree with the batch results; the monthly ledger resumes."""

import datetime as dt
import os
import random
import tempfile

import pytest

from shelfwise import jobs
from shelfwise.horizon import YEAR_2026
from shelfwise.plans.incremental import incremental_stock_ledger
from shelfwise.streaming.orders import allocation_stream, daily_demand_stream, order_intake, serve_arrivals, supply_by_day
from tests.tables import D, base_rows, order, po, write_tables


def test_order_intake_once_per_order_and_rerun_safe(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean, quarantine = order_intake(spark, tables, folder)
    first = (clean.count(), quarantine.count())
    validated = jobs.validate_sales_orders(spark, tables)
    assert first[0] == validated.filter("status = 'valid'").count()
    assert first[1] == validated.filter("status != 'valid'").count()
    assert clean.select("order_id").distinct().count() == first[0]
    clean2, quarantine2 = order_intake(spark, tables, folder)
    assert (clean2.count(), quarantine2.count()) == first


def test_streamed_demand_equals_batch_demand(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    streamed = daily_demand_stream(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    batch = jobs.daily_demand(spark, tables).select("sku_id", "warehouse_id", "order_date", "order_count", "requested_qty")
    assert set(map(tuple, streamed.collect())) == set(map(tuple, batch.collect()))


def test_monthly_ledger_resumes_and_equals_full_run(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    partial = incremental_stock_ledger(spark, tables, folder, YEAR_2026, stop_after=3)
    assert partial.select("snapshot_date").distinct().count() == 31 + 28 + 31
    full = incremental_stock_ledger(spark, tables, folder, YEAR_2026)
    again = incremental_stock_ledger(spark, tables, folder, YEAR_2026)
    expected = set(map(tuple, jobs.daily_stock_ledger(spark, tables).collect()))
    assert set(map(tuple, full.collect())) == expected
    assert again.count() == len(expected)


ALLOCATED = ["order_id", "sku_id", "warehouse_id", "order_date", "requested_qty", "fulfilled_qty", "actual_delivery_date"]


def _two_orders() -> dict[str, list[tuple]]:
    rows = base_rows()
    rows["sales_orders"] = [order(1, 1, 100, D(2026, 3, 2), 5), order(2, 1, 100, D(2026, 5, 2), 4)]
    rows["purchase_orders"] = [po(1, 1, 10, D(2026, 1, 2), D(2026, 1, 9), D(2026, 1, 9), 8, 8)]
    return rows


def test_streams_read_folders_of_files_and_keep_inputs_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _two_orders()
    first = write_tables(spark, rows)
    second = write_tables(spark, rows | {"sales_orders": [order(i, 1, 100, D(2026, 3, 2), 1) for i in range(9)]})
    extra = spark.read.parquet(f"{second}/sales_orders.parquet").repartition(3)
    extra.write.mode("append").parquet(f"{second}/sales_orders.parquet")
    for tables, orders in ((first, 2), (second, 9)):
        clean, _ = order_intake(spark, tables, f"{folder}/intake")
        assert clean.count() == orders
        demand = daily_demand_stream(spark, tables, f"{folder}/demand").collect()
        assert sum(r.order_count for r in demand) == orders
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        order_intake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{folder}/intake")


def test_replaced_input_files_give_fresh_results(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _two_orders()
    tables = write_tables(spark, rows)

    def results():
        ledger = incremental_stock_ledger(spark, tables, folder, YEAR_2026)
        assert set(map(tuple, ledger.collect())) == set(map(tuple, jobs.daily_stock_ledger(spark, tables).collect()))
        return [(r.requested_units, r.filled_units) for r in jobs.fill_rate_by_key(spark, tables).collect()]

    assert results() == [(9, 8)]
    # A late order for a month that is already finished.
    rows["sales_orders"].append(order(3, 1, 100, D(2026, 2, 1), 6))
    write_tables(spark, rows, tables)
    assert results() == [(15, 8)]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_arrivals_are_served_like_one_order_after_another(spark):
    rng = random.Random(5)
    day = [D(2026, 1, 1) + dt.timedelta(days=i) for i in range(12)] + [D(2025, 12, 30)]
    supply = {(k, d): s for k in range(6) for d, s in zip(day[:-1], sorted(rng.randint(-20, 90) for _ in day[:-1]))}
    given = {k: rng.randint(0, 40) for k in range(4)}
    orders = [(i, rng.randint(0, 7), 10, rng.choice(day), rng.randint(1, 12)) for i in range(400)]
    found = serve_arrivals(
        spark.createDataFrame(orders, "order_id long, sku_id long, warehouse_id long, order_date date, requested_qty long"),
        spark.createDataFrame([(k, 10, d, s) for (k, d), s in supply.items()], "sku_id long, warehouse_id long, order_date date, supply long"),
        spark.createDataFrame([(k, 10, n) for k, n in given.items()], "sku_id long, warehouse_id long, given_qty long"),
        YEAR_2026,
    )
    expected, taken = {}, dict(given)
    for i, k, _, d, asked in sorted(orders, key=lambda o: (o[3], o[0])):
        expected[i] = min(asked, max(supply.get((k, d), 0) - taken.get(k, 0), 0))
        taken[k] = taken.get(k, 0) + expected[i]
    assert {r.order_id: r.fulfilled_qty for r in found.collect()} == expected
    assert 0 < sum(expected.values()) < sum(o[4] for o in orders)


def test_stream_allocation_keeps_what_earlier_arrivals_took(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = write_tables(spark, _two_orders())

    def fills():
        return {r.order_id: r.fulfilled_qty for r in allocation_stream(spark, tables, folder, YEAR_2026).collect()}

    assert fills() == {1: 5, 2: 3}
    # Dated before the others, but the stock is gone when it arrives; a repeated line changes nothing.
    late = write_tables(spark, {"sales_orders": [order(3, 1, 100, D(2026, 2, 1), 6), order(1, 1, 100, D(2026, 3, 2), 5)]})
    spark.read.parquet(f"{late}/sales_orders.parquet").write.parquet(f"{tables}/sales_orders_late.parquet")
    assert fills() == {1: 5, 2: 3, 3: 0}
    assert fills() == {1: 5, 2: 3, 3: 0}


def test_streamed_supply_has_a_row_only_for_days_on_which_it_grows(spark):
    tables = write_tables(spark, _two_orders() | {"opening_stock": [(1, 10, 5, D(2025, 12, 31))]})
    supply = supply_by_day(spark, tables, YEAR_2026).collect()
    assert sorted((r.order_date, r.supply) for r in supply) == [(D(2026, 1, 1), 5), (D(2026, 1, 9), 13)]
