"""Worked examples of the project's rules, each on a few rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.horizon import YEAR_2026
from shelfwise.operators import counts, logistics

from tests.tables import D, base_rows, order, po, write_tables


def test_stock_policy_examples(spark):
    rows = base_rows()
    rows["sales_orders"] = [
        order(1, 1, 100, D(2026, 3, 1), 20),
        order(2, 2, 100, D(2026, 3, 1), 39),
        order(3, 2, 100, D(2026, 4, 1), 39),
    ]
    rows["purchase_orders"] = [po(9, 3, 10, D(2026, 1, 5), D(2026, 1, 10), None, 5, None)]
    got = {(r.sku_id, r.warehouse_id): r for r in jobs.stock_policy(spark, write_tables(spark, rows)).collect()}
    assert (got[(1, 10)].avg_daily_demand, got[(1, 10)].safety_stock, got[(1, 10)].reorder_point) == (0.67, 3, 4)
    assert (got[(2, 10)].avg_daily_demand, got[(2, 10)].safety_stock, got[(2, 10)].reorder_point) == (1.3, 6, 9)
    assert (got[(3, 10)].avg_daily_demand, got[(3, 10)].safety_stock, got[(3, 10)].reorder_point) == (0.5, 2, 3)


def test_demand_rate_ties_round_up(spark):
    rows = base_rows()
    # 798 units in 40 orders: 798 / 40 / 30 is exactly 0.665.
    rows["sales_orders"] = [order(i, 1, 100, D(2026, 3, 1), 20 - (i < 2)) for i in range(40)]
    (row,) = jobs.stock_policy(spark, write_tables(spark, rows)).collect()
    assert row.avg_daily_demand == 0.67


def test_count_calendar_examples(spark):
    days = spark.createDataFrame(
        [("B", D(2026, 1, 5)), ("B", D(2026, 1, 12)), ("B", D(2026, 1, 19)), ("B", D(2026, 1, 26)),
         ("C", D(2026, 1, 1)), ("C", D(2026, 2, 1)), ("A", D(2026, 7, 1)), (None, D(2026, 1, 3))],
        "curve string, d date",
    )
    out = days.select(
        "curve", "d",
        counts.is_count_day(F.col("curve"), F.col("d")).alias("c"),
        counts.days_since_previous_count(F.col("curve"), F.col("d"), YEAR_2026).alias("n"),
    ).collect()
    got = [(r.curve, r.c, r.n) for r in out]
    assert got == [("B", True, 5), ("B", True, 7), ("B", True, 7), ("B", True, 7),
                   ("C", True, 1), ("C", True, 31), ("A", True, 1), (None, False, 3)]


def test_expected_count_examples(spark):
    df = spark.createDataFrame([(1000, 1), (1000, 7), (1000, 31), (-5, 3)], "t bigint, n bigint")
    got = [r[0] for r in df.select(counts.expected_count_qty(F.col("t"), F.col("n"))).collect()]
    assert got == [997, 979, 907, 0]


def test_delivery_delay_examples(spark):
    df = spark.createDataFrame(
        [(D(2026, 1, 10), 1, 0, 100.0), (D(2026, 1, 10), 3, 0, 100.0), (D(2026, 1, 10), 3, 0, 400.0),
         (D(2026, 1, 10), 5, 0, 799.0), (D(2026, 1, 10), 0, 2, 50.0)],
        "p date, b int, e int, km double",
    )
    got = [r[0] for r in df.select(F.datediff(logistics.delivery_date("p", "b", "e", "km"), "p")).collect()]
    assert got == [0, 1, 3, 9, -2]


def test_replenishment_calendar_example(spark):
    rows = base_rows()
    got = jobs.replenishment_calendar(spark, write_tables(spark, rows)).filter("sku_id = 1").orderBy("slot").collect()
    offsets = [(r.order_date - D(2026, 1, 1)).days for r in got]
    assert offsets == [0, 31, 63, 95, 126, 158, 190, 222, 253, 285, 317, 349]
    assert got[-1].order_date == D(2026, 12, 16) and got[-1].promised_date == D(2026, 12, 26)
    ids = [r.po_id for r in jobs.replenishment_calendar(spark, write_tables(spark, rows)).orderBy("po_id").collect()]
    assert ids == list(range(1, 37))


def test_partner_scores_clamp_and_keep_nulls(spark):
    rows = base_rows()
    rows["suppliers"].append((3, "Null Score", "East", None, 7))
    got = {(r.kind, r.party_id): r for r in jobs.conform_partner_scores(spark, write_tables(spark, rows)).collect()}
    assert got[("supplier", 2)].score == 0.99 and got[("supplier", 2)].clamped
    assert got[("supplier", 2)].name == "SUP TWO"
    assert got[("supplier", 3)].score is None and not got[("supplier", 3)].clamped


def test_carry_in_example(spark):
    rows = base_rows()
    rows["purchase_orders"] = [
        po(1, 1, 10, D(2025, 12, 30), D(2026, 1, 1), D(2026, 1, 2), 40, 40),
        po(2, 1, 10, D(2026, 1, 3), D(2026, 1, 4), D(2026, 1, 5), 50, 50),
    ]
    folder = write_tables(spark, rows)
    transit = {r.snapshot_date: r.in_transit_qty for r in jobs.in_transit_qty(spark, folder).collect()}
    assert [transit[D(2026, 1, d)] for d in range(1, 6)] == [40, 0, 50, 50, 0]
    diff = {r.snapshot_date: (r.carry_in_qty, r.literal_qty) for r in jobs.carry_in_effect(spark, folder).collect()}
    assert diff == {D(2026, 1, 1): (40, 0), D(2026, 1, 3): (50, 10), D(2026, 1, 4): (50, 10)}


def test_validation_statuses(spark):
    rows = base_rows()
    rows["sales_orders"] = [
        order(1, 1, 100, D(2026, 1, 2), 0),       # bad quantity
        order(2, 99, 100, D(2026, 1, 2), 5),      # unknown SKU
        order(3, 1, None, D(2026, 1, 2), 5),      # no store
        order(4, 1, 300, D(2026, 1, 2), 5),       # store without a warehouse
        order(5, 1, 200, D(2027, 2, 1), 5),       # valid though dated after the year
        order(5, 1, 200, D(2027, 2, 1), 5),       # exact repeat
    ]
    got = {r.order_id: (r.status, r.warehouse_id) for r in jobs.validate_sales_orders(spark, write_tables(spark, rows)).collect()}
    assert got == {1: ("bad_qty", None), 2: ("unknown_sku", None), 3: ("unknown_store", None),
                   4: ("no_warehouse", None), 5: ("valid", 20)}


def test_same_day_orders_served_by_order_id(spark):
    rows = base_rows()
    rows["opening_stock"] = [(1, 10, 5, D(2025, 12, 31)), (1, 10, 5, D(2025, 12, 31))]
    rows["purchase_orders"] = [po(1, 1, 10, D(2026, 1, 1), D(2026, 1, 3), D(2026, 1, 3), 10, 8)]
    rows["sales_orders"] = [
        order(12, 1, 100, D(2026, 1, 2), 4),
        order(11, 1, 100, D(2026, 1, 2), 3),
        order(13, 1, 100, D(2026, 1, 3), 9),
        order(14, 1, 100, D(2026, 1, 3), 2),
        order(15, 1, 100, D(2025, 12, 31), 2),
    ]
    folder = write_tables(spark, rows)
    fills = {r.order_id: r.fulfilled_qty for r in jobs.allocate_orders(spark, folder).collect()}
    assert fills == {11: 3, 12: 2, 13: 8, 14: 0, 15: 0}
    ledger = {r.snapshot_date: r.theoretical_stock for r in jobs.daily_stock_ledger(spark, folder).collect()}
    assert len(ledger) == 365 and ledger[D(2026, 1, 2)] == 0 and ledger[D(2026, 12, 31)] == 0
