"""Builds, published layers, the monthly mart and stream allocation on a few rows with results worked out by hand."""

import tempfile

import pytest

from shelfwise import jobs
from shelfwise.horizon import YEAR_2026
from shelfwise.operators import logistics
from shelfwise.plans import pipeline
from shelfwise.plans.model import InventoryModel
from shelfwise.streaming.orders import allocation_stream

from tests.tables import D, base_rows, order, po, write_tables


def _rows() -> dict[str, list[tuple]]:
    """Ten units of SKU 1 serve 6 of 6, 4 of 5 and 0 of 3 requested units."""
    rows = base_rows()
    rows["opening_stock"] = [(1, 10, 10, D(2025, 12, 31))]
    rows["sales_orders"] = [
        order(1, 1, 100, D(2026, 3, 2), 6),
        order(2, 1, 100, D(2026, 3, 3), 5),
        order(3, 1, 100, D(2026, 4, 1), 3),
    ]
    rows["purchase_orders"] = [po(1, 2, 10, D(2026, 2, 1), D(2026, 2, 9), D(2026, 2, 9), 4, 4)]
    # Order 1 ships two days early; order 2 has no dispatch plan.
    rows["dispatches"] = [(1, 7, 100.0, 1, 0, 2)]
    rows["physical_counts"] = [(1, D(2026, 3, 2), 1, 10, 3, 4, "daily"), (2, D(2026, 3, 3), 9, 10, None, 2, "daily")]
    return rows


def test_monthly_measures(spark):
    tables = write_tables(spark, _rows())
    months = {r.month: r for r in jobs.monthly_kpi_mart(spark, tables).collect()}
    assert len(months) == 12
    march = months[D(2026, 3, 1)]
    assert march.fill_rate == pytest.approx(10 / 11) and march.shipment_on_time_rate == 1.0
    assert march.count_accuracy == 0.75 and march.po_otif_rate is None
    assert months[D(2026, 2, 1)].po_otif_rate == 1.0 and months[D(2026, 4, 1)].fill_rate == 0.0


def test_unshipped_orders_and_date_agreement(spark):
    tables = write_tables(spark, _rows())
    assert [r.order_id for r in jobs.unshipped_orders(spark, tables).collect()] == [2]
    # The shipment arrives on March 3 (promised on the 5th, two days early), the order says March 4.
    (row,) = jobs.delivery_date_agreement(spark, tables).collect()
    assert tuple(row) == (7, D(2026, 3, 1), 1, 1, 0, 1, 0, 0.0, -1.0)


def test_class_drift_counts_every_product_once(spark):
    rows = {(r.declared, r.measured): r for r in jobs.abc_class_drift(spark, write_tables(spark, _rows())).collect()}
    assert sum(r.sku_count for r in rows.values()) == 3 and sum(r.share for r in rows.values()) == pytest.approx(1)
    assert sum(r.demand_value for r in rows.values()) == pytest.approx(14 * 2.5)


def test_failed_build_loads_nothing_and_a_rerun_reports_the_same(spark, monkeypatch):
    tables = write_tables(spark, _rows())
    report = sorted(map(tuple, jobs.generate_and_load_run(spark, tables).collect()))
    build = {name: n for stage, name, n in report if stage == "build"}
    assert build == {name: n for stage, name, n in report if stage == "load"}
    assert len(build) == 10 and build["sales_orders"] == 3 and build["inventory_snapshots"] == 2 * 365
    assert report == sorted(map(tuple, jobs.generate_and_load_run(spark, tables).collect()))

    def fail(*args, **kwargs):
        raise RuntimeError("build failed")

    monkeypatch.setattr(pipeline, "build_inventory_tables", fail)
    monkeypatch.setattr(pipeline, "load_csv_directory", lambda *a, **k: pytest.fail("loaded after a failed build"))
    with pytest.raises(RuntimeError, match="build failed"):
        jobs.generate_and_load_run(spark, tables)


def test_published_layers_hold_rows(spark):
    objects = {r.name: r for r in jobs.publish_layers(spark, write_tables(spark, _rows())).collect()}
    assert objects["int_order_lines"].kind == "view" and objects["int_order_lines"].row_count == 3
    assert any(r.kind == "table" for r in objects.values())


def test_stream_allocation_gives_out_stock_once(spark):
    tables = write_tables(spark, _rows())
    fills = allocation_stream(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp"), YEAR_2026).collect()
    assert {r.order_id: r.fulfilled_qty for r in fills} == {1: 6, 2: 4, 3: 0}


def test_the_stored_ledger_leaves_out_idle_days(spark):
    model = InventoryModel(spark, write_tables(spark, _rows()), staged=True)
    # SKU 1 opens and has three order days; SKU 2 opens, orders and receives.
    assert model.busy_days.count() == 4 + 3
    assert model.positions.count() == 2 * 365


def test_allocation_stores_only_the_order_columns_that_it_needs(spark):
    model = InventoryModel(spark, write_tables(spark, _rows()))
    assert model.allocated.count() == 3
    assert not {"note", "loaded_at"} & set(model.validated_orders.columns)


def test_counting_a_staging_view_moves_only_its_key(spark):
    rows = _rows()
    rows["sales_orders"] *= 2
    objects = {r.name: r for r in jobs.publish_layers(spark, write_tables(spark, rows)).collect()}
    assert objects["stg_sales_orders"].row_count == 3 and objects["int_order_lines"].row_count == 3
    plan = spark.table("staging.stg_sales_orders").groupBy().count()._jdf.queryExecution().optimizedPlan().toString()
    assert "order_id" in plan and "note" not in plan.split("Relation")[0]


def test_date_agreement_allocates_without_joining_orders_again(spark):
    model = InventoryModel(spark, write_tables(spark, _rows()))
    shipments = model.shipments_with_plan
    assert [tuple(r) for r in shipments.select("order_id", "order_day").collect()] == [(1, D(2026, 3, 4))]
    found = logistics.delivery_date_agreement(shipments)
    assert [r.mean_gap_days for r in found.collect()] == [-1.0]
