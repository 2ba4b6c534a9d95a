"""Purchase orders that the reorder rule places arrive after the supplier's lead time."""

import datetime as dt

import pytest

from shelfwise import jobs

from tests.tables import D, base_rows, order, write_tables


@pytest.mark.parametrize("lead, days", [(0, 1), (2, 2)])
def test_triggered_orders_arrive(spark, lead, days):
    rows = base_rows()
    rows["suppliers"] = [(1, "Sup One", "South", 0.9, lead)]
    rows["sales_orders"] = [order(i, 1, 100, D(2026, 1, 1) + dt.timedelta(days=i), 3) for i in range(1, 40)]
    found = {r.snapshot_date: r for r in jobs.reorder_feedback_ledger(spark, write_tables(spark, rows)).collect()}
    placed = {d: r.triggered_order_qty for d, r in found.items() if r.triggered_order_qty}
    arrived = {d: r.triggered_receipt_qty for d, r in found.items() if r.triggered_receipt_qty}
    due = {d + dt.timedelta(days=days): units for d, units in placed.items()}
    assert len(placed) > 3
    assert arrived == {d: units for d, units in due.items() if d <= D(2026, 12, 31)}


def test_keys_in_one_task_keep_their_own_lead_times(spark):
    rows = base_rows()
    rows["suppliers"] = [(1, "Sup One", "South", 0.9, 3), (2, "Sup Two", "South", 0.9, 8)]
    rows["sales_orders"] = [order(100 * sku + i, sku, 100, D(2026, 1, 1) + dt.timedelta(days=i), 3) for i in range(1, 40) for sku in (1, 2)]
    ledger = jobs.reorder_feedback_ledger(spark, write_tables(spark, rows))
    # One call of Python a key would take hours for millions of keys.
    assert "FlatMapGroups" not in ledger._jdf.queryExecution().toString()
    found = ledger.collect()
    for sku, lead in ((1, 3), (2, 8)):
        placed = [r.snapshot_date for r in found if r.sku_id == sku and r.triggered_order_qty]
        arrived = [r.snapshot_date for r in found if r.sku_id == sku and r.triggered_receipt_qty]
        assert sorted(arrived)[0] - sorted(placed)[0] == dt.timedelta(days=lead)
