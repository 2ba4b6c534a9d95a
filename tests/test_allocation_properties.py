"""Allocation and ledger against a plain sequential simulation on random inputs.

Hundreds of random stock keys (made-up orders, receipts and opening stock,
including negative opening stock, missing opening rows, orders dated outside
the year, same-day orders and short or open POs) run through one Spark job;
each key is then replayed day by day in Python.
"""

import datetime as dt
import random

from shelfwise import jobs

from tests.tables import D, order, po, write_tables


def _random_rows(seed: int, n_skus: int = 120):
    rnd = random.Random(seed)
    rows = {
        "suppliers": [(1, "S", "R", 0.9, 7)],
        "warehouses": [(10, "W1", "R", 10**6), (20, "W2", "R", 10**6)],
        "stores": [(100, "A", "R", 10), (200, "B", "R", 20)],
        "carriers": [(7, "C", 0.9)],
        "products": [(s, f"p{s}", "cat", 1, 1.0, 1.0, "A") for s in range(1, n_skus + 1)],
        "sales_orders": [],
        "purchase_orders": [],
        "opening_stock": [],
    }
    oid, pid = 1, 1
    start = D(2026, 1, 1)
    for sku in range(1, n_skus + 1):
        for wh, store in ((10, 100), (20, 200)):
            if rnd.random() < 0.8:
                rows["opening_stock"].append((sku, wh, rnd.randint(-20, 60), D(2025, 12, 31)))
            for _ in range(rnd.randint(0, 40)):
                day = start + dt.timedelta(days=rnd.randint(-5, 370))
                rows["sales_orders"].append(order(oid, sku, store, day, rnd.randint(1, 30)))
                oid += 1
            for _ in range(rnd.randint(0, 6)):
                ordered = start + dt.timedelta(days=rnd.randint(-20, 360))
                received = ordered + dt.timedelta(days=rnd.randint(0, 30)) if rnd.random() < 0.85 else None
                qty = rnd.randint(1, 120)
                rqty = None if received is None else int(qty * rnd.uniform(0.7, 1.0))
                rows["purchase_orders"].append(po(pid, sku, wh, ordered, ordered + dt.timedelta(days=7), received, qty, rqty))
                pid += 1
    # Exact repeats of a few rows (made-up duplicates, as re-sent extracts have).
    rows["sales_orders"] += rows["sales_orders"][:15]
    rows["purchase_orders"] += rows["purchase_orders"][:5]
    return rows


def _simulate(rows):
    start, end = D(2026, 1, 1), D(2026, 12, 31)
    store_wh = {100: 10, 200: 20}
    opening = {(s, w): q for s, w, q, _ in rows["opening_stock"]}
    events = {}
    for r in {r[0]: r for r in rows["purchase_orders"]}.values():
        _, _, sku, wh, _, _, received, _, rqty = r
        if received is not None and start <= received <= end:
            events.setdefault((sku, wh), []).append((received, 0, 0, rqty or 0))
    for r in {r[0]: r for r in rows["sales_orders"]}.values():
        oid, sku, store, day, qty = r[:5]
        if start <= day <= end:
            events.setdefault((sku, store_wh[store]), []).append((day, 1, oid, qty))
    fills, closing = {}, {}
    for key, evs in events.items():
        stock = opening.get(key, 0)
        for day, kind, oid, q in sorted(evs):
            if kind == 0:
                stock += q
            else:
                f = min(q, max(stock, 0))
                fills[oid] = f
                stock -= f
        closing[key] = stock
    return fills, closing, opening


def test_allocation_matches_sequential_replay(spark):
    rows = _random_rows(seed=7)
    folder = write_tables(spark, rows)
    fills, closing, opening = _simulate(rows)
    got = {r.order_id: (r.fulfilled_qty, r.requested_qty, r.order_date) for r in jobs.allocate_orders(spark, folder).collect()}
    assert len(got) == len({r[0] for r in rows["sales_orders"]})
    for oid, (f, q, day) in got.items():
        assert 0 <= f <= q
        assert f == fills.get(oid, 0), oid
    balance = jobs.ledger_balance_check(spark, folder).collect()
    assert all(r.balanced for r in balance)
    for r in balance:
        key = (r.sku_id, r.warehouse_id)
        assert r.closing_stock == closing.get(key, opening.get(key, 0))
        assert r.min_stock >= min(r.opening_stock, 0)


def test_input_order_does_not_matter(spark):
    rows = _random_rows(seed=11, n_skus=40)
    a = {tuple(r) for r in jobs.allocate_orders(spark, write_tables(spark, rows)).collect()}
    shuffled = {k: list(v) for k, v in rows.items()}
    for v in shuffled.values():
        random.Random(3).shuffle(v)
    b = {tuple(r) for r in jobs.allocate_orders(spark, write_tables(spark, shuffled)).collect()}
    assert a == b


def test_ledger_is_dense_and_in_transit_matches_open_pos(spark):
    rows = _random_rows(seed=5, n_skus=30)
    folder = write_tables(spark, rows)
    keys = jobs.stock_keys(spark, folder).count()
    assert jobs.daily_stock_ledger(spark, folder).count() == keys * 365
    transit = {(r.sku_id, r.warehouse_id, r.snapshot_date): r.in_transit_qty for r in jobs.in_transit_qty(spark, folder).collect()}
    pos = list({r[0]: r for r in rows["purchase_orders"]}.values())
    for (sku, wh, day), qty in list(transit.items())[::97]:
        expected = sum(p[7] for p in pos if p[2] == sku and p[3] == wh and p[4] <= day and (p[6] is None or day < p[6]))
        assert qty == expected


def test_one_day_holding_most_orders_is_served_in_order(spark):
    rows = _random_rows(seed=13, n_skus=40)
    # Made-up hot key and day: many small orders with clustered ids, and two far apart.
    hot = [*range(900_000, 900_400), 5_000_000_000, 5_000_000_001]
    rows["sales_orders"] += [order(i, 1, 100, D(2026, 6, 1), 1 + i % 3) for i in hot]
    rows["purchase_orders"].append(po(99_999, 1, 10, D(2026, 5, 1), D(2026, 5, 8), D(2026, 6, 1), 500, 450))
    fills, _, _ = _simulate(rows)
    got = {r.order_id: r.fulfilled_qty for r in jobs.allocate_orders(spark, write_tables(spark, rows)).collect()}
    assert all(got[k] == v for k, v in fills.items())
