"""Tracing, ageing, causes of lost sales, corrected and restated ledgers against unit-by-unit replays in Python.

The stock keys, orders, receipts and counts are made up for the tests; see ``_random_rows``.
"""

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from shelfwise import jobs
from shelfwise.functions.ids import earlier_total
from shelfwise.operators import supply

from tests.tables import D, base_rows, order, po, write_tables
from tests.test_allocation_properties import _random_rows

DAYS = [D(2026, 1, 1) + dt.timedelta(days=i) for i in range(365)]


@pytest.fixture(scope="module")
def raw():
    """Random rows in which some order lines load weeks late and some keys are counted."""
    rnd = random.Random(77)
    rows = _random_rows(5, n_skus=40)
    late = {}
    for o in rows["sales_orders"]:
        days = late.setdefault(o[0], rnd.choice([0, 0, 0, 3, 20, 60]))
        loaded = dt.datetime(o[3].year, o[3].month, o[3].day, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)
        late[o[0], "row"] = (*o[:7], loaded, None)
    rows["sales_orders"] = [late[o[0], "row"] for o in rows["sales_orders"]]
    rows["physical_counts"] = [
        (i, DAYS[rnd.randrange(365)], rnd.randint(1, 42), rnd.choice([10, 20]), rnd.choice([None, *range(9)]),
         rnd.choice([None, *range(12)]), "daily")
        for i in range(900)
    ]
    return rows


@pytest.fixture(scope="module")
def folder(spark, raw):
    return write_tables(spark, raw)


@pytest.fixture(scope="module")
def keys(raw):
    """By stock key: opening stock, receipts and orders of each day, in the order in which they count."""
    keys = defaultdict(lambda: {"open": 0, "pos": defaultdict(list), "orders": defaultdict(list), "all_pos": []})
    for p in sorted(set(raw["purchase_orders"]), key=lambda p: p[0]):
        keys[p[2], p[3]]["all_pos"].append(p)
        keys[p[2], p[3]]["pos"][p[6]].append(p)
    for o in sorted(set(raw["sales_orders"])):
        keys[o[1], 10 if o[2] == 100 else 20]["orders"][o[3]].append(o)
    for sku, wh, units, _ in raw["opening_stock"]:
        if (sku, wh) in keys:
            keys[sku, wh]["open"] = units
    return dict(keys)


def replay(key, corrections=(), known_before=None):
    """Yields day, stock, and (order, filled) pairs of one key."""
    stock = key["open"]
    for day in DAYS:
        stock += sum(p[8] or 0 for p in key["pos"].get(day, []))
        fills = []
        for o in key["orders"].get(day, []):
            if known_before is None or o[7] < known_before:
                got = min(o[4], max(stock, 0))
                stock -= got
                fills.append((o, got))
        if day in corrections:
            stock = max(0, stock + corrections[day])
        yield day, stock, fills


def test_counts_correct_later_stock(spark, raw, folder, keys):
    corrections = defaultdict(dict)
    for _, day, sku, wh, counted, book, _ in sorted(raw["physical_counts"]):
        if counted is not None and book is not None:
            corrections[sku, wh][day] = counted - book
    expected = {
        (*k, day, sum(f for _, f in fills), corrections[k].get(day), stock)
        for k, key in keys.items() for day, stock, fills in replay(key, corrections[k])
    }
    assert set(map(tuple, jobs.count_corrected_ledger(spark, folder).collect())) == expected


def test_receipts_reach_the_orders_they_filled(spark, folder, keys):
    expected = Counter()
    for k, key in keys.items():
        units = deque([None] * max(key["open"], 0))
        owed = max(-key["open"], 0)
        for day, _, fills in replay(key):
            for p in key["pos"].get(day, []):
                swallowed = min(owed, p[8] or 0)
                owed -= swallowed
                units.extend([p] * ((p[8] or 0) - swallowed))
            for o, got in fills:
                for _ in range(got):
                    p = units.popleft()
                    if p:
                        expected[p[0], o[0], *k, p[1], o[2]] += 1
    found = jobs.trace_receipts_to_orders(spark, folder).collect()
    assert {tuple(r)[:-1]: r.units for r in found} == dict(expected) and len(found) == len(expected)


def test_recall_example(spark):
    rows = base_rows()
    rows["opening_stock"] = [(1, 10, 5, D(2025, 12, 31))]
    rows["purchase_orders"] = [po(i, 1, 10, D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 2), 10, 10) for i in (1, 2)]
    rows["sales_orders"] = [order(11, 1, 100, D(2026, 1, 3), 8), order(12, 1, 100, D(2026, 1, 3), 9)]
    found = jobs.trace_receipts_to_orders(spark, write_tables(spark, rows)).collect()
    assert sorted((r.po_id, r.order_id, r.units) for r in found) == [(1, 11, 3), (1, 12, 7), (2, 12, 2)]


def test_only_days_with_several_deliveries_have_their_orders_cut_up(spark, monkeypatch):
    rows = base_rows()
    rows["opening_stock"] = [(1, 10, 5, D(2025, 12, 31))]
    rows["purchase_orders"] = [po(1, 1, 10, D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 2), 10, 10)]
    rows["sales_orders"] = [order(11, 1, 100, D(2026, 1, 3), 8)] + [order(i, 1, 100, D(2026, 1, 4), 2) for i in (12, 13, 14)]
    totalled = []

    def counted(df, *args):
        totalled.append({r.order_id for r in df.collect()} if "order_id" in df.columns else set())
        return earlier_total(df, *args)

    monkeypatch.setattr(supply, "earlier_total", counted)
    found = jobs.trace_receipts_to_orders(spark, write_tables(spark, rows)).collect()
    assert sorted((r.po_id, r.order_id, r.units) for r in found) == [(1, 11, 3), (1, 12, 2), (1, 13, 2), (1, 14, 2)]
    assert totalled == [{11}, set()]


def test_age_of_the_units_left(spark, folder, keys):
    expected = {}
    for k, key in keys.items():
        *_, (_, closing, _) = replay(key)
        arrived = [D(2025, 12, 31)] * 200 + [d for d in DAYS for p in key["pos"].get(d, []) for _ in range(p[8] or 0)]
        left = arrived[-closing:] if closing > 0 else []
        if left:
            expected[k] = (closing, left[0], pytest.approx(sum((DAYS[-1] - d).days for d in left) / closing))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.stock_age(spark, folder).collect()}
    assert found == expected and len(found) > 20


def test_causes_of_lost_sales(spark, folder, keys):
    expected = Counter()
    for (_, wh), key in keys.items():
        for day, _, fills in replay(key):
            lost = sum(o[4] - f for o, f in fills)
            if lost:
                open_pos = [p for p in key["all_pos"] if p[4] <= day and (p[6] is None or p[6] > day)]
                done = [p for p in key["all_pos"] if p[6] and DAYS[0] <= p[6] <= day]
                last = [p for p in done if p[6] == max(d[6] for d in done)]
                cause = (
                    "late" if any(p[5] <= day for p in open_pos) else "short" if any((p[8] or 0) < p[7] for p in last)
                    else "not_due" if open_pos else "none_open"
                )
                expected[wh, day.replace(day=1), cause, "days"] += 1
                expected[wh, day.replace(day=1), cause, "units"] += lost
    found = Counter()
    for r in jobs.lost_sales_causes(spark, folder).collect():
        found[r.warehouse_id, r.month, r.cause, "days"] += r.key_days
        found[r.warehouse_id, r.month, r.cause, "units"] += r.lost_units
    assert found == expected and {c[2] for c in found} == {"late", "short", "not_due", "none_open"}


def test_months_as_known_at_their_close(spark, folder, keys):
    expected = Counter()
    for month in range(1, 13):
        close = dt.datetime(2026 + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        for (_, wh), key in keys.items():
            for name, known in (("closed", close), ("final", None)):
                for day, stock, fills in replay(key, known_before=known):
                    if day.month == month:
                        expected[wh, month, name, "filled"] += sum(f for _, f in fills)
                        expected[wh, month, name, "asked"] += sum(o[4] for o, _ in fills)
                        last = stock
                expected[wh, month, name, "stock"] += last
    found = jobs.month_close_restatement(spark, folder).collect()
    assert len(found) == 24 and any(r.late_units for r in found)
    for r in found:
        for name in ("closed", "final"):
            own = r.warehouse_id, r.month.month, name
            assert (r[f"{name}_filled"], r[f"{name}_stock"]) == (expected[*own, "filled"], expected[*own, "stock"])
        asked = [expected[r.warehouse_id, r.month.month, name, "asked"] for name in ("final", "closed")]
        assert r.late_units == asked[0] - asked[1]


def test_sorted_export_and_its_index(spark, folder):
    index = jobs.export_sorted_tables(spark, folder).collect()
    outputs = spark.conf.get("spark.shelfwise.outputDir")
    for name, columns in (("sales_orders", ["order_date", "order_id"]), ("inventory_snapshots", ["sku_id", "warehouse_id", "snapshot_date"])):
        files = sorted(spark.read.text(f"{outputs}/sorted/{name}.csv").inputFiles())
        lines = [r for f in files for r in spark.read.csv(f, header=True, inferSchema=True).select(*columns).collect()]
        assert lines == sorted(lines)
        line = 1
        for r in sorted((r for r in index if r.table_name == name), key=lambda r: r.first_line):
            assert r.first_line == line
            assert {str(x[0]) for x in lines[line - 1 : line - 1 + r.line_count]} == {r.sort_value}
            line += r.line_count
        assert line == len(lines) + 1
