"""Small raw tables built inside the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shelfwise.sources.raw import RAW_SCHEMAS

D = dt.date


def base_rows() -> dict[str, list[tuple]]:
    return {
        "suppliers": [(1, "Sup One", "South", 0.9, 10), (2, "SUP TWO ", None, 1.2, 5)],
        "warehouses": [(10, "Alpha", "South", 1000), (20, "Beta", "North", 50)],
        "stores": [(100, "Store A", "South", 10), (200, "Store B ", "North", 20), (300, "Store C", "North", None)],
        "carriers": [(7, "Carrier X", 0.95)],
        "products": [
            (1, "lumor lente 20un", "Óptica", 1, 2.5, 1.0, "A"),
            (2, "widget", "Tools ", 2, None, 2.0, " b"),
            (3, "gadget", "tools", 1, 10.0, 3.0, "C"),
        ],
        "calendar_jitter": [],
        "sales_orders": [],
        "purchase_orders": [],
        "opening_stock": [],
        "physical_counts": [],
        "dispatches": [],
    }


def write_tables(spark, rows: dict[str, list[tuple]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def order(order_id, sku, store, day, qty, sla=3, lag=2, loaded=None, note=None):
    loaded = loaded or dt.datetime(day.year, day.month, day.day, 12, 0, tzinfo=dt.timezone.utc)
    return (order_id, sku, store, day, qty, sla, lag, loaded, note)


def po(po_id, sku, wh, ordered, promised, received, qty, rqty, supplier=1):
    return (po_id, supplier, sku, wh, ordered, promised, received, qty, rqty)
