"""The stock ledger built in monthly batches that resume after a stop.

Each batch covers one calendar month.  It starts every stock key from the
closing stock of the previous batch (the opening stock before the first
month), uses only that month's receipts and orders, and writes its ledger
rows and closing stock into month partitions, replacing them if the month is
redone.  A progress table records finished months with a digest of the input
they used; a restarted run skips them, so no month is counted twice.  If the
input of a finished month has changed since, by late orders or other tables, the
run starts again from that month.  Because allocation only carries the book
stock from day to day, chaining months this way gives exactly the ledger of
a single run over the year.

The validated orders and POs are staged partitioned by month, so each batch
reads only its own month's files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.horizon import Horizon
from shelfwise.operators import ledger
from shelfwise.plans.model import LEDGER_COLUMNS, InventoryModel
from shelfwise.plans.storage import stage_table

KEY = ["sku_id", "warehouse_id"]


def month_batches(horizon: Horizon) -> list[Horizon]:
    out, m = [], dt.date(horizon.start.year, horizon.start.month, 1)
    while m <= horizon.end:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append(Horizon(max(m, horizon.start), min(nxt - dt.timedelta(days=1), horizon.end)))
        m = nxt
    return out


def month_of(batch: Horizon) -> dt.date:
    return batch.start.replace(day=1)


def _finished(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """Digest of the input by finished month."""
    try:
        done = spark.read.parquet(f"{folder}/_progress").select("month", "digest").collect()
        return {r.month: r.digest for r in done}
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def _digest(df: DataFrame) -> Column:
    """An order-independent digest of all rows, as an aggregate."""
    rows = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return F.concat_ws("/", F.count(F.lit(1)), F.coalesce(F.sum(rows), F.lit(0)))


def _month_digests(orders: DataFrame, pos: DataFrame) -> dict[dt.date, str]:
    """Digest of each month's orders and receipts."""
    out: dict[dt.date, str] = {}
    for df in (orders, pos):
        for month, digest in df.groupBy("month").agg(_digest(df)).collect():
            out[month] = f"{out.get(month, '')} {digest}"
    return out


def incremental_stock_ledger(
    spark: SparkSession, tables_dir: str, folder: str, horizon: Horizon, stop_after: int | None = None
) -> DataFrame:
    """Run the unfinished monthly batches and return the merged ledger table.

    ``stop_after`` ends the run after that many batches of this call, as a
    stop between batches would; calling again resumes with the next month.
    """
    model = InventoryModel(spark, tables_dir, horizon, staged=True)
    orders = stage_table(
        model.valid_orders.select(*KEY, "order_id", "order_date", "requested_qty").withColumn("month", month_start("order_date")),
        "monthly_orders",
        ["month"],
    )
    pos = stage_table(
        model.valid_pos.select(*KEY, "po_id", "order_date", "received_date", "ordered_qty", "received_qty").withColumn(
            "month", month_start("received_date")
        ),
        "monthly_pos",
        ["month"],
    )
    keys = stage_table(model.keys.select(*KEY), "keys")
    # Every month has a row for every key, and starts from the opening stock in the end.
    common = " ".join(df.agg(_digest(df)).first()[0] for df in (keys, model.opening))
    digests = _month_digests(orders, pos)
    done = _finished(spark, folder)
    ran = 0
    current = True
    previous: dt.date | None = None
    for batch in month_batches(horizon):
        digest = f"{common}{digests.get(month_of(batch), '')}"
        current = current and done.get(batch.start) == digest
        if current:
            previous = batch.start
            continue
        if stop_after is not None and ran >= stop_after:
            break
        if previous is None:
            opening = model.opening
        else:
            opening = spark.read.parquet(f"{folder}/closing/batch_start={previous.isoformat()}")
        month = F.lit(month_of(batch))
        rows = ledger.daily_positions(
            keys,
            orders.filter(F.col("month") == month),
            pos.filter(F.col("month") == month),
            opening,
            batch,
        ).select(*LEDGER_COLUMNS)
        part = f"batch_start={batch.start.isoformat()}"
        rows.write.mode("overwrite").parquet(f"{folder}/ledger/{part}")
        spark.read.parquet(f"{folder}/ledger/{part}").filter(F.col("snapshot_date") == F.lit(batch.end)).select(
            *KEY, F.col("theoretical_stock").alias("opening_stock")
        ).write.mode("overwrite").parquet(f"{folder}/closing/{part}")
        spark.createDataFrame([(batch.start, digest)], "month date, digest string").write.mode("overwrite").parquet(
            f"{folder}/_progress/{part}"
        )
        previous = batch.start
        ran += 1
    return spark.read.parquet(f"{folder}/ledger").select(*LEDGER_COLUMNS)
