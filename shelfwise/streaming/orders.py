"""Streaming intake, demand and allocation of sales order lines.

The order lines are read as a file stream with the declared schema.  Each
job runs until the input available at start is processed
(``Trigger.AvailableNow``) and keeps its progress in a checkpoint folder, so a
stopped run resumes where it stopped and a second run over the same input
changes nothing.  Sinks write one folder per micro-batch and replace that
folder if a batch is replayed after a failure, which makes every batch
exactly-once.  Readers take the union of the batch folders, or, for daily
demand, each bucket of keys as the latest batch that changed it left it.

Re-sent copies of an order line are dropped with streaming de-duplication on
``order_id``.  Because a copy may arrive at any time, the de-duplication state
keeps every order id seen; the jobs use the RocksDB state store, which keeps
that state on local disk with checkpointed snapshots rather than in the JVM
heap.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.horizon import Horizon
from shelfwise.operators.ledger import fill_orders
from shelfwise.operators.validation import (
    dedupe_opening_stock,
    store_locations,
    valid_purchase_orders,
    validate_purchase_orders,
)
from shelfwise.plans.buckets import BucketTable, UpsertLog
from shelfwise.plans.storage import stage_table, write_table
from shelfwise.sources.raw import RAW_SCHEMAS, read_raw

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def order_stream(spark: SparkSession, tables_dir: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Sales order lines as a stream.

    The input is every Parquet file or folder of ``tables_dir`` whose name
    starts with ``sales_orders``; files added later are picked up by the next
    run, oldest first.  A folder without any is an error.
    """
    path = f"{tables_dir.rstrip('/')}/sales_orders*.parquet"
    spark.read.schema(RAW_SCHEMAS["sales_orders"]).parquet(path)
    return (
        spark.readStream.schema(RAW_SCHEMAS["sales_orders"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def input_folder(folder: str, tables_dir: str) -> str:
    """Where the stream over ``tables_dir`` keeps its progress and results, apart from those over other inputs."""
    return f"{folder}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def checked_stream(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    """De-duplicated order lines with the store's warehouse and a validation status.

    Checks are stream-static joins against the master tables: the first
    failing check of bad quantity, unknown SKU, unknown store, or a store
    without a known warehouse; else ``valid``.
    """
    products = read_raw(spark, tables_dir, "products").select("sku_id", F.lit(True).alias("_sku_known"))
    locs = store_locations(read_raw(spark, tables_dir, "stores"), read_raw(spark, tables_dir, "warehouses"))
    unique = lines.dropDuplicates(["order_id"])
    joined = unique.join(products, "sku_id", "left").join(locs, "store_id", "left")
    status = (
        F.when(F.col("requested_qty").isNull() | (F.col("requested_qty") <= 0), "bad_qty")
        .when(F.col("_sku_known").isNull(), "unknown_sku")
        .when(F.col("store_id").isNull() | F.col("store_known").isNull(), "unknown_store")
        .when(F.col("store_warehouse_id").isNull() | ~F.col("warehouse_known"), "no_warehouse")
        .otherwise("valid")
    )
    return joined.select(
        *RAW_SCHEMAS["sales_orders"].fieldNames(),
        F.when(status == "valid", F.col("store_warehouse_id")).alias("warehouse_id"),
        status.alias("status"),
    )


def _split_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("status") == "valid").drop("status").write.mode("overwrite").parquet(
            f"{folder}/clean/batch={batch_id}"
        )
        batch.filter(F.col("status") != "valid").write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}"
        )
        batch.unpersist()

    return write


def _run(query_df: DataFrame, folder: str, writer, mode: str = "append") -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def order_intake(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run the intake stream; return the final clean and quarantine tables."""
    _use_rocksdb(spark)
    folder = input_folder(folder, tables_dir)
    checked = checked_stream(spark, tables_dir, order_stream(spark, tables_dir))
    _run(checked, folder, _split_writer(folder))
    clean_schema = checked.drop("status").schema
    clean = _read_batches(spark, f"{folder}/clean", clean_schema)
    quarantine = _read_batches(spark, f"{folder}/quarantine", checked.schema)
    return clean.select(*clean_schema.fieldNames()), quarantine.select(*checked.schema.fieldNames())


DEMAND_SCHEMA = "sku_id bigint, warehouse_id bigint, order_date date, order_count bigint, requested_qty bigint"


def daily_demand_stream(spark: SparkSession, tables_dir: str, folder: str, n_buckets: int = 64) -> DataFrame:
    """Keep requested units per stock key and order day current as lines stream in.

    Each micro-batch gets the groups it changed (update mode) and merges them by
    key and day into the result table, whose buckets of other keys stay as they
    are.  Late lines update the day they belong to; no watermark drops them.
    """
    _use_rocksdb(spark)
    folder = input_folder(folder, tables_dir)
    checked = checked_stream(spark, tables_dir, order_stream(spark, tables_dir))
    agg = (
        checked.filter(F.col("status") == "valid")
        .groupBy("sku_id", "warehouse_id", "order_date")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("requested_qty").alias("requested_qty"))
    )
    table = BucketTable(f"{folder}/demand", DEMAND_SCHEMA, ("sku_id", "warehouse_id"), n_buckets)
    log = UpsertLog(table, f"{folder}/demand_log")
    _run(agg, folder, lambda changed, batch: log.upsert(changed, batch, ["sku_id", "warehouse_id", "order_date"]), mode="update")
    return table.read(spark, log.versions(spark))


ALLOCATION_SCHEMA = (
    "order_id bigint, sku_id bigint, warehouse_id bigint, order_date date, loaded_at timestamp, "
    "requested_qty bigint, fulfilled_qty bigint"
)


def supply_by_day(spark: SparkSession, tables_dir: str, horizon: Horizon) -> DataFrame:
    """Opening stock plus valid receipts up to each day on which they grow, per stock key with any supply.

    The opening stock counts from the first day of the horizon.  Days without a
    receipt have no row: they keep the supply of the day before.
    """
    pos = valid_purchase_orders(
        validate_purchase_orders(
            read_raw(spark, tables_dir, "purchase_orders"),
            read_raw(spark, tables_dir, "products"),
            read_raw(spark, tables_dir, "warehouses"),
        )
    )
    opening = dedupe_opening_stock(read_raw(spark, tables_dir, "opening_stock"))
    key = ["sku_id", "warehouse_id"]
    gained = pos.filter(horizon.contains("received_date")).select(
        *key, F.col("received_date").alias("order_date"), F.coalesce("received_qty", F.lit(0)).alias("units")
    )
    gained = gained.unionByName(opening.select(*key, horizon.start_lit().alias("order_date"), F.col("opening_stock").alias("units")))
    run = Window.partitionBy(*key).orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        gained.groupBy(*key, "order_date")
        .agg(F.sum("units").alias("units"))
        .select(*key, "order_date", F.sum("units").over(run).cast("long").alias("supply"))
    )


def serve_arrivals(orders: DataFrame, supply: DataFrame, given: DataFrame, horizon: Horizon) -> DataFrame:
    """``orders`` that arrived together, with ``fulfilled_qty``, from the stock that earlier arrivals left.

    ``supply`` holds each stock key's opening stock and receipts up to each day
    (a day without a row has those of the latest day before it), ``given`` the
    units handed out to it before.  Orders are served by order date, then
    ``order_id``.  What a key lost up to a day is the largest excess of demand
    over the stock left, up to that day; so only daily totals pass through a
    window, and ``fill_orders`` shares out the days that run short.
    """
    key = ["sku_id", "warehouse_id"]
    demand = orders.filter(horizon.contains("order_date")).select(
        *key, "order_date", "requested_qty", F.lit(1).alias("n"), F.lit(None).cast("long").alias("supply")
    )
    # Supply joins the orders as further rows, so that it is never sent whole to every task.
    levels = supply.select(*key, "order_date", F.lit(0).alias("requested_qty"), F.lit(0).alias("n"), "supply")
    days = (
        demand.unionByName(levels)
        .groupBy(*key, "order_date")
        .agg(F.sum("n").alias("order_count"), F.sum("requested_qty").alias("requested_qty"), F.max("supply").alias("supply"))
    )
    by_day = Window.partitionBy(*key).orderBy("order_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("supply", F.last("supply", ignorenulls=True).over(so_far)).filter("order_count > 0")
    left = F.coalesce("supply", F.lit(0)) - F.coalesce("given_qty", F.lit(0))
    left = days.join(given, key, "left").withColumn("left", F.greatest(left, F.lit(0)))
    asked = left.withColumn("asked", F.sum("requested_qty").over(so_far))
    lost = asked.withColumn("lost", F.greatest(F.max(F.col("asked") - F.col("left")).over(so_far), F.lit(0)))
    lost = lost.withColumn("lost_before", F.lag("lost", 1, 0).over(by_day))
    taken_before = F.col("asked") - F.col("requested_qty") - F.col("lost_before")
    positions = lost.select(
        *key,
        F.col("order_date").alias("snapshot_date"),
        "order_count",
        "requested_qty",
        (F.col("requested_qty") - F.col("lost") + F.col("lost_before")).alias("fulfilled_qty"),
        (F.col("left") - taken_before).alias("available_qty"),
    )
    return fill_orders(orders, positions, horizon)


def allocation_stream(spark: SparkSession, tables_dir: str, folder: str, horizon: Horizon) -> DataFrame:
    """Allocate stock to valid orders as they arrive, emitting each order's fill in its micro-batch.

    A table kept by stock key holds the units already given out.  An arriving
    order may take the key's opening stock plus the receipts up to its order
    date, less what earlier micro-batches and earlier orders of its own took;
    orders dated outside the horizon get nothing.  A late order can thus find
    stock taken by orders dated after it, which the batch allocation by order
    date refines once all lines are in.
    """
    _use_rocksdb(spark)
    folder = input_folder(folder, tables_dir)
    checked = checked_stream(spark, tables_dir, order_stream(spark, tables_dir))
    valid = checked.filter(F.col("status") == "valid").select(
        "order_id", "sku_id", "warehouse_id", "order_date", "loaded_at", "requested_qty"
    )
    supply = stage_table(supply_by_day(spark, tables_dir, horizon), "supply")
    key = ["sku_id", "warehouse_id"]
    balances = BucketTable(f"{folder}/given", "sku_id bigint, warehouse_id bigint, given_qty bigint", tuple(key), 64)
    log = UpsertLog(balances, f"{folder}/given_log")

    def serve(arrived: DataFrame, batch: int) -> None:
        arrived = arrived.persist()
        # A repeated batch starts from the balances before it, whatever it had written.
        given = balances.read(arrived.sparkSession, log.versions(arrived.sparkSession, before=batch))
        fills = write_table(serve_arrivals(arrived, supply, given, horizon), f"{folder}/fills/batch={batch}")
        arrived.unpersist()
        taken = fills.filter("fulfilled_qty > 0").select(*key, F.col("fulfilled_qty").alias("given_qty"))
        known = given.join(taken.select(*key).distinct(), key, "left_semi")
        log.upsert(taken.unionByName(known).groupBy(*key).agg(F.sum("given_qty").alias("given_qty")), batch, key)

    _run(valid, folder, serve)
    return _read_batches(spark, f"{folder}/fills", ALLOCATION_SCHEMA + ", batch int").drop("batch")
