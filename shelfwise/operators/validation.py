"""Checks on raw order and purchase-order rows.

Every distinct row gets a status: the first check it fails, or ``valid``.
Master tables (products, stores, warehouses) have unique ids, so lookups
against them are plain left joins that Spark may broadcast after checking
their size.
Valid rows feed the ledger; the rest go to a quarantine table with their
status, so that no input row is silently dropped.  Exact repeats collapse to
one row; rows that share an id are promised to be copies, so de-duplication is
a hash aggregate on the id (one shuffle with map-side partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("bad_qty", "unknown_sku", "unknown_store", "no_warehouse", "valid")
PO_STATUSES = ("bad_qty", "unknown_sku", "unknown_warehouse", "received_before_order", "valid")
# Tasks that hold the order ids of one input split between them.
PARTITIONS_PER_SPLIT = 8


def store_locations(stores: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stores with their warehouse, and whether that warehouse exists."""
    wh = warehouses.select("warehouse_id", F.lit(True).alias("_wh_known"))
    return (
        stores.select("store_id", F.col("warehouse_id").alias("store_warehouse_id"), F.col("region").alias("store_region"))
        .join(wh, F.col("store_warehouse_id") == wh.warehouse_id, "left")
        .select(
            "store_id",
            "store_warehouse_id",
            "store_region",
            F.lit(True).alias("store_known"),
            F.coalesce("_wh_known", F.lit(False)).alias("warehouse_known"),
        )
    )


def validate_sales_orders(
    sales_orders: DataFrame, products: DataFrame, stores: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """One row per distinct ``order_id`` with every raw column, ``warehouse_id`` and ``status``.

    ``status`` is the first failing check of: ``bad_qty`` (quantity null or
    not positive), ``unknown_sku``, ``unknown_store`` (null or not in stores),
    ``no_warehouse`` (the store's warehouse null or unknown); else ``valid``.
    ``warehouse_id`` is the store's warehouse for valid rows, else null.
    ``store_warehouse_id`` keeps the store's stored warehouse whatever the status.
    """
    skus = products.select("sku_id", F.lit(True).alias("_sku_known"))
    # Order ids are nearly unique, so a map-side partial aggregate would not
    # shrink anything: shuffle by id first and de-duplicate after the exchange.
    # A task holds all ids of its partition, far larger than their shuffled form,
    # so the number of partitions follows the input and adaptive execution merges none.
    partitions = PARTITIONS_PER_SPLIT * max(sales_orders.rdd.getNumPartitions(), 1)
    orders = sales_orders.repartition(partitions, "order_id").dropDuplicates(["order_id"])
    locs = store_locations(stores, warehouses)
    joined = orders.join(skus, "sku_id", "left").join(locs, "store_id", "left")
    status = (
        F.when(F.col("requested_qty").isNull() | (F.col("requested_qty") <= 0), "bad_qty")
        .when(F.col("_sku_known").isNull(), "unknown_sku")
        .when(F.col("store_id").isNull() | F.col("store_known").isNull(), "unknown_store")
        .when(F.col("store_warehouse_id").isNull() | ~F.col("warehouse_known"), "no_warehouse")
        .otherwise("valid")
    )
    return joined.select(
        *[c for c in sales_orders.columns],
        F.when(status == "valid", F.col("store_warehouse_id")).alias("warehouse_id"),
        "store_warehouse_id",
        "store_region",
        status.alias("status"),
    )


def valid_orders(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == "valid")


def validate_purchase_orders(purchase_orders: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row per distinct ``po_id`` with every raw column and ``status``.

    ``status`` is the first failing check of: ``bad_qty`` (ordered quantity
    not positive, or a negative received quantity), ``unknown_sku``,
    ``unknown_warehouse``, ``received_before_order``; else ``valid``.  An open
    PO (no receipt yet) is valid; a null supplier does not invalidate it.
    """
    skus = products.select("sku_id", F.lit(True).alias("_sku_known"))
    wh = warehouses.select("warehouse_id", F.lit(True).alias("_wh_known"))
    pos = purchase_orders.dropDuplicates(["po_id"])
    joined = pos.join(skus, "sku_id", "left").join(wh, "warehouse_id", "left")
    status = (
        F.when(
            F.col("ordered_qty").isNull() | (F.col("ordered_qty") <= 0) | (F.col("received_qty") < 0),
            "bad_qty",
        )
        .when(F.col("_sku_known").isNull(), "unknown_sku")
        .when(F.col("_wh_known").isNull(), "unknown_warehouse")
        .when(F.col("received_date") < F.col("order_date"), "received_before_order")
        .otherwise("valid")
    )
    return joined.select(*purchase_orders.columns, status.alias("status"))


def valid_purchase_orders(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == "valid")


def dedupe_opening_stock(opening_stock: DataFrame) -> DataFrame:
    """One opening balance per stock key (repeated rows are copies)."""
    return opening_stock.groupBy("sku_id", "warehouse_id").agg(F.max("opening_stock").alias("opening_stock"))
