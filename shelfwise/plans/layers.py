"""Publishing results in layers: staging and intermediate as views, marts as tables.

Each layer has its own namespace.  The raw input tables are registered as
external catalog tables over their Parquet files; staging views clean them
(repeats collapsed, text trimmed), intermediate views join staging views into
reusable building blocks, and marts are materialised tables written from the
jobs of this library.  Views are SQL over catalog tables, so they stay valid
across sessions that share the catalog.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.raw import RAW_SCHEMAS, RAW_TABLES, table_path


def without_repeats(table: str, *key: str) -> str:
    """SQL for one row per ``key``, as rows that share it are copies; a reader only moves the columns that it uses."""
    columns = [c if c in key else f"any_value({c}) AS {c}" for c in RAW_SCHEMAS[table].names]
    return f"SELECT {', '.join(columns)} FROM {{raw}}.{table} GROUP BY {', '.join(key)}"


STAGING_VIEWS = {
    "stg_sales_orders": without_repeats("sales_orders", "order_id"),
    "stg_purchase_orders": without_repeats("purchase_orders", "po_id"),
    "stg_opening_stock": without_repeats("opening_stock", "sku_id", "warehouse_id"),
    "stg_dispatches": without_repeats("dispatches", "order_id"),
    "stg_products": (
        "SELECT sku_id, trim(sku_name) AS sku_name, lower(trim(category)) AS category, supplier_id, unit_cost,"
        " weight_kg, CASE WHEN upper(trim(abc_curve)) IN ('A', 'B', 'C') THEN upper(trim(abc_curve)) END AS abc_curve"
        " FROM {raw}.products"
    ),
    "stg_stores": "SELECT store_id, trim(store_name) AS store_name, region, warehouse_id FROM {raw}.stores",
    "stg_suppliers": (
        "SELECT supplier_id, trim(supplier_name) AS supplier_name, trim(region) AS region, reliability_score,"
        " promised_lead_time_days FROM {raw}.suppliers"
    ),
    "stg_physical_counts": (
        "SELECT count_id, count_date, sku_id, warehouse_id, counted_qty, theoretical_qty_at_count,"
        " lower(trim(count_type)) AS count_type FROM {raw}.physical_counts"
    ),
}

INTERMEDIATE_VIEWS = {
    "int_order_lines": (
        "SELECT o.order_id, o.sku_id, o.store_id, s.warehouse_id, o.order_date, o.requested_qty, o.sla_days,"
        " o.delivery_lag_days FROM {stg}.stg_sales_orders o"
        " JOIN {stg}.stg_stores s ON o.store_id = s.store_id"
        " JOIN {raw}.warehouses w ON s.warehouse_id = w.warehouse_id"
        " JOIN {stg}.stg_products p ON o.sku_id = p.sku_id"
        " WHERE o.requested_qty > 0"
    ),
    "int_daily_receipts": (
        "SELECT sku_id, warehouse_id, received_date, CAST(sum(coalesce(received_qty, 0)) AS BIGINT) AS received_qty,"
        " count(DISTINCT po_id) AS po_count FROM {stg}.stg_purchase_orders"
        " WHERE received_date IS NOT NULL AND ordered_qty > 0 AND coalesce(received_qty, 0) >= 0"
        " AND received_date >= order_date GROUP BY sku_id, warehouse_id, received_date"
    ),
    "int_count_variance": (
        "SELECT count_id, count_date, sku_id, warehouse_id, count_type, counted_qty - theoretical_qty_at_count AS variance"
        " FROM {stg}.stg_physical_counts WHERE counted_qty IS NOT NULL AND theoretical_qty_at_count IS NOT NULL"
    ),
}


def register_raw_tables(spark: SparkSession, tables_dir: str, namespace: str) -> None:
    """External catalog tables over the raw Parquet files (no data is copied)."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    for name in RAW_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{name}` USING parquet LOCATION '{table_path(tables_dir, name)}'"
        )


def publish_views(spark: SparkSession, namespace: str, views: dict[str, str], **names: str) -> list[tuple]:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    out = []
    for view, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{view}` AS {sql.format(**names)}")
        out.append((namespace, view, "view"))
    return out


def publish_marts(spark: SparkSession, namespace: str, marts: dict[str, DataFrame], warehouse_dir: str) -> list[tuple]:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    out = []
    for name, df in marts.items():
        location = posixpath.join(warehouse_dir, namespace, name)
        df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(f"`{namespace}`.`{name}`")
        out.append((namespace, name, "table"))
    return out


def publish_layers(
    spark: SparkSession,
    tables_dir: str,
    marts: dict[str, DataFrame],
    warehouse_dir: str,
    raw: str = "raw_input",
    staging: str = "staging",
    intermediate: str = "intermediate",
    mart: str = "marts",
) -> DataFrame:
    """Publish the three layers and report ``(layer, name, kind, row_count)`` per object."""
    register_raw_tables(spark, tables_dir, raw)
    objects = publish_views(spark, staging, STAGING_VIEWS, raw=f"`{raw}`")
    objects += publish_views(spark, intermediate, INTERMEDIATE_VIEWS, raw=f"`{raw}`", stg=f"`{staging}`")
    objects += publish_marts(spark, mart, marts, warehouse_dir)
    rows = [(ns, name, kind, spark.table(f"`{ns}`.`{name}`").count()) for ns, name, kind in objects]
    return spark.createDataFrame(rows, "layer string, name string, kind string, row_count bigint")
