"""Data-quality reports over the raw tables: dangling references and repeated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Foreign keys among the raw tables: (child table, column, parent table, column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("sales_orders", "sku_id", "products", "sku_id"),
    ("purchase_orders", "sku_id", "products", "sku_id"),
    ("opening_stock", "sku_id", "products", "sku_id"),
    ("physical_counts", "sku_id", "products", "sku_id"),
    ("calendar_jitter", "sku_id", "products", "sku_id"),
    ("stores", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("opening_stock", "warehouse_id", "warehouses", "warehouse_id"),
    ("physical_counts", "warehouse_id", "warehouses", "warehouse_id"),
    ("sales_orders", "store_id", "stores", "store_id"),
    ("dispatches", "order_id", "sales_orders", "order_id"),
    ("dispatches", "carrier_id", "carriers", "carrier_id"),
)


def dangling_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: child rows, null references, dangling rows and distinct dangling values.

    The child is first reduced to one row per referenced value with its row
    count (a partial aggregate), so the join against the parent's keys moves
    one row per distinct value, not one per child row.
    """
    parts = []
    for child, ccol, parent, pcol in references:
        values = tables[child].groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
        keys = tables[parent].select(F.col(pcol).alias("_v")).distinct().withColumn("_found", F.lit(True))
        joined = values.join(keys, "_v", "left")
        dangling = F.col("_v").isNotNull() & F.col("_found").isNull()
        parts.append(
            joined.agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.sum(F.when(F.col("_v").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_refs"),
                F.sum(F.when(dangling, F.col("_rows")).otherwise(0)).cast("long").alias("dangling_rows"),
                F.count_if(dangling).alias("dangling_values"),
            ).select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("null_refs", F.lit(0)).cast("long").alias("null_refs"),
                F.coalesce("dangling_rows", F.lit(0)).cast("long").alias("dangling_rows"),
                "dangling_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated copies, first-column values and conflicting keys of one table."""
    first = df.columns[0]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(first).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_variants").cast("long").alias("distinct_rows"),
        F.count_if(F.col(first).isNotNull()).alias("first_column_values"),
        F.count_if(F.col(first).isNotNull() & (F.col("_variants") > 1)).alias("conflicting_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_copies"),
        "first_column_values",
        "conflicting_keys",
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(n, df) for n, df in tables.items()])
