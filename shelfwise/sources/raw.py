"""Declared schemas of the raw input tables and a reader that applies them.

Every raw table is read with its declared schema, so a file with a missing or
retyped column fails at scan time instead of producing plausible wrong
numbers, and Parquet scans prune to the columns each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, DT, I, TS, B = (
    T.LongType(),
    T.DoubleType(),
    T.StringType(),
    T.DateType(),
    T.IntegerType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", L), ("supplier_name", S), ("region", S),
        ("reliability_score", D), ("promised_lead_time_days", L),
    ),
    "warehouses": _schema(
        ("warehouse_id", L), ("warehouse_name", S), ("region", S), ("capacity_units", L),
    ),
    "stores": _schema(("store_id", L), ("store_name", S), ("region", S), ("warehouse_id", L)),
    "carriers": _schema(("carrier_id", L), ("carrier_name", S), ("on_time_reliability", D)),
    "products": _schema(
        ("sku_id", L), ("sku_name", S), ("category", S), ("supplier_id", L),
        ("unit_cost", D), ("weight_kg", D), ("abc_curve", S),
    ),
    "calendar_jitter": _schema(("sku_id", L), ("slot", I), ("jitter_days", I)),
    "sales_orders": _schema(
        ("order_id", L), ("sku_id", L), ("store_id", L), ("order_date", DT),
        ("requested_qty", L), ("sla_days", I), ("delivery_lag_days", I),
        ("loaded_at", TS), ("note", S),
    ),
    "purchase_orders": _schema(
        ("po_id", L), ("supplier_id", L), ("sku_id", L), ("warehouse_id", L),
        ("order_date", DT), ("promised_date", DT), ("received_date", DT),
        ("ordered_qty", L), ("received_qty", L),
    ),
    "opening_stock": _schema(
        ("sku_id", L), ("warehouse_id", L), ("opening_stock", L), ("as_of_date", DT),
    ),
    "physical_counts": _schema(
        ("count_id", L), ("count_date", DT), ("sku_id", L), ("warehouse_id", L),
        ("counted_qty", L), ("theoretical_qty_at_count", L), ("count_type", S),
    ),
    "dispatches": _schema(
        ("order_id", L), ("carrier_id", L), ("distance_km", D), ("handling_days", I),
        ("base_delay_days", I), ("early_days", I),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class RawTables:
    """Lazy access to the raw tables of one folder; each is scanned when a plan uses it."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.tables_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
