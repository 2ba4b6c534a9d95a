"""A scheduled run: build, then export and load, never loading after a failed build.

Every stage replaces its outputs, so a run restarted after a stop, or run
twice, ends with the same tables and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.build import build_inventory_tables, built_tables
from shelfwise.plans.csv_io import export_csv, load_csv_directory


def build_then_load(spark: SparkSession, tables_dir: str, run_dir: str, namespace: str = "raw") -> DataFrame:
    build_dir, csv_dir, warehouse = f"{run_dir}/build", f"{run_dir}/csv", f"{run_dir}/warehouse"
    build_report = build_inventory_tables(spark, tables_dir, build_dir)
    built = {r.table_name: r.row_count for r in build_report.collect()}
    export_csv(built_tables(spark, build_dir), csv_dir)
    load_report = load_csv_directory(spark, csv_dir, warehouse, namespace)
    loaded = {r.table_name: r.row_count for r in load_report.collect()}
    mismatched = {t for t in built if loaded.get(t) != built[t]}
    if mismatched:
        raise RuntimeError(f"loaded row counts differ from the build for: {sorted(mismatched)}")
    rows = [("build", t, n) for t, n in built.items()] + [("load", t, n) for t, n in loaded.items()]
    return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")
