"""Writing result tables to the shared output folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import output_dir


def table_location(spark: SparkSession, *parts: str) -> str:
    return output_dir(spark, "/".join(parts))


@contextmanager
def open_months(spark: SparkSession) -> Iterator[None]:
    """Lets a task keep the files of all months of a year open, instead of sorting its rows by month before it writes."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "12")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the written table.

    Reading the written files back cuts the lineage: later steps start from
    the stored rows instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back.

    Unlike a cached table, a staged one is never mistaken for the same plan
    over newer input files, and it outlives a lost executor.  Staged folders
    lie below ``staging`` in the output folder and may be deleted when no job
    runs.
    """
    path = table_location(df.sparkSession, "staging", f"{name}-{uuid.uuid4().hex}")
    return write_table(df, path, partition_by, compression="zstd")
