"""Connected components of a graph too large for one machine, by alternating large-star and small-star steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.storage import table_location, write_table

#: Folders that ``discard_stored`` may delete.
MADE: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared output location, and read back: later steps start from its rows."""
    path = table_location(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    MADE.append(path)
    return write_table(df, path)


def keep_stored() -> None:
    """Leave what ``stored`` has made so far in place, for results that may still read it."""
    MADE.clear()


def discard_stored(spark: SparkSession) -> None:
    """Delete the folders that ``stored`` has made since ``keep_stored``; no result that reads them may be pending."""
    while MADE:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(MADE.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select("b", "least").toDF("a", "b").union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that ``edges`` (``a``, ``b``) links.

    A root itself has no row.  Each round moves only edges and minima; rounds
    grow with the logarithm of the longest chain, and each is stored, so a lost
    executor costs one round at most.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)).where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
