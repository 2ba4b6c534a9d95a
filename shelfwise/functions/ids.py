"""Gap-free sequential ids, running totals of large groups, and bounded helper tables.

A global ``row_number()`` with no partition runs in one task, and
``monotonically_increasing_id`` leaves gaps.  ``sequential_ids`` instead
range-partitions the rows on the sort key, sorts each partition, counts the
rows of every partition, and adds to each row's position the number of rows in
all earlier partitions.  The table of partition sizes has one row per
partition, so it is small by construction and is broadcast.

The numbered rows are checkpointed to the session's shared checkpoint folder
before the sizes are counted: range boundaries come from a sample of the
input, and without the checkpoint a recomputed input (a lost executor, or the
second branch of the plan) could be cut at different boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.storage import stage_table
from shelfwise.session import ensure_checkpoint_dir


def sequential_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3 ... in ``order_by`` order, without gaps.

    ``order_by`` must be a unique key of ``df`` so that the numbering is the
    same if a task is re-run.
    """
    spark = df.sparkSession
    # Without a fixed count, adaptive execution may merge neighbouring range
    # partitions; merged partitions are still contiguous ranges, so positions
    # and offsets stay in order.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    ordered = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def earlier_total(df: DataFrame, group: list[str], order_by: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one in ``order_by`` order.

    ``order_by`` must be unique in its group.  Rows are range-partitioned on
    group and order, so a group of any size is spread over as many tasks as it
    needs: each sums its own piece, and is offset by the pieces before it.
    The partitioned rows are staged first, so that both steps see the same cut.
    """
    ranged = df.repartitionByRange(*group, order_by).withColumn("_piece", F.spark_partition_id())
    staged = stage_table(ranged, "ranges")
    pieces = staged.groupBy(*group, "_piece").agg(F.sum(value).alias("_units"))
    offsets = pieces.withColumn(
        "_offset", F.sum("_units").over(Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_units")
    inner = F.sum(value).over(
        Window.partitionBy(*group, "_piece").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = staged.withColumn("_inner", inner).join(offsets, [*group, "_piece"])
    total = F.coalesce("_offset", F.lit(0)) + F.coalesce("_inner", F.lit(0))
    return summed.select(*df.columns, total.alias(name))


def next_in_group(df: DataFrame, group: list[str], order_by: str, values: list[str], previous: str) -> DataFrame:
    """Replace nulls in ``values`` by the group's next value in ``order_by`` order; add ``previous``, the row before's ``order_by``.

    ``order_by`` must be unique in its group.  As in ``earlier_total``, rows
    are range-partitioned, so a group may span any number of tasks: each fills
    its own piece, and takes what it lacks from the pieces around it.
    """
    ranged = df.repartitionByRange(*group, order_by).withColumn("_piece", F.spark_partition_id())
    staged = stage_table(ranged, "ranges")
    pieces = staged.groupBy(*group, "_piece").agg(
        F.max(order_by).alias("_last"),
        *[F.min_by(v, F.when(F.col(v).isNotNull(), F.col(order_by))).alias(f"_first_{v}") for v in values],
    )
    # Frames that start at the first row cost one step a row, so values are looked up in descending order.
    back = Window.partitionBy(*group).orderBy(F.desc("_piece")).rowsBetween(Window.unboundedPreceding, -1)
    around = pieces.select(
        *group,
        "_piece",
        F.lag("_last").over(Window.partitionBy(*group).orderBy("_piece")).alias("_last"),
        *[F.last(f"_first_{v}", ignorenulls=True).over(back).alias(f"_next_{v}") for v in values],
    )
    own = Window.partitionBy(*group, "_piece").orderBy(F.desc(order_by))
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = staged.select(
        *group,
        "_piece",
        order_by,
        F.lead(order_by).over(own).alias("_before"),
        *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values],
    )
    return filled.join(around, [*group, "_piece"]).select(
        *group,
        order_by,
        *[F.coalesce(v, f"_next_{v}").alias(v) for v in values],
        F.coalesce("_before", "_last").alias(previous),
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """Every day from ``start`` to ``end``, both included (at most a few thousand rows)."""
    if start > end:
        raise ValueError("date spine start is after its end")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)
    )


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "month") -> DataFrame:
    """First day of every month touching ``start``..``end``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"), F.expr("interval 1 month"))
        ).alias(name)
    )
