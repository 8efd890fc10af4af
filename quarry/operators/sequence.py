"""Consecutive numbering in a global order without a single-task window.

A window ordered over a whole table runs in one task. Here the table is range-partitioned
on the order key, saved once (``checkpoint``) so that every later step sees the same
partitions, and numbered in two parallel steps: a running sum inside each partition, and
an offset per partition taken from the partition totals, a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def running_offsets(df: DataFrame, order: list[str], size_col: str, partitions: int | None = None,
                    start_col: str = "start") -> DataFrame:
    """Add ``start_col``: the sum of ``size_col`` over all rows before this one in ``order``.

    ``order`` must be unique per row. The result is exact for any distribution of keys.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_upto", F.sum(size_col).over(within))
    totals = ranged.groupBy("_part").agg(F.sum(size_col).alias("_total"))
    # One row per partition: a bounded table, ordered on one task.
    before = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    return (local.join(F.broadcast(before), "_part")
            .withColumn(start_col, (F.col("_offset") + F.col("_upto") - F.col(size_col)).cast("bigint"))
            .drop("_part", "_upto", "_offset"))
