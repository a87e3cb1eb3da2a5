"""Places and running totals in one global order, without a window over all rows.

Rows are dealt out by ranges of the order, so every task numbers its own range.
What a range adds up to is carried to the ranges after it: one small row for
each, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import new_work_dir


def in_order(df: DataFrame, order: Sequence[Column], totals: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` from 1 by ``order``, and ``running_<name>`` for each number column in ``totals``.

    Rows that are equal in ``order`` get neighbouring places in no fixed order,
    so end it with a key.  The ranges are written to the session's work folder
    once: places and totals then come from the same ranges even when a task is
    repeated.  Nulls count as 0 in running totals.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "ordered")
    df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(f"_before_{name}") for name in totals]
    ranges = ranged.groupBy("_part").agg(F.count("*").alias("_before"), *sums)
    found = sorted(ranges.collect())
    carried, before = [], [value - value for value in found[0][1:]] if found else []
    for part, *own in found:
        carried.append((part, *before))
        before = [a + b for a, b in zip(before, own)]
    # One row for each range.
    offsets = F.broadcast(spark.createDataFrame(carried, ranges.schema))

    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.withColumn("_place", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    for name in totals:
        numbered = numbered.withColumn(f"_sum_{name}", F.coalesce(F.sum(name).over(within), F.lit(0)))
    return numbered.join(offsets, "_part").select(
        *df.columns,
        (F.col("_before") + F.col("_place")).alias("position"),
        *[(F.col(f"_before_{name}") + F.col(f"_sum_{name}")).alias(f"running_{name}") for name in totals],
    )
