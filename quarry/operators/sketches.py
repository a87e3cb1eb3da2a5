"""Frequent items with a mergeable Misra-Gries summary.

Each partition folds its values into a summary of at most ``k`` counters
(Arrow batches, vectorised with pandas); the summaries are then added up per
value with one small aggregate.  A summary underestimates a count by at most
n / (k + 1) for the n values it saw, and adding summaries keeps that bound for
the total N, so no value with a large share can be missed and no estimate is
off by more than N / (k + 1).  Nothing proportional to the number of distinct
values is ever shuffled.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.sources.tables import ensure_checkpoint_dir

# Executors may not have this package installed: ship its task code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY = StructType([StructField("item", StringType()), StructField("n", LongType())])


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, keep the positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summarize(k: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            col = pdf["item"]
            total += len(col)
            vc = col.dropna().value_counts()
            summary = _trim(summary.add(vc, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "n": summary.values.astype("int64")})
        # One row with a null item carries the partition's total count.
        tail = pd.DataFrame({"item": [None], "n": [total]})
        yield pd.concat([out, tail], ignore_index=True)

    return run


def heavy_hitters(values: DataFrame, column: str, share: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts.

    Every value with at least share * N rows is reported; a value is reported
    only if its estimate reaches (share - error) * N, and each estimate is at
    most error * N below its true count, with error <= ``max_error`` / 2 and
    below a tenth of ``share``.  Output columns: ``column``, requests.
    """
    error = min(max_error / 2, share / 20)
    k = math.ceil(1 / error)
    items = values.select(F.col(column).cast("string").alias("item"))
    summaries = items.mapInPandas(_summarize(k), _SUMMARY)
    # At most k counters per input partition: small, and read twice below, so
    # materialise it once instead of recomputing the whole input.
    ensure_checkpoint_dir(values.sparkSession)
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n")).checkpoint()
    total_row = merged.where(F.col("item").isNull()).select("n").collect()
    total = int(total_row[0][0]) if total_row and total_row[0][0] is not None else 0
    threshold = (share - 1.0 / (k + 1)) * total
    return (
        merged.where(F.col("item").isNotNull() & (F.col("n") >= F.lit(threshold)) & (F.col("n") > 0))
        .select(F.col("item").alias(column), F.col("n").alias("requests"))
    )
