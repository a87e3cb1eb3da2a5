"""Order-dependent operators that stay balanced when one key holds most rows.

A ``Window.partitionBy(key)`` puts every row of a key in one task.  The
operators here bound each task by time instead:

* ``rolling_mean`` keys its window on (key, day) and copies the previous day in
  as context, so a trailing 24-hour window never needs more than two days.
* ``consecutive_runs`` finds runs of consecutive integers inside fixed chunks,
  then stitches runs that cross chunk edges using only the edge runs.
* ``sessions`` splits a key's events at idle gaps, with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timeparts import MICROS_PER_SECOND


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    span_seconds: int = 86_400,
    out_count: str = "values",
    out_mean: str = "mean",
) -> DataFrame:
    """Per row: count and mean of non-null ``value_col`` of the same key in (t - span, t].

    Rows are bucketed by key and span-long time bucket; each row is also copied
    into the next bucket as context, so every window is complete inside one
    (key, bucket) partition.  Keys compare null-safe (a null key is one group).
    """
    span = span_seconds * MICROS_PER_SECOND
    t = F.unix_micros(F.col(time_col))
    base = df.withColumn("__t", t).withColumn("__b", F.floor(F.col("__t") / span))
    own = base.withColumn("__own", F.lit(True))
    ctx = base.withColumn("__b", F.col("__b") + 1).withColumn("__own", F.lit(False))
    both = own.unionByName(ctx)
    w = (
        Window.partitionBy(*_keys(keys), F.col("__b"))
        .orderBy(F.col("__t"))
        .rangeBetween(-(span - 1), 0)
    )
    v = F.col(value_col)
    out = both.withColumn(out_count, F.count(v).over(w)).withColumn(out_mean, F.avg(v).over(w))
    return out.where("__own").drop("__t", "__b", "__own")


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    *,
    chunk: int = 168,
) -> DataFrame:
    """Maximal runs of consecutive integer positions per key.

    ``df`` holds distinct (keys, pos).  Output: keys, start, end, length.
    Local runs are found inside (key, pos // chunk); only runs touching a chunk
    edge are stitched, with a window whose size is the number of chunks a key
    spans, not its number of rows.
    """
    k = _keys(keys)
    p = F.col(pos_col)
    base = df.select(*k, p.alias("__p")).withColumn("__c", F.floor(F.col("__p") / chunk))
    w_local = Window.partitionBy(*k, F.col("__c")).orderBy("__p")
    local = (
        base.withColumn("__g", F.col("__p") - F.row_number().over(w_local))
        .groupBy(*k, "__c", "__g")
        .agg(F.min("__p").alias("start"), F.max("__p").alias("end"))
    )
    touches = (F.col("start") == F.col("__c") * chunk) | (F.col("end") == (F.col("__c") + 1) * chunk - 1)
    inner = local.where(~touches).select(*k, "start", "end")
    edge = local.where(touches)
    w_edge = Window.partitionBy(*k).orderBy("start")
    prev_end = F.lag("end").over(w_edge)
    stitched = (
        edge.withColumn("__new", F.coalesce(prev_end != F.col("start") - 1, F.lit(True)).cast("int"))
        .withColumn("__island", F.sum("__new").over(w_edge.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*k, "__island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("__island")
    )
    runs = inner.unionByName(stitched)
    return runs.withColumn("length", (F.col("end") - F.col("start") + 1).cast("bigint"))


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    gap_seconds: int = 1800,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Tag each event with the start of its session.

    Events of a key, ordered by time, start a new session when the time since
    the previous event exceeds ``gap_seconds``.  Time is cut into chunks of
    ``chunk_seconds``, but of the gap at most, so only the first event of a
    chunk can start one.  Whether it does is decided by a window with one row
    per active chunk of a key; events are not sorted, they look their chunk up.
    Output: input columns plus ``session_start``.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    chunk = max(min(chunk_seconds * MICROS_PER_SECOND, gap), 1)
    k = _keys(keys)
    t = F.unix_micros(F.col(time_col))
    base = df.withColumn("__c", F.floor(t / chunk))
    chunks = base.groupBy(*k, "__c").agg(F.min(t).alias("__first"), F.max(t).alias("__last"))
    w = Window.partitionBy(*k).orderBy("__c")
    goes_on = F.coalesce(F.col("__first") - F.lag("__last").over(w) <= gap, F.lit(False))
    started = chunks.withColumn("__start", F.when(~goes_on, F.col("__first")))
    right = started.select(
        *[F.col(key).alias(f"__r{i}") for i, key in enumerate(keys)], F.col("__c").alias("__rc"),
        F.timestamp_micros(F.last("__start", ignorenulls=True).over(w)).alias("session_start"),
    )
    # Null-safe on the keys: a null key is one group, like everywhere else.
    cond = [base[key].eqNullSafe(right[f"__r{i}"]) for i, key in enumerate(keys)] + [base["__c"] == right["__rc"]]
    return base.join(right, cond, "inner").drop("__c", "__rc", *[f"__r{i}" for i in range(len(keys))])


def next_events(
    df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], carry: str, *, within_seconds: int, name: str = "next"
) -> DataFrame:
    """Rows whose key has a next event at most ``within_seconds`` later, with that event's ``carry`` as ``name``.

    Events of a key are ordered by time, then by the columns ``order``.  Time is
    cut into chunks of that length, so a next event lies in the same chunk or is
    the first of the following one; only those firsts are copied over, and no
    task holds more of a key than one chunk.
    """
    span = within_seconds * MICROS_PER_SECOND
    kept = list(dict.fromkeys([*keys, time_col, *order, carry]))
    base = df.select(*kept).withColumn("__t", F.unix_micros(time_col)).withColumn("__c", F.floor(F.col("__t") / span)).withColumn("__own", F.lit(True))
    event = F.struct("__t", *order, *[c for c in kept if c not in order])
    firsts = base.groupBy(*_keys(keys), "__c").agg(F.min(event).alias("__e"))
    context = firsts.select(*[F.col(f"__e.{c}").alias(c) for c in (*kept, "__t")], (F.col("__c") - 1).alias("__c"), F.lit(False).alias("__own"))
    w = Window.partitionBy(*_keys(keys), "__c").orderBy("__t", *order)
    following = base.unionByName(context).withColumn(name, F.lead(carry).over(w)).withColumn("__gap", F.lead("__t").over(w) - F.col("__t"))
    return following.where(F.col("__own") & (F.col("__gap") <= span)).select(*kept, name)
