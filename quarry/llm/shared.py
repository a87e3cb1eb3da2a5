"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import new_work_dir

# Lets Spark delete a query's shuffle files when it ends, not when the session happens to collect its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# White space between words: space and the controls from tab to carriage return.
SPACE = "\\x20\\x09-\\x0D"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared work folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs a re-read and not a recomputation.  The shuffle files of the
    write are of no more use then and go at once.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, label), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` as a full address in Spark's default file system, for libraries that would look on the local disk."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def weighted_sample(rows: DataFrame, most: int, weight: str = "weight") -> DataFrame:
    """At most ``most`` different rows, picked by a hash, with how often each occurs as ``weight``.

    Rows that repeat thousands of times take one place and leave room for others.
    """
    columns = rows.columns
    return rows.groupBy(*columns).agg(F.count("*").cast("double").alias(weight)).orderBy(F.xxhash64(*columns), *columns).limit(most)


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup a sorted partition's batches so that no run of equal ``key`` is cut."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = []
        rest.append(batch.iloc[cut:])
        # A batch of one key only extends the pending run, or ends another one.
        if len(rest) > 1 and rest[-2][key].iloc[-1] != keys[-1]:
            yield pd.concat(rest[:-1], ignore_index=True)
            rest = rest[-1:]
    if rest:
        yield pd.concat(rest, ignore_index=True)
