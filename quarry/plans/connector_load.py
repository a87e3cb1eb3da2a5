"""Readings into any keyed store that Spark has a connector for, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import air


def readings_connector_load(
    readings: DataFrame, connector: str, write_options: dict[str, str], read_options: dict[str, str] | None = None, mode: str = "append"
) -> DataFrame:
    """Write readings load by load through ``connector`` and read the store back through it.

    ``connector`` is the name Spark knows the store's format by.  Options and
    mode are handed on unchanged; ``read_options`` default to the ones for writing.  The store
    must replace a row when its key is written again, as keyed stores do on
    append: loads go in ascending order, each with one row per ``reading_id``
    (the latest), so that the store ends with the current readings.  Rows
    without an id are left out.
    """
    spark = readings.sparkSession
    keyed = readings.where(F.col(air.KEY).isNotNull())
    for load in sorted(r[0] for r in keyed.select("batch_no").distinct().collect()):
        batch = air.current_readings(keyed.where(F.col("batch_no") == load))
        batch.write.format(connector).options(**write_options).mode(mode).save()
    return spark.read.format(connector).options(**(read_options or write_options)).load()
