"""Hand-made station readings: reports and keyed-table laws."""

import datetime as dt

import pytest

from quarry.operators import air
from quarry.sources.tables import new_work_dir

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def reading(rid, day, station, no2, o3, batch=1, minute=0):
    d = dt.date(2024, 1, day)
    at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    return (rid, station, d, at, no2, o3, None, None, None, batch, T + dt.timedelta(days=40, minutes=minute))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_keyed_load_resumes_after_a_stop(spark, odd):
    from pyspark.sql import functions as F

    from quarry.plans.loads import readings_keyed_load
    from quarry.reports.air import readings

    rows = readings(spark, odd)
    root = new_work_dir(spark, "resume")
    # A run that stopped after the first batches, leaving an unpublished staging folder.
    first = readings_table_for(spark, root)
    first.upsert_batches(rows.where(F.col("batch_no") <= 3), "batch_no")
    rows.where(F.col("batch_no") == 4).write.parquet(f"{root}/_staging/stopped")
    resumed = readings_keyed_load(spark, rows, root)
    assert sorted(resumed.collect()) == sorted(air.current_readings(rows).collect())
    # Loading the whole sequence again changes nothing.
    assert sorted(readings_keyed_load(spark, rows, root).collect()) == sorted(resumed.collect())


def readings_table_for(spark, root):
    from quarry.plans.air_quality import readings_table

    return readings_table(spark, root)
