"""Load readings into the keyed table and account for every row received."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import air
from quarry.plans.air_quality import load_batches, readings_table
from quarry.sources.keyed import KeyedTable
from quarry.sources.schemas import AIR_READINGS

AUDIT = (
    "batch_no int, received bigint, rejected bigint, repeated bigint, added bigint, changed bigint, unchanged bigint, readings bigint"
)


def audited_load(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Load every ``batch_no`` of ``readings``; return the audit table, one row per load so far.

    ``root`` holds the keyed table (``readings``) and the audit (``audit``).
    Audit rows are stored before the rows they speak of, so a run that stopped
    in between is finished by running it again, and a load that was audited
    before gets no second row.  Loads arrive in ascending order.  Raises
    ``ValueError`` when a new load comes before an audited one, or when the
    table then holds another number of readings than the audit says.
    """
    table = readings_table(spark, f"{root}/readings")
    audit = KeyedTable(spark, f"{root}/audit", ["batch_no"], ["received"], smallest=True)
    # One row per load: small enough for the driver.
    known = {r["batch_no"]: r["readings"] for r in audit.read(AUDIT).collect()}
    last = max(known, default=None)
    new = readings.where(~readings["batch_no"].isin(list(known))) if known else readings
    found = sorted(air.load_outcomes(new, table.read(AIR_READINGS)).collect())
    if found and last is not None and found[0]["batch_no"] < last:
        raise ValueError(f"load {found[0]['batch_no']} comes after load {last}")
    totals = list(accumulate((r["added"] for r in found), initial=known.get(last, 0)))
    if found:
        rows = [(*r, total) for r, total in zip(found, totals[1:])]
        audit.upsert(spark.createDataFrame(rows, AUDIT), f"from-{found[0]['batch_no']}")
    load_batches(spark, readings, table)
    stored = table.read(AIR_READINGS).count()
    if stored != totals[-1]:
        raise ValueError(f"the table holds {stored} readings, the audit says {totals[-1]}")
    return audit.read(AUDIT)
