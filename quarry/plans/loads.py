"""Keyed loads: readings batch by batch, sales month by month, quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sales as S
from quarry.plans.air_quality import load_batches, readings_table
from quarry.sources.keyed import KeyedTable
from quarry.sources.schemas import AIR_READINGS


def readings_keyed_load(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Upsert readings one batch_no at a time into the keyed table at ``root``; read it back."""
    table = readings_table(spark, root)
    load_batches(spark, readings, table, "batch_no")
    return table.read(AIR_READINGS)


def sales_fact_table(spark: SparkSession, root: str) -> KeyedTable:
    """Sales fact keyed by sale_id; the greatest row by (book_id, sale_date, quantity, price) wins."""
    return KeyedTable(spark, root, ["sale_id"], ["book_id", "sale_date", "quantity", "price"])


def sales_incremental_merge(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Merge sales into the fact table one sale month at a time, undated sales last; read it back."""
    table = sales_fact_table(spark, root)
    rows = sales.select(*S.SALE_COLUMNS).withColumn("month", F.date_format("sale_date", "yyyyMM"))
    table.upsert_batches(rows, "month")
    return table.read().select(*S.SALE_COLUMNS)


def write_quarantine(bad: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write set-aside rows to a quarantine table and read it back."""
    bad.write.mode(mode).parquet(path)
    return bad.sparkSession.read.parquet(path)
