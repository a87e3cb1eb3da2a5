"""Station readings: CSV batches -> keyed table -> Parquet export -> reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import air
from quarry.sources.files import read_csv_folder, write_parquet
from quarry.sources.keyed import KeyedTable
from quarry.sources.schemas import AIR_READINGS


def readings_table(spark: SparkSession, root: str) -> KeyedTable:
    """The readings keyed table: one row per reading_id, latest by load order."""
    return KeyedTable(spark, root, [air.KEY], list(air.LOAD_ORDER))


def load_batches(spark: SparkSession, rows: DataFrame, table: KeyedTable, batch_col: str = "batch_no") -> list[str]:
    """Upsert ``rows`` one ``batch_col`` value at a time, in ascending order.

    All of them are merged again on a rerun, which changes nothing for rows that
    had arrived before.
    """
    return table.upsert_batches(rows, batch_col)


def load_csv_batches(spark: SparkSession, csv_folder: str, table: KeyedTable, multi_line: bool = True) -> list[str]:
    """Upsert each ``*.csv`` file of ``csv_folder`` as one batch (ids named after the files).

    One read of the folder with the declared schema and header check; each
    file's rows are then published as their own batch, in name order.  Names may
    hold line breaks; without ``multi_line`` they may not, and large files are
    read by several tasks.
    """
    rows = read_csv_folder(spark, csv_folder, AIR_READINGS, file_name_column="file", multi_line=multi_line)
    return table.upsert_batches(rows, "file", keep_batch_col=False)


def reports(readings: DataFrame) -> DataFrame:
    """The three station reports stacked: report, station_name, Date, value."""
    avg_no2 = air.avg_no2_by_station(readings).select(
        F.lit("avg_no2_by_station").alias("report"),
        "station_name",
        F.lit(None).cast("date").alias("Date"),
        F.col("average_NO2").alias("value"),
    )
    max_o3 = air.max_o3_by_date(readings).select(
        F.lit("max_o3_by_date").alias("report"),
        F.lit(None).cast("string").alias("station_name"),
        "Date",
        F.col("max_O3").alias("value"),
    )
    counts = air.count_by_station(readings).select(
        F.lit("count_by_station").alias("report"),
        "station_name",
        F.lit(None).cast("date").alias("Date"),
        F.col("count").cast("double").alias("value"),
    )
    return avg_no2.unionByName(max_o3).unionByName(counts)


def air_quality_job(spark: SparkSession, csv_folder: str, work_dir: str, *, multi_line: bool = True) -> DataFrame:
    """Load CSV batches into the keyed table, export it to Parquet and report on the export.

    ``work_dir`` holds the keyed table (``keyed``) and the export
    (``export``, which must not exist yet).
    """
    table = readings_table(spark, f"{work_dir}/keyed")
    load_csv_batches(spark, csv_folder, table, multi_line)
    export = f"{work_dir}/export"
    write_parquet(table.read(AIR_READINGS), export)
    return reports(spark.read.parquet(export))
