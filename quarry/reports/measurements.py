"""Both air-quality networks in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.measurements import SENSOR_POLLUTANTS, STATION_POLLUTANTS, UNITS, long_measurements
from quarry.reports.air import CURRENT_READINGS_SQL
from quarry.sources.files import write_parquet
from quarry.sources.tables import new_work_dir, read_table


def _select(network: str, site: str, time: str, source: str, pollutants: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{network}' AS network, {site} AS site, {time} AS measured_at, '{name}' AS pollutant,
        '{UNITS.get(name, "ug/m3")}' AS unit, "{column}" AS value FROM {source} WHERE "{column}" IS NOT NULL"""
        for column, name in pollutants.items()
    )


AIR_MEASUREMENTS_LONG_JOB_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
hours AS (
  SELECT * FROM sensor_series QUALIFY row_number() OVER (
    PARTITION BY site, from_date
    ORDER BY source_file DESC, {", ".join(f"{c} DESC NULLS LAST" for c in SENSOR_POLLUTANTS)}) = 1)
{_select("station", "station_name", "measured_at", "cur", STATION_POLLUTANTS)}
UNION ALL {_select("sensor", "site", "from_date", "hours", SENSOR_POLLUTANTS)}
"""


def air_measurements_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long table of all measurements to a new Parquet folder and read it back."""
    path = f"{new_work_dir(spark, 'measurements')}/long"
    write_parquet(long_measurements(read_table(spark, folder, "air_readings"), read_table(spark, folder, "sensor_series")), path)
    return spark.read.parquet(path)
