"""Reports over the ``sensor_series`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sensors as S
from quarry.plans.loads import write_quarantine
from quarry.sources.tables import new_work_dir, read_table

MEASURE_LIST = ", ".join(S.MEASURES)

SUMMARY_SELECT_SQL = """max(pm10_ugm3) AS "max_PM10", min(no_ugm3) AS "min_NO", sum(no2_ugm3) AS "sum_NO2",
       count(so2_ugm3) AS "count_SO2", avg(co_mgm3) AS "avg_CO", max(ozone_ugm3) AS "max_Ozone",
       min(benzene_ugm3) AS "min_Benzene", sum(toluene_ugm3) AS "sum_Toluene", count(temp_c) AS "count_Temp\""""

# One sensor row per (site, from_date) in DuckDB, by the same rule as ``dedup``.
DEDUP_SQL = f"""
SELECT site, from_date, to_date, source_file, {MEASURE_LIST} FROM sensor_series
QUALIFY row_number() OVER (PARTITION BY site, from_date ORDER BY source_file DESC NULLS LAST,
  {", ".join(m + " DESC NULLS LAST" for m in S.MEASURES)}, to_date DESC NULLS LAST) = 1
"""


def series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_series")


SENSOR_SUMMARY_SQL = f"SELECT {SUMMARY_SELECT_SQL} FROM sensor_series"


def sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The nine stored metrics over every row."""
    return S.summarize(series(spark, folder))


SENSOR_SUMMARY_PM25_SQL = f'SELECT avg(pm25_ugm3) AS "avg_PM2.5", {SUMMARY_SELECT_SQL} FROM sensor_series'


def sensor_summary_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with the PM2.5 mean as a first, tenth metric (a dotted column name)."""
    return S.summarize(series(spark, folder), metrics=S.SUMMARY_METRICS_WITH_PM25)


SENSOR_SUMMARY_BY_SITE_SQL = f"SELECT site, {SUMMARY_SELECT_SQL} FROM sensor_series GROUP BY site"


def sensor_summary_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """The nine metrics per site."""
    return S.summarize(series(spark, folder), by=["site"])


SENSOR_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{m}' AS measure, count(*) AS rows, count(*) - count({m}) AS nulls, "
    f"count(*) FILTER (WHERE {m} < 0) AS negatives FROM sensor_series GROUP BY source_file"
    for m in S.MEASURES
)


def sensor_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and negative values per file and measure."""
    return S.null_profile(series(spark, folder))


SENSOR_FILE_INVENTORY_SQL = """
SELECT source_file, count(DISTINCT site) AS sites, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_series s2 WHERE s2.source_file = s.source_file)) AS distinct_rows,
       min(from_date) AS first_from, max(to_date) AS last_to, source_file LIKE '%\\_rev.csv' ESCAPE '\\' AS revision
FROM sensor_series s GROUP BY source_file
"""


def sensor_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: sites, rows, distinct rows, span and revision flag."""
    return S.file_inventory(series(spark, folder))


SENSOR_DEDUP_SQL = DEDUP_SQL


def sensor_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site and hour."""
    return S.dedup(series(spark, folder))


SENSOR_DAILY_SITE_MEANS_SQL = f"""
SELECT site, CAST(from_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS hours, avg(pm25_ugm3) AS pm25,
       avg(pm10_ugm3) AS pm10, avg(no2_ugm3) AS no2, avg(ozone_ugm3) AS ozone
FROM ({DEDUP_SQL}) GROUP BY 1, 2
"""


def sensor_daily_site_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means per site after removing repeated site-hours."""
    return S.daily_site_means(series(spark, folder))


SENSOR_OUTAGE_INTERVALS_SQL = """
WITH h AS (
  SELECT site, from_date AS t FROM sensor_series GROUP BY site, from_date HAVING count(pm25_ugm3) = 0),
g AS (
  SELECT site, t, epoch(t) / 3600 - row_number() OVER (PARTITION BY site ORDER BY t) AS grp FROM h)
SELECT site, min(t) AS start, max(t) AS "end", count(*) AS hours FROM g GROUP BY site, grp
"""


def sensor_outage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive hours without PM2.5 per site."""
    return S.outage_intervals(series(spark, folder))


SENSOR_NEGATIVE_VALUES_SQL = f"""
SELECT source_file, site, from_date, cols AS columns FROM (
  SELECT source_file, site, from_date,
         list_filter([{", ".join(f"CASE WHEN {m} < 0 THEN '{m}' END" for m in S.MEASURES)}], lambda x: x IS NOT NULL) AS cols
  FROM sensor_series) WHERE len(cols) > 0
"""


def sensor_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows holding a negative measure and the offending columns, as written to the quarantine table."""
    bad = S.negative_values(series(spark, folder))
    return write_quarantine(bad, new_work_dir(spark, "sensor-negatives"))


def pm25_approx_quantiles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate PM2.5 quartiles per site."""
    return S.approx_quantiles_by_site(series(spark, folder))
