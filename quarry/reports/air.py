"""Reports over the ``air_readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import air
from quarry.plans.load_audit import audited_load
from quarry.plans.loads import readings_keyed_load as load_keyed
from quarry.plans.loads import write_quarantine
from quarry.sources.tables import new_work_dir, read_table

# Current readings in DuckDB: the greatest row per reading_id by load order,
# then the remaining columns in table order, nulls lowest.
CURRENT_READINGS_SQL = """
SELECT * FROM air_readings WHERE reading_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY reading_id
  ORDER BY batch_no DESC NULLS LAST, loaded_at DESC NULLS LAST,
           station_name DESC NULLS LAST, "Date" DESC NULLS LAST,
           measured_at DESC NULLS LAST, "NO2" DESC NULLS LAST, "O3" DESC NULLS LAST,
           "PM10" DESC NULLS LAST, "SO2" DESC NULLS LAST, "CO" DESC NULLS LAST) = 1
"""


def _with_current(body: str) -> str:
    return f"WITH cur AS ({CURRENT_READINGS_SQL})\n{body}"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "air_readings")


def current(spark: SparkSession, folder: str) -> DataFrame:
    return air.current_readings(readings(spark, folder))


AVG_NO2_BY_STATION_SQL = _with_current(
    'SELECT station_name, avg("NO2") AS "average_NO2" FROM cur GROUP BY station_name'
)


def avg_no2_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NO2 per station over current readings."""
    return air.avg_no2_by_station(current(spark, folder))


MAX_O3_BY_DATE_SQL = _with_current('SELECT "Date", max("O3") AS "max_O3" FROM cur GROUP BY "Date"')


def max_o3_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Highest O3 per Date over current readings."""
    return air.max_o3_by_date(current(spark, folder))


COUNT_BY_STATION_SQL = _with_current('SELECT station_name, count(*) AS "count" FROM cur GROUP BY station_name')


def count_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings per station."""
    return air.count_by_station(current(spark, folder))


STATION_DAILY_MEANS_SQL = _with_current(
    """SELECT station_name, "Date", count(*) AS readings, avg("NO2") AS no2, avg("O3") AS o3,
       avg("PM10") AS pm10, avg("SO2") AS so2, avg("CO") AS co
FROM cur GROUP BY station_name, "Date\""""
)


def station_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of each pollutant per station."""
    return air.station_daily_means(current(spark, folder))


STATION_MONTHLY_SUMMARY_SQL = _with_current(
    """SELECT station_name, CAST(date_trunc('month', "Date") AS DATE) AS month, count(*) AS readings,
       avg("NO2") AS no2_mean, max("NO2") AS no2_max, count(*) - count("NO2") AS no2_missing
FROM cur GROUP BY ALL"""
)


def station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly NO2 summary per station."""
    return air.station_monthly_summary(current(spark, folder))


NO2_HOURLY_EXCEEDANCES_SQL = _with_current(
    'SELECT station_name, count(*) FILTER (WHERE "NO2" > 200.0) AS hours_above FROM cur GROUP BY station_name'
)


def no2_hourly_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 200 ug/m3 NO2 per station."""
    return air.no2_hourly_exceedances(current(spark, folder))


STATION_DATA_COMPLETENESS_SQL = _with_current(
    """SELECT station_name, month, count(DISTINCT hour) AS hours_present,
       CAST(24 * date_diff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS hours_in_month,
       count(DISTINCT hour) / (24.0 * date_diff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE))) AS completeness
FROM (SELECT station_name,
             CAST(date_trunc('month', measured_at AT TIME ZONE 'UTC') AS DATE) AS month,
             date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS hour FROM cur)
GROUP BY station_name, month"""
)


def station_data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's hours with a current reading, per station."""
    return air.station_data_completeness(current(spark, folder))


READINGS_LOAD_LATENCY_SQL = """
SELECT station_name, count(*) AS rows,
       count(*) FILTER (WHERE lat > 35 * 24.0) AS late_rows,
       max(lat) AS max_latency_hours, avg(lat) AS mean_latency_hours
FROM (SELECT station_name,
             (epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0 AS lat
      FROM air_readings)
GROUP BY station_name
"""


def readings_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Load latency per station over every raw row."""
    return air.readings_load_latency(readings(spark, folder))


READINGS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN reading_id IS NULL THEN 'null_key'
    WHEN station_name IS NULL OR regexp_replace(station_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'null_station'
    WHEN coalesce("NO2" < 0 OR "O3" < 0 OR "PM10" < 0 OR "SO2" < 0 OR "CO" < 0, false) THEN 'negative_value'
  END AS reason
  FROM air_readings) WHERE reason IS NOT NULL
"""


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings failing validation, each with its first failing check, as written to the quarantine table."""
    bad = air.split_readings(readings(spark, folder))[1]
    return write_quarantine(bad, new_work_dir(spark, "readings-quarantine"))


READINGS_CORRECTION_LOG_SQL = """
WITH k AS (SELECT * FROM air_readings WHERE reading_id IS NOT NULL),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY reading_id ORDER BY batch_no, loaded_at, station_name NULLS FIRST,
      "Date" NULLS FIRST, measured_at NULLS FIRST, "NO2" NULLS FIRST, "O3" NULLS FIRST,
      "PM10" NULLS FIRST, "SO2" NULLS FIRST, "CO" NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY reading_id ORDER BY batch_no DESC, loaded_at DESC,
      station_name DESC NULLS LAST, "Date" DESC NULLS LAST, measured_at DESC NULLS LAST,
      "NO2" DESC NULLS LAST, "O3" DESC NULLS LAST, "PM10" DESC NULLS LAST,
      "SO2" DESC NULLS LAST, "CO" DESC NULLS LAST) AS down
  FROM k),
v AS (SELECT reading_id, count(*) AS versions FROM
        (SELECT DISTINCT reading_id, station_name, "Date", measured_at, "NO2", "O3", "PM10", "SO2", "CO" FROM k)
      GROUP BY reading_id HAVING count(*) >= 2),
b AS (SELECT reading_id, min(batch_no) AS first_batch, max(batch_no) AS last_batch FROM k GROUP BY reading_id),
f AS (SELECT * FROM ordered WHERE up = 1),
c AS (SELECT * FROM ordered WHERE down = 1)
SELECT v.reading_id, v.versions, b.first_batch, b.last_batch,
  list_filter([
    CASE WHEN f."NO2" IS DISTINCT FROM c."NO2" THEN 'NO2' END,
    CASE WHEN f."O3" IS DISTINCT FROM c."O3" THEN 'O3' END,
    CASE WHEN f."PM10" IS DISTINCT FROM c."PM10" THEN 'PM10' END,
    CASE WHEN f."SO2" IS DISTINCT FROM c."SO2" THEN 'SO2' END,
    CASE WHEN f."CO" IS DISTINCT FROM c."CO" THEN 'CO' END], lambda x: x IS NOT NULL) AS changed
FROM v JOIN b USING (reading_id) JOIN f USING (reading_id) JOIN c USING (reading_id)
"""


def readings_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Readings re-sent with different content and the measures that changed."""
    return air.readings_correction_log(readings(spark, folder))


NO2_ROLLING_24H_MEAN_SQL = _with_current(
    """SELECT a.reading_id, a.station_name, a.measured_at,
       count(b."NO2") AS values_24h, avg(b."NO2") AS no2_24h
FROM cur a LEFT JOIN cur b
  ON a.station_name IS NOT DISTINCT FROM b.station_name
 AND b.measured_at > a.measured_at - INTERVAL 24 HOUR AND b.measured_at <= a.measured_at
GROUP BY a.reading_id, a.station_name, a.measured_at"""
)


def no2_rolling_24h_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour NO2 mean of each current reading's station."""
    return air.no2_rolling_24h_mean(current(spark, folder))


READINGS_SPIKE_FLAGS_SQL = _with_current(
    """SELECT c.reading_id, c.station_name, c."NO2", (c."NO2" - s.m) / s.sd AS z
FROM cur c JOIN (SELECT station_name, avg("NO2") AS m, stddev_pop("NO2") AS sd FROM cur GROUP BY station_name) s
  ON c.station_name IS NOT DISTINCT FROM s.station_name
WHERE c."NO2" IS NOT NULL AND s.sd > 0 AND abs((c."NO2" - s.m) / s.sd) > 4.0"""
)


def readings_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Current NO2 readings more than four deviations from their station mean."""
    return air.readings_spike_flags(current(spark, folder))


POLLUTANT_CORRELATIONS_SQL = _with_current(
    """SELECT station_name, count(*) FILTER (WHERE "NO2" IS NOT NULL AND "O3" IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE "NO2" IS NOT NULL AND "O3" IS NOT NULL) >= 2
             AND var_samp(CASE WHEN "O3" IS NOT NULL THEN "NO2" END) > 0
             AND var_samp(CASE WHEN "NO2" IS NOT NULL THEN "O3" END) > 0
            THEN corr("NO2", "O3") END AS corr_no2_o3
FROM cur GROUP BY station_name"""
)


def pollutant_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of NO2 and O3 per station."""
    return air.pollutant_correlations(current(spark, folder))


def no2_approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate NO2 percentiles per station."""
    return air.no2_approx_percentiles(current(spark, folder))


O3_DAILY_MAX_8H_MEAN_SQL = _with_current(
    """, hourly AS (
  SELECT station_name, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS h, sum("O3") AS s, count("O3") AS n
  FROM cur GROUP BY ALL HAVING count("O3") > 0),
win AS (
  SELECT station_name, h + INTERVAL (o) HOUR AS e, sum(s) / sum(n) AS m
  FROM hourly, range(0, 8) t(o) GROUP BY ALL HAVING sum(n) >= 6)
SELECT station_name, CAST(e AS DATE) AS "Date", max(m) AS max_8h_o3, count(*) AS windows
FROM win GROUP BY ALL"""
)


def o3_daily_max_8h_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Highest eight-hour running mean of O3 per station and day."""
    return air.o3_daily_max_8h_mean(current(spark, folder))


NO2_GAP_FILL_SQL = _with_current(
    """, known AS (
  SELECT station_name, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS h, avg("NO2") AS v
  FROM cur WHERE station_name IS NOT NULL AND "NO2" IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT station_name, h AS a, v AS va,
         lead(h) OVER (PARTITION BY station_name ORDER BY h) AS b,
         lead(v) OVER (PARTITION BY station_name ORDER BY h) AS vb
  FROM known)
SELECT station_name, (a + INTERVAL (i) HOUR) AT TIME ZONE 'UTC' AS hour,
       va + (vb - va) * i / (date_diff('hour', a, b)) AS no2
FROM pairs, range(1, 7) t(i)
WHERE b IS NOT NULL AND date_diff('hour', a, b) <= 7 AND i < date_diff('hour', a, b)"""
)


def no2_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated NO2 for short gaps in each station's hourly series."""
    return air.no2_gap_fill(current(spark, folder))


STATION_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT station_name, count(*) AS rows,
         lower(regexp_replace(regexp_replace(nfc_normalize(station_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm
  FROM air_readings WHERE station_name IS NOT NULL GROUP BY station_name),
f AS (SELECT norm, arg_min(station_name, (-rows, station_name)) AS canonical, count(*) AS spellings
      FROM s GROUP BY norm)
SELECT s.station_name, f.canonical, s.rows, f.spellings FROM s JOIN f USING (norm)
"""


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of station names grouped by normal form, with the canonical one."""
    return air.station_name_variants(readings(spark, folder))


READINGS_KEYED_LOAD_SQL = CURRENT_READINGS_SQL


def readings_keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert readings batch by batch into a keyed table and read the whole table back."""
    return load_keyed(spark, readings(spark, folder), new_work_dir(spark, "readings-keyed"))


STATION_DIURNAL_NO2_PROFILE_SQL = _with_current(
    """SELECT station_name, CAST(hour(measured_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS readings, avg("NO2") AS no2_mean
FROM cur GROUP BY 1, 2"""
)


def station_diurnal_no2_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NO2 per station and UTC hour of day over current readings."""
    return air.diurnal_no2_profile(current(spark, folder))


NO2_MONTHLY_MEAN_REVISIONS_SQL = """
WITH loads AS (SELECT DISTINCT batch_no AS b FROM air_readings WHERE reading_id IS NOT NULL),
state AS (
  SELECT b, r.* FROM loads JOIN air_readings r ON r.batch_no <= b WHERE reading_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY b, reading_id
    ORDER BY batch_no DESC, loaded_at DESC NULLS LAST, station_name DESC NULLS LAST, "Date" DESC NULLS LAST,
             measured_at DESC NULLS LAST, "NO2" DESC NULLS LAST, "O3" DESC NULLS LAST,
             "PM10" DESC NULLS LAST, "SO2" DESC NULLS LAST, "CO" DESC NULLS LAST) = 1)
SELECT b AS batch_no, station_name, CAST(date_trunc('month', "Date") AS DATE) AS month, count(*) AS readings, avg("NO2") AS no2_mean
FROM state GROUP BY ALL
"""


def no2_monthly_mean_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's monthly NO2 mean after every load."""
    return air.no2_monthly_mean_revisions(readings(spark, folder))


STATION_PAIR_CORRELATIONS_SQL = _with_current(
    """, hourly AS (
  SELECT measured_at, station_name, CASE WHEN min("NO2") = max("NO2") THEN min("NO2") ELSE avg("NO2") END AS v
  FROM cur WHERE station_name IS NOT NULL AND "NO2" IS NOT NULL GROUP BY ALL)
SELECT a.station_name AS station_a, b.station_name AS station_b, count(*) AS hours,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM hourly a JOIN hourly b ON a.measured_at = b.measured_at AND a.station_name < b.station_name GROUP BY ALL"""
)


def station_pair_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose NO2 rises and falls together, to fill gaps or spare a station."""
    return air.station_pair_correlations(current(spark, folder))


_SAME_READING = " AND ".join(
    f'n."{c}" IS NOT DISTINCT FROM p."{c}"' for c in ("station_name", "Date", "measured_at", "NO2", "O3", "PM10", "SO2", "CO")
)
READINGS_LOAD_AUDIT_JOB_SQL = f"""
WITH versions AS (
  SELECT * FROM air_readings WHERE reading_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY reading_id, batch_no
    ORDER BY loaded_at DESC NULLS LAST, station_name DESC NULLS LAST, "Date" DESC NULLS LAST,
             measured_at DESC NULLS LAST, "NO2" DESC NULLS LAST, "O3" DESC NULLS LAST,
             "PM10" DESC NULLS LAST, "SO2" DESC NULLS LAST, "CO" DESC NULLS LAST) = 1),
earlier AS (SELECT *, lag(batch_no) OVER (PARTITION BY reading_id ORDER BY batch_no) AS before FROM versions),
outcome AS (
  SELECT n.batch_no, count(*) FILTER (WHERE n.before IS NULL) AS added,
         count(*) FILTER (WHERE n.before IS NOT NULL AND NOT ({_SAME_READING})) AS changed,
         count(*) FILTER (WHERE n.before IS NOT NULL AND {_SAME_READING}) AS unchanged
  FROM earlier n LEFT JOIN versions p ON p.reading_id = n.reading_id AND p.batch_no = n.before GROUP BY ALL),
received AS (SELECT batch_no, count(*) AS received, count(*) - count(reading_id) AS rejected FROM air_readings GROUP BY ALL)
SELECT batch_no, received, rejected,
       received - rejected - coalesce(added + changed + unchanged, 0) AS repeated,
       coalesce(added, 0) AS added, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
       CAST(sum(coalesce(added, 0)) OVER (ORDER BY batch_no) AS BIGINT) AS readings
FROM received LEFT JOIN outcome USING (batch_no)
"""


def readings_load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every row of every load into the keyed readings table."""
    return audited_load(spark, readings(spark, folder), new_work_dir(spark, "audited-readings"))
