"""Air-quality station readings: keyed current state, reports and checks.

Readings arrive in load batches; a reading can be sent again in a later batch
with corrected values.  The *current* readings are one row per non-null
``reading_id``: the greatest by (batch_no, loaded_at, remaining columns in
table order), nulls lowest.  Station names group exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.latest import latest_per_key
from quarry.functions.names import name_key
from quarry.functions.timeparts import (
    MICROS_PER_HOUR,
    hour_index,
    hours_between,
    month_start,
    utc_date,
    utc_hour,
    utc_month_start,
)
from quarry.operators.correlation import correlate_blocks
from quarry.operators.windows import rolling_mean
from quarry.sources.tables import new_work_dir

MEASURES = ("NO2", "O3", "PM10", "SO2", "CO")
KEY = "reading_id"
LOAD_ORDER = ("batch_no", "loaded_at")
# Stations and their values that a block holds, about.
BLOCK_STATIONS, BLOCK_VALUES = 1024, 1_500_000


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per non-null reading_id: the latest version of each reading."""
    return latest_per_key(readings.where(F.col(KEY).isNotNull()), [KEY], LOAD_ORDER)


def avg_no2_by_station(current: DataFrame) -> DataFrame:
    """Mean non-null NO2 per station (null when a station has none)."""
    return current.groupBy("station_name").agg(F.avg("NO2").alias("average_NO2"))


def max_o3_by_date(current: DataFrame) -> DataFrame:
    """Greatest O3 per stored Date value."""
    return current.groupBy("Date").agg(F.max("O3").alias("max_O3"))


def count_by_station(current: DataFrame) -> DataFrame:
    """Current readings per station, null measures included."""
    return current.groupBy("station_name").agg(F.count(F.lit(1)).alias("count"))


def station_daily_means(current: DataFrame) -> DataFrame:
    """Readings and mean of each pollutant per station and Date."""
    return current.groupBy("station_name", "Date").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(m).alias(m.lower()) for m in MEASURES],
    )


def station_monthly_summary(current: DataFrame) -> DataFrame:
    """Per station and month of Date: readings, NO2 mean, max and missing count."""
    return current.groupBy("station_name", month_start("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("NO2").alias("no2_mean"),
        F.max("NO2").alias("no2_max"),
        F.count_if(F.col("NO2").isNull()).alias("no2_missing"),
    )


def no2_hourly_exceedances(current: DataFrame, limit: float = 200.0) -> DataFrame:
    """Readings with NO2 strictly above ``limit`` per station; 0 for stations with none."""
    return current.groupBy("station_name").agg(
        F.count_if(F.col("NO2") > F.lit(limit)).alias("hours_above")
    )


def station_data_completeness(current: DataFrame) -> DataFrame:
    """Share of the hours of each UTC month with at least one current reading."""
    hourly = current.select(
        "station_name",
        utc_month_start("measured_at").alias("month"),
        utc_hour("measured_at").alias("hour"),
    ).distinct()
    out = hourly.groupBy("station_name", "month").agg(F.count(F.lit(1)).alias("hours_present"))
    hours_in_month = (F.datediff(F.add_months("month", 1), F.col("month")) * 24).cast("int")
    return out.withColumn("hours_in_month", hours_in_month).withColumn(
        "completeness", F.col("hours_present") / F.col("hours_in_month")
    )


def readings_load_latency(readings: DataFrame, limit_days: float = 35) -> DataFrame:
    """Per station: rows, rows later than ``limit_days`` and the max and mean latency in hours."""
    lat = hours_between("loaded_at", "measured_at")
    return (
        readings.select("station_name", lat.alias("lat"))
        .groupBy("station_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lat") > F.lit(limit_days * 24.0)).alias("late_rows"),
            F.max("lat").alias("max_latency_hours"),
            F.avg("lat").alias("mean_latency_hours"),
        )
    )


def quarantine_reason(df: DataFrame) -> Column:
    """First failing check of a raw reading, null when it passes."""
    negative = None
    for m in MEASURES:
        c = F.col(m) < 0
        negative = c if negative is None else (negative | c)
    return (
        F.when(F.col(KEY).isNull(), F.lit("null_key"))
        .when(
            F.col("station_name").isNull()
            | (F.regexp_replace("station_name", r"\A\s+|\s+\z", "") == ""),
            F.lit("null_station"),
        )
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative_value"))
    )


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with a ``reason`` column)."""
    tagged = readings.withColumn("reason", quarantine_reason(readings))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def readings_correction_log(readings: DataFrame) -> DataFrame:
    """Readings sent again with different content: versions, batches and changed measures.

    Two hash aggregates: versions per (reading_id, content), then per
    reading_id; the first and current rows come from min/max over packed rows.
    """
    content = ["station_name", "Date", "measured_at", *MEASURES]
    keyed = readings.where(F.col(KEY).isNotNull())
    order = ["batch_no", "loaded_at", *[c for c in keyed.columns if c not in (KEY, "batch_no", "loaded_at")]]
    packed = F.struct(*[F.col(c) for c in order])
    per_version = keyed.groupBy(KEY, *content).agg(
        F.min(packed).alias("lo"),
        F.max(packed).alias("hi"),
        F.min("batch_no").alias("b0"),
        F.max("batch_no").alias("b1"),
    )
    per_reading = per_version.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("b0").alias("first_batch"),
        F.max("b1").alias("last_batch"),
        F.min("lo").alias("first"),
        F.max("hi").alias("cur"),
    ).where(F.col("versions") >= 2)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"first.{m}").eqNullSafe(F.col(f"cur.{m}")), F.lit(m)) for m in MEASURES]),
        lambda x: x.isNotNull(),
    )
    return per_reading.select(KEY, "versions", "first_batch", "last_batch", changed.alias("changed"))


def no2_rolling_24h_mean(current: DataFrame) -> DataFrame:
    """Per current reading: count and mean of the station's non-null NO2 in (t - 24h, t]."""
    out = rolling_mean(
        current.select(KEY, "station_name", "measured_at", "NO2"),
        ["station_name"],
        "measured_at",
        "NO2",
        span_seconds=86_400,
        out_count="values_24h",
        out_mean="no2_24h",
    )
    return out.select(KEY, "station_name", "measured_at", "values_24h", "no2_24h")


def station_stats(current: DataFrame, value: str) -> DataFrame:
    """Mean and population deviation of a measure per station (small: one row per station)."""
    return current.groupBy("station_name").agg(
        F.avg(value).alias("__mean"), F.stddev_pop(value).alias("__sd")
    )


def readings_spike_flags(current: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings whose NO2 lies more than ``k`` population deviations from the station mean.

    Station statistics are joined back null-safe on station_name; the join
    strategy is left to adaptive execution, which broadcasts the statistics
    only when their measured size is under the broadcast threshold.
    """
    stats = station_stats(current, "NO2").withColumnRenamed("station_name", "__st")
    vals = current.where(F.col("NO2").isNotNull()).select(KEY, "station_name", "NO2")
    j = vals.join(stats, vals["station_name"].eqNullSafe(stats["__st"]), "inner")
    z = (F.col("NO2") - F.col("__mean")) / F.col("__sd")
    return (
        j.where(F.col("__sd") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(k))
        .select(KEY, "station_name", "NO2", "z")
    )


def pollutant_correlations(current: DataFrame, x: str = "NO2", y: str = "O3") -> DataFrame:
    """Pairs and sample Pearson correlation of NO2 and O3 per station."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    out = current.groupBy("station_name").agg(
        F.count_if(both).alias("pairs"),
        # Null rather than a division by zero when a measure never changes.
        F.try_divide(
            F.covar_samp(x, y), F.stddev_samp(F.when(both, F.col(x))) * F.stddev_samp(F.when(both, F.col(y)))
        ).alias("__r"),
    )
    r = F.col("__r")
    return out.select(
        "station_name",
        "pairs",
        F.when((F.col("pairs") >= 2) & r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(
            "corr_no2_o3"
        ),
    )


def no2_approx_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of NO2 per station (rank error about n / accuracy)."""
    out = current.where(F.col("NO2").isNotNull()).groupBy("station_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("NO2", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return out.select(
        "station_name",
        "n",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def hourly_station_values(current: DataFrame, value: str) -> DataFrame:
    """Per (station, hour index): sum and count of non-null values of a measure."""
    return current.groupBy("station_name", hour_index("measured_at").alias("hour")).agg(
        F.sum(value).alias("s"), F.count(value).alias("n")
    )


def o3_daily_max_8h_mean(current: DataFrame, hours: int = 8, min_values: int = 6) -> DataFrame:
    """Per station and UTC day: greatest valid 8-hour running mean of O3 and valid window count.

    Each hourly (sum, count) is spread to the ``hours`` windows ending at
    h .. h+7 and summed there: a bounded fan-out aggregate, no per-station sort.
    """
    hourly = hourly_station_values(current, "O3").where(F.col("n") > 0)
    spread = hourly.withColumn("__off", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))).withColumn(
        "end", F.col("hour") + F.col("__off")
    )
    windows = (
        spread.groupBy("station_name", "end")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .where(F.col("n") >= min_values)
        .withColumn("mean", F.col("s") / F.col("n"))
    )
    day = utc_date(F.timestamp_micros(F.col("end") * F.lit(MICROS_PER_HOUR)))
    return windows.groupBy("station_name", day.alias("Date")).agg(
        F.max("mean").alias("max_8h_o3"), F.count(F.lit(1)).alias("windows")
    )


def no2_gap_fill(current: DataFrame, max_gap: int = 6) -> DataFrame:
    """Linear interpolation of NO2 over missing hours in gaps of at most ``max_gap`` hours.

    Known hours are hourly means of non-null NO2.  The next known hour is
    found by joining each known hour to hours a+1 .. a+max_gap+1 of the same
    station (a bounded fan-out equi-join) and keeping the nearest.
    """
    known = (
        current.where(F.col("station_name").isNotNull() & F.col("NO2").isNotNull())
        .groupBy("station_name", hour_index("measured_at").alias("a"))
        .agg(F.avg("NO2").alias("va"))
    )
    probe = known.withColumn("d", F.explode(F.sequence(F.lit(1), F.lit(max_gap + 1)))).withColumn(
        "b", F.col("a") + F.col("d")
    )
    right = known.select(F.col("station_name").alias("__s"), F.col("a").alias("__b"), F.col("va").alias("vb"))
    nxt = (
        probe.join(right, (probe["station_name"] == right["__s"]) & (probe["b"] == right["__b"]), "inner")
        .groupBy("station_name", "a", "va")
        .agg(F.min(F.struct("d", "vb")).alias("__n"))
        .select("station_name", "a", "va", F.col("__n.d").alias("d"), F.col("__n.vb").alias("vb"))
        .where(F.col("d") >= 2)
    )
    filled = nxt.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("d") - 1)))
    no2 = F.col("va") + (F.col("vb") - F.col("va")) * F.col("i") / F.col("d")
    return filled.select(
        "station_name",
        F.timestamp_micros((F.col("a") + F.col("i")) * F.lit(MICROS_PER_HOUR)).alias("hour"),
        no2.alias("no2"),
    )


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Spellings of station names grouped by normal form, with a canonical spelling each.

    Rows are counted per stored spelling first (partial aggregation), so the
    normalisation runs once per distinct spelling, not once per row.
    """
    per_spelling = (
        readings.where(F.col("station_name").isNotNull())
        .groupBy("station_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("__norm", name_key("station_name"))
    )
    per_form = per_spelling.groupBy("__norm").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("station_name").alias("s"))).alias("__best"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return per_spelling.join(per_form, "__norm").select(
        "station_name", F.col("__best.s").alias("canonical"), "rows", "spellings"
    )


def diurnal_no2_profile(current: DataFrame) -> DataFrame:
    """Per station and UTC hour of day (0-23): current readings and mean NO2.

    Shows the daily cycle (traffic peaks) of each station.
    """
    hod = (hour_index("measured_at") % 24).cast("int")
    return current.groupBy("station_name", hod.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("NO2").alias("no2_mean")
    )


def no2_monthly_mean_revisions(readings: DataFrame) -> DataFrame:
    """Every station's monthly NO2 mean as it stood after each load.

    A row counts from its own load until a later load sends its reading again:
    it is added to its station and month at the one and withdrawn at the other.
    Running totals of these changes give every load's state without a copy of
    the table for each.  The driver holds the numbers of the loads.
    """
    versions = latest_per_key(readings.where(F.col(KEY).isNotNull()), [KEY, "batch_no"], ["loaded_at"])
    replaced = F.lead("batch_no").over(Window.partitionBy(KEY).orderBy("batch_no"))
    rows = versions.select("station_name", month_start("Date").alias("month"), "NO2", "batch_no", replaced.alias("until"))
    change = lambda sign, load: F.struct(F.col(load).alias("load"), F.lit(sign).alias("sign"))
    changes = rows.select("station_name", "month", "NO2", F.inline(F.array(change(1, "batch_no"), change(-1, "until")))).where("load IS NOT NULL")
    totals = {"readings": F.sum("sign"), "measured": F.sum(F.when(F.col("NO2").isNotNull(), F.col("sign"))), "total": F.sum(F.col("sign") * F.col("NO2"))}
    per_load = changes.groupBy("station_name", "month", "load").agg(*[c.alias(name) for name, c in totals.items()])
    ordered = Window.partitionBy("station_name", "month").orderBy("load")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    states = per_load.select(
        "station_name", "month", "load", F.lead("load").over(ordered).alias("next_load"), *[F.sum(name).over(upto).alias(name) for name in totals]
    )
    loads = sorted(r[0] for r in readings.where(F.col(KEY).isNotNull()).select("batch_no").distinct().collect())
    valid = F.filter(F.lit(loads).cast("array<int>"), lambda b: (b >= F.col("load")) & (F.col("next_load").isNull() | (b < F.col("next_load"))))
    return states.where("readings > 0").select(
        F.explode(valid).alias("batch_no"), "station_name", "month", "readings",
        F.when(F.col("measured") > 0, F.col("total") / F.col("measured")).alias("no2_mean"),
    )


def station_pair_correlations(current: DataFrame) -> DataFrame:
    """Hours in common and Pearson correlation of NO2 for every two stations that share an hour.

    Readings are first reduced to one value per station and time.  Stations are
    then dealt into blocks, and a task correlates all stations of two blocks at
    once, so no row is made for each pair and hour.  More values mean more
    blocks, not larger ones.
    """
    # Equal readings keep their exact value; a mean could round it.
    value = F.when(F.min("NO2") == F.max("NO2"), F.min("NO2")).otherwise(F.avg("NO2"))
    hourly = current.where(F.col("station_name").isNotNull() & F.col("NO2").isNotNull()).groupBy("measured_at", "station_name").agg(value.alias("value"))
    # Readings without a time share none.
    timed = hourly.where(F.col("measured_at").isNotNull()).select("station_name", F.struct(F.unix_micros("measured_at").alias("t"), "value").alias("v"))
    packed = timed.groupBy("station_name").agg(F.array_sort(F.collect_list("v")).alias("v"))
    path = new_work_dir(current.sparkSession, "station-series")
    packed.select("station_name", F.col("v.t").alias("times"), F.col("v.value").alias("values")).write.parquet(path)
    series = current.sparkSession.read.parquet(path)

    stations, values = series.agg(F.count("*"), F.coalesce(F.sum(F.size("times")), F.lit(0))).first()
    blocks = max(8, -(-stations // BLOCK_STATIONS), -(-values // BLOCK_VALUES))
    own = F.pmod(F.xxhash64("station_name"), F.lit(blocks)).cast("int")
    other = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = other.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")).drop("other")
    return dealt.groupBy("first", "second").applyInArrow(correlate_blocks, "station_a string, station_b string, hours bigint, correlation double")


def load_outcomes(readings: DataFrame, before: DataFrame) -> DataFrame:
    """What became of the rows of each load: one row per ``batch_no`` of ``readings``.

    ``before`` is the keyed table as earlier loads left it.  Rows without a
    ``reading_id`` are rejected; of the others the latest per reading and load
    counts and the rest are repeats.  A counting row is added, unchanged or
    changed against the same reading's row of the latest earlier load.
    """
    received = readings.groupBy("batch_no").agg(F.count("*").alias("received"), F.count_if(F.col(KEY).isNull()).alias("rejected"))
    versions = latest_per_key(readings.where(F.col(KEY).isNotNull()), [KEY, "batch_no"], ["loaded_at"])
    content = F.struct("station_name", "Date", "measured_at", *MEASURES)
    both = versions.select(KEY, "batch_no", content.alias("now"), F.lit(True).alias("new")).unionByName(
        before.select(KEY, "batch_no", content.alias("now"), F.lit(False).alias("new"))
    )
    compared = both.withColumn("was", F.lag("now").over(Window.partitionBy(KEY).orderBy("batch_no"))).where("new")
    counted = compared.groupBy("batch_no").agg(
        F.count_if(F.col("was").isNull()).alias("added"),
        F.count_if(F.col("was").isNotNull() & (F.col("now") != F.col("was"))).alias("changed"),
        F.count_if(F.col("now") == F.col("was")).alias("unchanged"),
    )
    joined = received.join(counted, "batch_no", "left").fillna(0, ["added", "changed", "unchanged"])
    repeated = F.col("received") - F.col("rejected") - F.col("added") - F.col("changed") - F.col("unchanged")
    return joined.select("batch_no", "received", "rejected", repeated.alias("repeated"), "added", "changed", "unchanged")
