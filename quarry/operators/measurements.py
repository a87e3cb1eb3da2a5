"""Station readings and sensor exports as one long table of measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.latest import latest_per_key
from quarry.operators import air, sensors

# Common pollutant names of each network's columns.
STATION_POLLUTANTS = {"NO2": "NO2", "O3": "O3", "PM10": "PM10", "SO2": "SO2", "CO": "CO"}
SENSOR_POLLUTANTS = {
    "pm25_ugm3": "PM2.5", "pm10_ugm3": "PM10", "no_ugm3": "NO", "no2_ugm3": "NO2", "so2_ugm3": "SO2",
    "co_mgm3": "CO", "ozone_ugm3": "O3", "benzene_ugm3": "Benzene", "toluene_ugm3": "Toluene", "temp_c": "Temp",
}
# Units other than ug/m3.
UNITS = {"CO": "mg/m3", "Temp": "degree C"}


def _long(rows: DataFrame, network: str, site: str, time: str, pollutants: dict[str, str]) -> DataFrame:
    """One row per non-null measure."""
    measures = F.array(*[
        F.struct(F.lit(name).alias("pollutant"), F.lit(UNITS.get(name, "ug/m3")).alias("unit"), F.col(column).alias("value"))
        for column, name in pollutants.items()
    ])
    named = rows.select(F.lit(network).alias("network"), F.col(site).alias("site"), F.col(time).alias("measured_at"), F.inline(measures))
    return named.where(F.col("value").isNotNull())


def long_measurements(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Current station readings and one sensor row per site and hour, a row for each measure.

    Of repeated sensor hours the row from the greatest file name counts, so a
    revised export replaces the first one.
    """
    hours = latest_per_key(series, ["site", "from_date"], ["source_file", *sensors.MEASURES])
    stations = _long(air.current_readings(readings), "station", "station_name", "measured_at", STATION_POLLUTANTS)
    return stations.unionByName(_long(hours, "sensor", "site", "from_date", SENSOR_POLLUTANTS))
