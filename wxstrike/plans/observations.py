"""Jobs over the observation store and the load ledger: cleaning, decoding, checks and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import times, weather
from ..functions.files import file_station, file_year
from ..operators.temporal import sized_broadcast
from ..settings import CORE_OBSERVATION_COLUMNS
from ..sources import tables as src
from .linking import list_linked_stations


def dedupe_observations(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct 16-field observation with the number of copies.

    NULLs group together. Copies are counted map-side first, so even a group holding a large
    share of all rows reaches the shuffle as one partial count per task.
    """
    obs = src.weather_obs(spark, tables)
    return obs.groupBy(*CORE_OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def decode_observation_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric temperature, dew point, wind, ceiling, visibility and pressure of every row."""
    obs = src.weather_obs(spark, tables)
    return obs.select(
        "STATION", "DATE", "REPORT_TYPE",
        weather.temperature_c("TMP").alias("temp_c"),
        weather.temperature_c("DEW").alias("dew_c"),
        weather.wind_direction_deg("WND").alias("wind_dir_deg"),
        weather.wind_speed_ms("WND").alias("wind_speed_ms"),
        weather.ceiling_m("CIG").alias("ceiling_m"),
        weather.visibility_m("VIS").alias("visibility_m"),
        weather.sea_level_pressure_hpa("SLP").alias("slp_hpa"),
    )


def station_observation_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per station: rows, first and last time, and the longest gap between consecutive times.

    A window over a whole station would put a busy station's rows in one task. The gap is found
    in two steps instead: consecutive distinct times within each (station, day), in parallel,
    and then between consecutive days of a station, over one row per day. The rows are read once, and repeated
    times are counted before anything is shuffled.
    """
    per_time = src.weather_obs(spark, tables).groupBy("STATION", "DATE").agg(F.count(F.lit(1)).alias("n"))
    within = (per_time.withColumn("day", F.to_date("DATE"))
              .withColumn("prev", F.lag("DATE").over(Window.partitionBy("STATION", "day").orderBy("DATE")))
              .groupBy("STATION", "day")
              .agg(F.sum("n").alias("n"), F.min("DATE").alias("lo"), F.max("DATE").alias("hi"),
                   F.max(times.minutes_between("prev", "DATE")).alias("gap_in")))
    # Rows without a time form a day of their own, before all others.
    across = (within.withColumn("prev_hi", F.lag("hi").over(Window.partitionBy("STATION").orderBy(F.col("day").asc_nulls_first())))
              .withColumn("gap", F.greatest("gap_in", times.minutes_between("prev_hi", "lo"))))
    return across.groupBy("STATION").agg(
        F.sum("n").alias("observations"), F.min("lo").alias("first_at"), F.max("hi").alias("last_at"),
        F.max("gap").alias("max_gap_minutes"))


def hourly_station_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """One observation per (station, rounded hour): the report closest to the top of the hour."""
    obs = src.weather_obs(spark, tables).select("STATION", "DATE", "TMP").withColumn(
        "hour", times.round_to_hour("DATE"))
    gap = F.abs(times.micros_between("hour", "DATE"))
    return (obs.groupBy("STATION", "hour")
            .agg(F.count(F.lit(1)).alias("reports"), F.min(F.struct(gap.alias("g"), "DATE", "TMP")).alias("b"))
            .select("STATION", "hour", F.col("b.DATE").alias("observed_at"), "reports", F.col("b.TMP").alias("TMP")))


def observation_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per loaded file: rows, stations, whether rows match the file's station and year, repeats.

    Rows are first counted per (file, 16 fields); each file's totals then come from that much
    smaller table, so a file with many copies is combined map-side.
    """
    obs = src.weather_obs(spark, tables)
    per_row = obs.groupBy("source_file", *CORE_OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    station_ok = F.coalesce(F.col("STATION") == file_station("source_file"), F.lit(False))
    year_ok = F.coalesce(F.year("DATE") == file_year("source_file"), F.lit(False))
    return (per_row.groupBy("source_file")
            .agg(F.sum("n").alias("rows"), F.count_distinct("STATION").alias("stations"),
                 F.bool_and(station_ok).alias("station_ok"), F.bool_and(year_ok).alias("year_ok"),
                 F.min("DATE").alias("first_at"), F.max("DATE").alias("last_at"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated")))


def linked_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Observations of stations that some airport is linked to (a size-checked semi-join)."""
    ids = sized_broadcast(list_linked_stations(spark, tables).withColumnRenamed("meteostation_id", "STATION"))
    return (src.weather_obs(spark, tables).join(ids, "STATION", "left_semi")
            .select("STATION", "DATE", "REPORT_TYPE", "TMP", "source_file"))


def yearly_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents (distinct ids) and observations per calendar year, and incidents per observation."""
    incidents = (src.strike_reports(spark, tables).select("INDEX_NR", F.year("INCIDENT_DATE").alias("year"))
                 .distinct().groupBy("year").agg(F.count(F.lit(1)).alias("incidents")))
    observations = (src.weather_obs(spark, tables).groupBy(F.year("DATE").alias("year"))
                    .agg(F.count(F.lit(1)).alias("observations")))
    both = incidents.join(observations, "year", "full_outer").filter(F.col("year").isNotNull())
    return both.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.coalesce("observations", F.lit(0)).alias("observations"),
    ).withColumn("ratio", F.when(F.col("observations") > 0,
                                 F.col("incidents").cast("double") / F.col("observations")))


def approx_distinct_stations_per_month(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per calendar month (HyperLogLog++, relative error ``rsd``)."""
    obs = src.weather_obs(spark, tables)
    return (obs.groupBy(F.trunc(F.to_date("DATE"), "month").alias("month"))
            .agg(F.approx_count_distinct("STATION", rsd).alias("stations")))


def approx_top_stations_by_observations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most rows, in one scan.

    Station cardinality is small next to the row count, so per-task partial counts are already
    a compact sketch: the scan is combined map-side, only one partial count per station and task
    is shuffled, and the counts are exact. The top ``k`` is taken without a global sort.
    """
    obs = src.weather_obs(spark, tables)
    counts = obs.groupBy("STATION").agg(F.count(F.lit(1)).alias("observations"))
    return counts.orderBy(F.desc("observations"), "STATION").limit(k)


def ledger_file_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Per ledger file: number of loads, first and last load time, latest load id."""
    return (src.load_ledger(spark, tables).groupBy("src")
            .agg(F.count(F.lit(1)).alias("loads"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"), F.max("id").alias("last_id")))


def load_duration_of(ledger: DataFrame) -> DataFrame:
    """One row: minutes between the first and the last load; NULL without loads."""
    return ledger.agg(times.minutes_between(F.min("loaded_at"), F.max("loaded_at")).alias("load_duration"))


def service_load_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes between the first and the last recorded load, for the status page."""
    return load_duration_of(src.load_ledger(spark, tables))
