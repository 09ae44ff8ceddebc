"""Jobs that load, filter and classify the station catalogue and the strike reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.geo import station_id
from ..operators import incidents as inc
from ..operators import stations as st
from ..settings import INCIDENT_CUTOFF, STATION_ACTIVE_SINCE, WINDOW_MINUTES
from ..sources import tables as src
from ..sources.files import read_station_csv
from ..sources.store import Store, checkpointed
from .common import open_store, staged


def located_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue stations that have a position (LAT and LON non-null, not NaN)."""
    return st.located_stations(src.isd_history(spark, tables))


def active_stations(spark: SparkSession, tables: str,
                    since: dt.datetime = STATION_ACTIVE_SINCE) -> DataFrame:
    """Catalogue stations whose END is on or after ``since``."""
    return st.active_stations(src.isd_history(spark, tables), since)


def station_ids(spark: SparkSession, tables: str) -> DataFrame:
    """USAF, WBAN and the 11-character station id of every catalogue row."""
    return src.isd_history(spark, tables).select("USAF", "WBAN", station_id("USAF", "WBAN").alias("meteostation_id"))


def load_station_catalogue(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Load the catalogue, keep located stations active since 2018, add the id and store it.

    The station table is written as a full replacement and the stored table is returned.
    """
    store = open_store(spark, store, "station-catalogue")
    return store.replace(st.station_catalogue(src.isd_history(spark, tables)), "stations")


def load_station_csv(spark: SparkSession, path: str, store: Store | None = None) -> DataFrame:
    """Store the located, active stations of a downloaded catalogue, given as CSV text, with their ids."""
    store = open_store(spark, store, "station-csv")
    return store.replace(st.station_catalogue(read_station_csv(spark, path)), "stations")


def load_strike_reports(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Store the strike reports unchanged, partitioned by INCIDENT_YEAR, as a full replacement."""
    store = open_store(spark, store, "strike-reports")
    reports = src.strike_reports(spark, tables)
    # No shuffle before the write: a year may hold most rows, so every task writes its own rows
    # (Spark sorts each task's rows by year and keeps one file open at a time).
    store.replace(reports, "incidents", partition_by=["INCIDENT_YEAR"])
    stored = store.read(spark, "incidents", reports.schema)
    return stored.select(*reports.columns)


def located_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Reports naming an airport and carrying both coordinates."""
    return inc.located_incidents(src.strike_reports(spark, tables)).select(
        "INDEX_NR", "AIRPORT_ID", "LATITUDE", "LONGITUDE")


def incidents_after_cutoff(spark: SparkSession, tables: str,
                           cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Reports dated strictly after the cutoff."""
    return inc.incidents_after(src.strike_reports(spark, tables), cutoff).select("INDEX_NR", "INCIDENT_DATE", "TIME")


def valid_incident_times(spark: SparkSession, tables: str) -> DataFrame:
    """Reports whose TIME passes the lenient clock pattern."""
    return inc.valid_times(src.strike_reports(spark, tables), "lenient").select("INDEX_NR", "TIME")


def strict_incident_times(spark: SparkSession, tables: str) -> DataFrame:
    """Reports whose TIME is exactly a valid HH:MM."""
    return inc.valid_times(src.strike_reports(spark, tables), "strict").select("INDEX_NR", "TIME")


def time_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count of reports per time class (ok, missing, bad_pattern, unparseable)."""
    return (inc.with_time_class(src.strike_reports(spark, tables).select("TIME"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


def quarantine_bad_times(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Reports whose time is not ok, with the reason, appended to the quarantine side table.

    Every run writes under a key of its own and returns what it wrote itself.
    """
    store, run = open_store(spark, store, "quarantine"), uuid.uuid4().hex
    bad = inc.quarantined_times(src.strike_reports(spark, tables))
    store.append(bad.withColumn("run", F.lit(run)), "quarantine", partition_by=["run"])
    schema = StructType([*bad.schema.fields, StructField("run", StringType())])
    return store.read(spark, "quarantine", schema).filter(F.col("run") == run).drop("run")


def stage_incidents(spark: SparkSession, tables: str, store: Store | None = None,
                    cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Valid reports after the cutoff with exact and hour-rounded times, stored for later joins."""
    store = open_store(spark, store, "staged")
    return store.replace(staged(spark, tables, cutoff), "staged")


def incident_time_windows(spark: SparkSession, tables: str,
                          tolerance_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Each staged incident with its closed window of +/- ``tolerance_minutes``."""
    return inc.with_window(staged(spark, tables), tolerance_minutes).select(
        "INDEX_NR", "raw_incidented_at", "started_at", "ended_at")


def new_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Reports of the newer export whose INDEX_NR is not yet stored."""
    fresh = inc.new_reports(src.strike_updates(spark, tables), src.strike_reports(spark, tables))
    return fresh.select("INDEX_NR", "INCIDENT_DATE", "TIME", "AIRPORT_ID", "LATITUDE", "LONGITUDE", "LUPDATE")


def merge_strike_updates(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Upsert the newer export into the stored incident table, one row per INDEX_NR.

    The stored incident table (the reports, when nothing is stored yet) is merged with the
    updates and the result replaces it. The merge is checkpointed first, so the overwrite never
    reads the files it replaces. Merging the same update again changes nothing.
    """
    store = open_store(spark, store, "merge-updates")
    reports = src.strike_reports(spark, tables)
    current = store.read(spark, "incidents", reports.schema)
    if current.isEmpty():
        current = reports
    merged = checkpointed(inc.merge_reports(current, src.strike_updates(spark, tables)))
    stored = store.replace(merged, "incidents", partition_by=["INCIDENT_YEAR"])
    return stored.select("INDEX_NR", "INCIDENT_DATE", "TIME", "AIRPORT_ID", "LATITUDE", "LONGITUDE",
                         "COST_REPAIRS", "DAMAGE_LEVEL", "SPECIES", "REMARKS", "LUPDATE")
