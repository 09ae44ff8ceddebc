"""The analysts' table: every current strike report with its decoded weather, or the reason why it has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times, weather
from ..operators import incidents as inc
from ..operators import spatial, stations, temporal
from ..settings import INCIDENT_CUTOFF
from ..sources import tables as src
from ..sources.store import Store, checkpointed
from .common import open_store, worklist

REPORT_COLUMNS = ["INDEX_NR", "INCIDENT_DATE", "AIRPORT_ID", "SPECIES", "DAMAGE_LEVEL"]


def decoded(obs: str) -> list:
    """The numeric weather fields of an observation struct."""
    return [
        weather.temperature_c(f"{obs}.TMP").alias("temp_c"), weather.temperature_c(f"{obs}.DEW").alias("dew_c"),
        weather.wind_speed_ms(f"{obs}.WND").alias("wind_speed_ms"), weather.ceiling_m(f"{obs}.CIG").alias("ceiling_m"),
        weather.visibility_m(f"{obs}.VIS").alias("visibility_m"), weather.sea_level_pressure_hpa(f"{obs}.SLP").alias("slp_hpa")]


def build_incident_weather_mart(spark: SparkSession, tables: str, observations: DataFrame, store: Store | None = None) -> DataFrame:
    """Build the analysts' table from the newest reports, the later station catalogue and ``observations``.

    Stations, incidents, links and reports with bad times are stored on the way. Every report has one row, whose
    ``outcome`` is 'before_cutoff', 'bad_time', 'no_link', 'no_observation' or 'enriched'. The table is replaced as a
    whole, so running the job again leaves the same rows.
    """
    store = open_store(spark, store, "mart")
    catalogue = store.replace(stations.station_catalogue(src.read_table(spark, tables, "isd_history_later")), "stations")
    merged = inc.merge_reports(src.strike_reports(spark, tables), src.strike_updates(spark, tables))
    reports = store.replace(merged, "incidents", partition_by=["INCIDENT_YEAR"])
    links = store.replace(spatial.link_airports(spatial.airport_points(reports), catalogue), "links")
    store.replace(inc.quarantined_times(reports), "quarantine")

    wl = checkpointed(worklist(spark, tables, links, watermark=None, reports=reports))
    chosen = temporal.pick_observation(temporal.observations_in_window(wl, observations))
    found = (wl.select("INDEX_NR", "raw_incidented_at", "meteostation_id", F.lit(True).alias("listed")).join(chosen, "INDEX_NR", "left"))
    distances = temporal.sized_broadcast(links.select(F.col("airport_id").alias("AIRPORT_ID"), F.col("distance").alias("link_distance")))
    rows = reports.select(*REPORT_COLUMNS, "TIME").join(found, "INDEX_NR", "left").join(distances, "AIRPORT_ID", "left")
    outcome = (F.when(F.col("INCIDENT_DATE") <= F.lit(INCIDENT_CUTOFF).cast("timestamp_ntz"), "before_cutoff")
               .when(times.time_class("TIME") != "ok", "bad_time").when(F.col("listed").isNull(), "no_link")
               .when(F.col("observed_at").isNull(), "no_observation").otherwise("enriched"))
    return store.replace(rows.select(*REPORT_COLUMNS, outcome.alias("outcome"), "raw_incidented_at", "meteostation_id",
                                     F.when(F.col("listed"), F.col("link_distance")).alias("distance"), "observed_at", *decoded("obs")), "incident_weather")
