"""Enrichment: the worklist of incidents, the observation attached to each, and its reports.

The enriched table is append-only. A run enriches only incidents not yet stored, either by
report id (``resume='keys'``, the recommended mode, which also picks up late and tied reports) or
after the latest stored incident time (``resume='watermark'``, compatible with earlier runs, which
skips new reports at or before that time). Rows are materialised (checkpointed) before they are
appended, so a retried task or stage cannot append different rows, and a rerun appends nothing.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions import times, weather
from ..operators import incidents as inc
from ..operators import fallback, temporal
from ..operators.temporal import ENRICHED_COLUMNS, WORKLIST_COLUMNS
from ..schemas import ENRICHED
from ..settings import DEFAULT_WATERMARK, INCIDENT_CUTOFF
from ..sources import tables as src
from ..sources.store import Store, checkpointed
from .common import compute_links, open_store, staged, station_table, stored_links, worklist

RESUME_MODES = ("keys", "watermark")
ENRICHED_ROUNDS = StructType(ENRICHED.fields + [StructField("round", LongType())])


# --------------------------------------------------------------------------- worklist

def build_enrichment_worklist(spark: SparkSession, tables: str,
                              watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Valid reports after the cutoff with their linked station and +/- 30 minute window."""
    return worklist(spark, tables, compute_links(spark, tables), watermark)


def worklist_after_watermark(spark: SparkSession, tables: str,
                             watermark: dt.datetime = dt.datetime(2018, 6, 30, 12, 0)) -> DataFrame:
    """Worklist rows strictly later than ``watermark``."""
    wl = build_enrichment_worklist(spark, tables)
    return wl.filter(F.col("raw_incidented_at") > F.lit(watermark).cast("timestamp_ntz"))


def ordered_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """The worklist in incident-time order with its 1-based position."""
    return temporal.ordered_worklist(build_enrichment_worklist(spark, tables))


def observations_in_window(spark: SparkSession, tables: str) -> DataFrame:
    """Every observation of an incident's station inside its window, as candidate pairs."""
    wl = checkpointed(build_enrichment_worklist(spark, tables))
    pairs = temporal.observations_in_window(wl, src.weather_obs(spark, tables), ["REPORT_TYPE", "TMP"])
    return pairs.select("INDEX_NR", "meteostation_id", "raw_incidented_at",
                        F.col("obs_DATE").alias("observed_at"), F.col("obs_REPORT_TYPE").alias("REPORT_TYPE"),
                        F.col("obs_TMP").alias("TMP"))


# --------------------------------------------------------------------------- enrichment runs

def high_watermark_of(enriched: DataFrame, default: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """One row: the latest stored incident time, or ``default`` for an empty table."""
    return enriched.agg(F.coalesce(F.max("raw_incidented_at"), F.lit(default).cast("timestamp_ntz"))
                        .alias("watermark"))


def enrich_run(spark: SparkSession, full_worklist: DataFrame, observations: DataFrame, store: Store,
               resume: str = "keys", pick: str = "earliest", table: str = "enriched",
               default_watermark: dt.datetime = DEFAULT_WATERMARK) -> bool:
    """Enrich the worklist rows not yet in ``table`` and append them; True when rows were appended."""
    if resume not in RESUME_MODES:
        raise ValueError(f"unknown resume mode {resume!r}; expected one of {RESUME_MODES}")
    enriched = store.read(spark, table, ENRICHED)
    if resume == "watermark":
        mark = high_watermark_of(enriched, default_watermark).first()["watermark"]
        todo = full_worklist.filter(F.col("raw_incidented_at") > F.lit(mark).cast("timestamp_ntz"))
    else:
        todo = full_worklist.join(enriched.select("INDEX_NR"), "INDEX_NR", "left_anti")
    todo = checkpointed(todo)
    if todo.isEmpty():
        return False
    rows = checkpointed(temporal.attach_observation(todo, observations, pick).select(*ENRICHED_COLUMNS))
    store.append(rows, table)
    return True


def enrich_incidents_with_weather(spark: SparkSession, tables: str, store: Store | None = None,
                                  pick: str = "earliest", observations: DataFrame | None = None) -> DataFrame:
    """Attach to each worklist incident the earliest observation in its window and store the rows.

    ``observations`` defaults to the input table; rows ingested from files are passed as
    ``plans.files.stored_observations(spark, store)``.
    """
    store = open_store(spark, store, "enrich")
    links = stored_links(spark, tables, store)
    wl = worklist(spark, tables, links)
    if observations is None:
        observations = src.weather_obs(spark, tables)
    enrich_run(spark, wl, observations, store, resume="keys", pick=pick)
    return store.read(spark, "enriched", ENRICHED)


def attach_nearest_observation(spark: SparkSession, tables: str) -> DataFrame:
    """Like the enrichment, but the chosen observation is the one closest in time."""
    wl = checkpointed(build_enrichment_worklist(spark, tables))
    return temporal.attach_observation(wl, src.weather_obs(spark, tables), pick="nearest")


def high_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """The latest incident time in the enriched table: where the next run resumes."""
    return high_watermark_of(enrich_incidents_with_weather(spark, tables))


def _two_runs(spark: SparkSession, tables: str, resume: str, store: Store | None) -> DataFrame:
    store = open_store(spark, store, f"enrich-resume-{resume}")
    obs = src.weather_obs(spark, tables)
    links = stored_links(spark, tables, store)
    reports = src.strike_reports(spark, tables)
    enrich_run(spark, worklist(spark, tables, links, watermark=None, reports=reports), obs, store, resume)
    # Run 2 sees the reports plus the newer export's reports whose id is not yet in them.
    grown = reports.unionByName(inc.new_reports(src.strike_updates(spark, tables), reports))
    wl2 = checkpointed(worklist(spark, tables, links, watermark=None, reports=grown))
    enrich_run(spark, wl2, obs, store, resume)
    enrich_run(spark, wl2, obs, store, resume)  # a rerun with no new data appends nothing
    return store.read(spark, "enriched", ENRICHED)


def enrich_incidents_resume_watermark(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Two enrichment runs resuming after the latest stored incident time."""
    return _two_runs(spark, tables, "watermark", store)


def enrich_incidents_resume_keys(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Two enrichment runs resuming by report id, which also picks up late and tied reports."""
    return _two_runs(spark, tables, "keys", store)


def enrich_in_batches(spark: SparkSession, full_worklist: DataFrame, observations: DataFrame, store: Store,
                      batch_size: int = 64, table: str = "enriched_batches",
                      max_rounds: int | None = None) -> int:
    """Enrich in rounds of ``batch_size`` rows, oldest first, appending each round before the next.

    Every worklist row gets its round number from its place in (raw_incidented_at, INDEX_NR)
    order, and the enrichment itself is computed once for all rows, which are written as one file per
    round. Appending a round moves its file into the table, so a round costs no job of its own. Its rows
    carry their round number, so the stored rows record progress: a restart
    reads the largest stored round and continues after it. ``max_rounds`` stops early (as a stop
    of the job would). Returns the number of rounds run.
    """
    stored = store.read(spark, table, ENRICHED_ROUNDS)
    done = stored.agg(F.max("round")).first()[0]
    start = -1 if done is None else int(done)
    pending = full_worklist.join(stored.select("INDEX_NR"), "INDEX_NR", "left_anti")
    ordered = temporal.ordered_worklist(pending)
    numbered = ordered.select(*WORKLIST_COLUMNS, (F.floor((F.col("position") - 1) / batch_size) + start + 1)
                              .cast("bigint").alias("round"))
    enriched = (temporal.attach_observation(numbered.drop("round"), observations)
                .join(numbered.select("INDEX_NR", "round"), "INDEX_NR").select(*ENRICHED_ROUNDS.names))
    pending = store.replace(enriched.withColumn("of_round", F.col("round")).repartition("round"), f"{table}_pending", partition_by=["of_round"])
    files = sorted((int(n), file) for file in pending.inputFiles() for n in re.findall(r"/of_round=(\d+)/", file))
    rounds = 0
    for r, own in groupby(files, key=lambda f: f[0]):
        if max_rounds is not None and rounds >= max_rounds:
            break
        for _, file in own:
            store.append_file(spark, file, table, f"round-{r:08}-{file.rpartition('/')[2]}")
        rounds += 1
    return rounds


def enrich_in_batches_until_done(spark: SparkSession, tables: str, store: Store | None = None,
                                 batch_size: int = 64) -> DataFrame:
    """Enrich the worklist in bounded rounds, oldest incidents first, until nothing is left."""
    store = open_store(spark, store, "enrich-batches")
    links = stored_links(spark, tables, store)
    wl = checkpointed(worklist(spark, tables, links))
    enrich_in_batches(spark, wl, src.weather_obs(spark, tables), store, batch_size)
    return store.read(spark, "enriched_batches", ENRICHED_ROUNDS).select(*ENRICHED_COLUMNS)


def nearest_station_with_observation(spark: SparkSession, tables: str) -> DataFrame:
    """For each valid located incident, the nearest station that has an observation in its window.

    Stations are ranked by distance from the report's own position; the first ranked station
    with data is returned with its rank, distance and earliest observation time in the window.
    """
    reports = src.strike_reports(spark, tables)
    positions = (reports.select("INDEX_NR", F.col("LATITUDE").alias("air_lat"), F.col("LONGITUDE").alias("air_lon"))
                 .filter(F.col("air_lat").isNotNull() & F.col("air_lon").isNotNull())
                 .dropDuplicates(["INDEX_NR"]))
    incidents = inc.with_window(staged(spark, tables, reports=reports).join(positions, "INDEX_NR"))
    return fallback.nearest_station_with_data(incidents, station_table(spark, tables), src.weather_obs(spark, tables))


# --------------------------------------------------------------------------- exact-time joins

def join_strike_weather_midnight(spark: SparkSession, tables: str,
                                 cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Reports after the cutoff paired with observations taken exactly at their date (midnight)."""
    reports = inc.incidents_after(src.strike_reports(spark, tables), cutoff)
    return temporal.join_weather_at_midnight(reports, compute_links(spark, tables), src.weather_obs(spark, tables))


def join_strike_weather_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Staged incidents paired with observations taken exactly at the incident's rounded hour."""
    return temporal.join_weather_on_hour(staged(spark, tables), compute_links(spark, tables),
                                         src.weather_obs(spark, tables))


# --------------------------------------------------------------------------- reports

def station_date_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """First and last incident time and incident count per linked station of the worklist."""
    return (build_enrichment_worklist(spark, tables).groupBy("meteostation_id")
            .agg(F.min("raw_incidented_at").alias("first_incident_at"),
                 F.max("raw_incidented_at").alias("last_incident_at"),
                 F.count(F.lit(1)).alias("incidents")))


def station_years_needed(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar years of observation files each station's incident windows need."""
    wl = build_enrichment_worklist(spark, tables)
    years = wl.select("meteostation_id", F.explode(F.array(F.year("started_at"), F.year("ended_at"))).alias("y"))
    return (years.groupBy("meteostation_id").agg(F.array_sort(F.collect_set("y")).alias("years"))
            .withColumn("single_year", F.size("years") == 1))


def incident_enrichment_accounting(spark: SparkSession, tables: str,
                                   cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Every report id's first applicable outcome: before_cutoff, bad_time, no_link or worklist."""
    reports = src.strike_reports(spark, tables).dropDuplicates(["INDEX_NR"])
    links = compute_links(spark, tables).select(F.col("airport_id").alias("_aid"))
    outcome = (F.when(F.col("INCIDENT_DATE") <= F.lit(cutoff).cast("timestamp_ntz"), "before_cutoff")
               .when(times.time_class("TIME") != "ok", "bad_time")
               .when(F.col("_aid").isNull(), "no_link")
               .otherwise("worklist"))
    joined = reports.join(temporal.sized_broadcast(links), reports["AIRPORT_ID"] == F.col("_aid"), "left")
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("reports"))


def match_rate_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    """Per airport: worklist incidents, how many found an observation, and the rate."""
    store = open_store(spark, None, "match-rate")
    enriched = enrich_incidents_with_weather(spark, tables, store)
    airports = staged(spark, tables).select("INDEX_NR", "airport_id")
    return (enriched.join(airports, "INDEX_NR")
            .groupBy("airport_id", "meteostation_id")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("observed_at").alias("matched"))
            .withColumn("match_rate", F.col("matched").cast("double") / F.col("incidents")))


def monthly_match_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar month of the incident time: worklist incidents, how many found an observation,
    and the share, to see whether coverage of the weather archive changes over time."""
    enriched = enrich_incidents_with_weather(spark, tables, open_store(spark, None, "monthly-match-rate"))
    month = F.trunc(F.to_date("raw_incidented_at"), "month").alias("month")
    return (enriched.groupBy(month)
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("observed_at").alias("matched"))
            .withColumn("match_rate", F.col("matched").cast("double") / F.col("incidents")))


def flatten_enriched_weather(spark: SparkSession, tables: str) -> DataFrame:
    """The stored JSON observation of each enriched incident as plain weather columns."""
    enriched = attach_nearest_observation(spark, tables)
    obs = F.from_json("json_data", "REPORT_TYPE string, TMP string, DEW string, WND string, "
                                   "VIS string, CIG string, SLP string")
    return enriched.select("INDEX_NR", "observed_at", obs.alias("o")).select(
        "INDEX_NR", "observed_at", *[F.col(f"o.{c}").alias(c) for c in
                                     ["REPORT_TYPE", "TMP", "DEW", "WND", "VIS", "CIG", "SLP"]])


VISIBILITY_BANDS = ["none", "<1600", "1600-4999", "5000-9999", ">=10000"]


def visibility_band(visibility: Column) -> Column:
    """The band of a visibility in metres, ``none`` without one."""
    return (F.when(visibility.isNull(), "none").when(visibility < 1600, "<1600").when(visibility < 5000, "1600-4999")
            .when(visibility < 10000, "5000-9999").otherwise(">=10000"))


def damage_by_visibility(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents, damaged incidents and damage rate per band of visibility at the time."""
    enriched = attach_nearest_observation(spark, tables)
    vis = weather.visibility_m(F.get_json_object("json_data", "$.VIS"))
    band = visibility_band(vis)
    damage = (src.strike_reports(spark, tables).select("INDEX_NR", "INDICATED_DAMAGE")
              .dropDuplicates(["INDEX_NR"]))
    return (enriched.join(damage, "INDEX_NR", "left")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(F.col("INDICATED_DAMAGE") == 1, 1)).alias("damaged"))
            .withColumn("damage_rate", F.col("damaged").cast("double") / F.col("incidents")))


def strike_rate_by_visibility(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents per thousand observed station-hours, by band of the hour's lowest visibility.

    How often each visibility occurs comes from the linked stations' observations, one value per station and clock
    hour. Hours and incidents meet in one outer join, so the observations are read once.
    """
    links = checkpointed(compute_links(spark, tables))
    linked = temporal.sized_broadcast(links.select(F.col("meteostation_id").alias("STATION")).dropna().distinct())
    observed = (src.weather_obs(spark, tables).select("STATION", times.floor_to_hour("DATE").alias("hour"), weather.visibility_m("VIS").alias("visibility"))
                .filter(F.col("visibility").isNotNull()).join(linked, "STATION", "left_semi")
                .groupBy("STATION", "hour").agg(F.min("visibility").alias("visibility")))
    struck = (worklist(spark, tables, links).groupBy(F.col("meteostation_id").alias("STATION"), times.floor_to_hour("raw_incidented_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    hours = F.count("visibility").alias("station_hours")
    return (observed.join(struck, ["STATION", "hour"], "full_outer").groupBy(visibility_band(F.col("visibility")).alias("band"))
            .agg(hours, F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents"))
            .withColumn("incidents_per_1000_hours", F.when(F.col("station_hours") > 0, 1000.0 * F.col("incidents") / F.col("station_hours"))))


def weather_before_incident(spark: SparkSession, tables: str, hours: int = 24) -> DataFrame:
    """How the weather developed at each incident's station in the ``hours`` before it.

    Number of observation times, lowest and highest temperature, strongest wind, lowest visibility, and how much
    the pressure changed from its first to its last reading.
    """
    wl = checkpointed(build_enrichment_worklist(spark, tables))
    before = wl.withColumns({"started_at": F.col("raw_incidented_at") - times.minutes(60 * hours), "ended_at": F.col("raw_incidented_at")})
    pairs = temporal.observations_in_window(before, src.weather_obs(spark, tables), ["TMP", "WND", "VIS", "SLP"])
    temp, pressure = weather.temperature_c("obs_TMP"), weather.sea_level_pressure_hpa("obs_SLP")
    per_time = pairs.groupBy("INDEX_NR", "obs_DATE").agg(
        F.min(temp).alias("temp_min_c"), F.max(temp).alias("temp_max_c"), F.max(weather.wind_speed_ms("obs_WND")).alias("wind_max_ms"),
        F.min(weather.visibility_m("obs_VIS")).alias("visibility_min_m"), F.min(pressure).alias("slp"))
    read_at = F.when(F.col("slp").isNotNull(), F.col("obs_DATE"))
    found = per_time.groupBy("INDEX_NR").agg(
        F.count(F.lit(1)).alias("observation_times"), F.min("temp_min_c").alias("temp_min_c"), F.max("temp_max_c").alias("temp_max_c"),
        F.max("wind_max_ms").alias("wind_max_ms"), F.min("visibility_min_m").alias("visibility_min_m"),
        (F.max_by("slp", read_at) - F.min_by("slp", read_at)).alias("slp_change_hpa"))
    return wl.select("INDEX_NR").join(found, "INDEX_NR", "left").withColumn("observation_times", F.coalesce("observation_times", F.lit(0)).cast("bigint"))
