"""Attaching weather observations to incidents by time.

An incident's lookup window is ``[t - 30 min, t + 30 min]``, closed at both ends. A range join on
station alone would compare each incident with every observation of its station, so the join is
an equi-join on (station, clock hour): the incident side is exploded into the hours its window
touches (two for a one-hour window) and every observation lies in exactly one hour, so no pair is
produced twice. The exact window test is a residual filter.

The incident side (one row per incident and hour) is broadcast when a count proves it small;
then the observation table is scanned once, without a shuffle, and pruned to the worklist's time
range by a filter Parquet can use for row-group skipping. Otherwise both sides are shuffled on
(station, hour), which spreads even a station with a large share of all rows over many keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import times
from ..functions.weather import observation_json
from ..settings import BROADCAST_MAX_ROWS, CORE_OBSERVATION_COLUMNS, DEFAULT_WATERMARK, WINDOW_MINUTES
from .incidents import with_window
from .ordering import with_position

WORKLIST_COLUMNS = ["INDEX_NR", "meteostation_id", "raw_incidented_at", "started_at", "ended_at"]
ENRICHED_COLUMNS = WORKLIST_COLUMNS + ["observed_at", "json_data"]
PICK_RULES = ("earliest", "nearest")


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when counting it proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def build_worklist(staged: DataFrame, links: DataFrame,
                   watermark: dt.datetime | Column | None = DEFAULT_WATERMARK,
                   tolerance_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Staged incidents joined to their airport's station, after ``watermark``, with windows.

    ``links`` has one row per airport id, so the inner join keeps one row per incident;
    incidents of unlinked airports drop out. The link table is broadcast when its count allows.
    """
    lk = sized_broadcast(links.select("airport_id", "meteostation_id"))
    wl = staged.join(lk, "airport_id", "inner")
    if watermark is not None:
        w = watermark if isinstance(watermark, Column) else F.lit(watermark).cast("timestamp_ntz")
        wl = wl.filter(F.col("raw_incidented_at") > w)
    return with_window(wl, tolerance_minutes).select(*WORKLIST_COLUMNS)


def _window_hours(started: str, ended: str) -> Column:
    """Every clock hour the closed window touches."""
    return F.explode(F.sequence(times.floor_to_hour(started), times.floor_to_hour(ended),
                                F.expr("INTERVAL 1 HOUR")))


def observations_in_window(worklist: DataFrame, observations: DataFrame,
                           obs_columns: list[str] | None = None) -> DataFrame:
    """Every (worklist row, observation) pair with STATION = station and DATE in the window.

    Returns the worklist columns plus the requested observation columns (prefixed ``obs_``).
    Repeated observation rows give repeated pairs.
    """
    obs_columns = obs_columns or CORE_OBSERVATION_COLUMNS
    keep = list(dict.fromkeys(["STATION", "DATE"] + obs_columns))
    # One pass over the (small) worklist gives the exploded row count for the broadcast check and
    # the time range for pruning the observation scan.
    wl = worklist.withColumn("_hour", _window_hours("started_at", "ended_at"))
    bounds = wl.agg(F.count(F.lit(1)).alias("n"), F.min("started_at").alias("lo"),
                    F.max("ended_at").alias("hi")).first()
    if bounds["n"] <= BROADCAST_MAX_ROWS:
        wl = F.broadcast(wl)
    obs = observations.select(*keep)
    if bounds is not None and bounds["lo"] is not None:
        # A literal range on DATE reaches the Parquet scan and skips row groups outside it.
        obs = obs.filter((F.col("DATE") >= F.lit(bounds["lo"]).cast("timestamp_ntz"))
                         & (F.col("DATE") <= F.lit(bounds["hi"]).cast("timestamp_ntz")))
    obs = obs.select(*[F.col(c).alias(f"obs_{c}") for c in keep]).withColumn(
        "_hour", times.floor_to_hour("obs_DATE"))
    pairs = wl.join(obs, (wl["meteostation_id"] == obs["obs_STATION"]) & (wl["_hour"] == obs["_hour"]))
    return (pairs.filter((F.col("obs_DATE") >= F.col("started_at")) & (F.col("obs_DATE") <= F.col("ended_at")))
            .select(*worklist.columns, *[F.col(f"obs_{c}") for c in keep]))


def pick_observation(pairs: DataFrame, pick: str = "earliest") -> DataFrame:
    """One chosen observation per INDEX_NR.

    ``earliest``: the smallest signed difference DATE - t, i.e. the earliest DATE in the window.
    ``nearest``: the smallest |DATE - t|, ties to the earlier DATE.
    Remaining ties (rows at the same DATE) go to the smallest field values, so the choice is
    deterministic. Returns INDEX_NR, observed_at and ``obs`` (the 16 core fields as a struct).
    """
    if pick not in PICK_RULES:
        raise ValueError(f"unknown pick rule {pick!r}; expected one of {PICK_RULES}")
    fields = [F.col(f"obs_{c}").alias(c) for c in CORE_OBSERVATION_COLUMNS]
    if pick == "earliest":
        key = F.struct(*fields)
    else:
        gap = F.abs(times.micros_between("raw_incidented_at", "obs_DATE"))
        key = F.struct(gap.alias("_gap"), *fields)
    chosen = pairs.groupBy("INDEX_NR").agg(F.min(key).alias("k"))
    return chosen.select("INDEX_NR", F.col("k.DATE").alias("observed_at"),
                         F.struct(*[F.col(f"k.{c}").alias(c) for c in CORE_OBSERVATION_COLUMNS]).alias("obs"))


def attach_observation(worklist: DataFrame, observations: DataFrame, pick: str = "earliest") -> DataFrame:
    """One row per worklist row with the chosen observation of its window, or ``'{}'``."""
    pairs = observations_in_window(worklist, observations)
    chosen = pick_observation(pairs, pick)
    return (worklist.join(chosen, "INDEX_NR", "left")
            .select(*WORKLIST_COLUMNS, "observed_at", observation_json(F.col("obs")).alias("json_data")))


def _joined_at(incidents: DataFrame, observations: DataFrame, at: str) -> DataFrame:
    """Incidents with DATE, once per observation that their station took exactly at the time ``at``.

    The wanted (station, time) pairs go first: their range of time reaches the scan, and only
    observations at these pairs are counted. The count restores repeated rows after the join.
    """
    wanted = incidents.select(F.col("meteostation_id").alias("STATION"), F.col(at).alias("DATE")).dropna().distinct()
    span = wanted.agg(F.count(F.lit(1)).alias("n"), F.min("DATE").alias("lo"), F.max("DATE").alias("hi")).first()
    small = span["n"] <= BROADCAST_MAX_ROWS
    obs = observations.select("STATION", "DATE").filter(F.col("DATE").between(
        F.lit(span["lo"]).cast("timestamp_ntz"), F.lit(span["hi"]).cast("timestamp_ntz")))
    obs = obs.join(F.broadcast(wanted) if small else wanted, ["STATION", "DATE"], "left_semi")
    counts = obs.groupBy("STATION", "DATE").agg(F.count(F.lit(1)).alias("_n"))
    counts = F.broadcast(counts) if small else counts
    joined = incidents.join(counts, (F.col("meteostation_id") == counts["STATION"]) & (F.col(at) == counts["DATE"]), "left")
    return joined.withColumn("_k", F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("_n"), F.lit(1)).cast("int"))))


def join_weather_at_midnight(reports: DataFrame, links: DataFrame, observations: DataFrame) -> DataFrame:
    """Reports paired with their station's observations taken exactly at INCIDENT_DATE, a midnight."""
    lk = sized_broadcast(links.select(F.col("airport_id").alias("_aid"), "meteostation_id"))
    r = reports.select("INDEX_NR", "AIRPORT_ID", "INCIDENT_DATE")
    return (_joined_at(r.join(lk, r["AIRPORT_ID"] == lk["_aid"], "left"), observations, "INCIDENT_DATE")
            .select(F.col("AIRPORT_ID").alias("airport_id"), F.col("INCIDENT_DATE").alias("incidented_at"),
                    "INDEX_NR", F.col("DATE").alias("dated_at")))


def join_weather_on_hour(staged: DataFrame, links: DataFrame, observations: DataFrame) -> DataFrame:
    """Staged incidents paired with their station's observations taken exactly at the rounded hour."""
    lk = sized_broadcast(links.select(F.col("airport_id").alias("_aid"), "meteostation_id"))
    return (_joined_at(staged.join(lk, staged["airport_id"] == lk["_aid"], "left"), observations, "incidented_at")
            .select("INDEX_NR", "airport_id", "incidented_at", F.col("DATE").alias("dated_at")))


def ordered_worklist(worklist: DataFrame) -> DataFrame:
    """The worklist in (raw_incidented_at, INDEX_NR) order with its 1-based position."""
    return with_position(worklist, ["raw_incidented_at", "INDEX_NR"]).orderBy("position")
