"""Strike-report filters, time classification, staging and incremental selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import times
from ..settings import INCIDENT_CUTOFF, WINDOW_MINUTES


def located_incidents(reports: DataFrame) -> DataFrame:
    """Reports that name an airport and carry both coordinates."""
    return reports.filter(
        F.col("AIRPORT_ID").isNotNull() & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )


def incidents_after(reports: DataFrame, cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Reports dated strictly after ``cutoff``; with midnight dates the cutoff day itself is dropped."""
    return reports.filter(F.col("INCIDENT_DATE") > F.lit(cutoff).cast("timestamp_ntz"))


def valid_times(reports: DataFrame, mode: str = "lenient") -> DataFrame:
    """Reports whose TIME passes the lenient (default) or the strict clock pattern."""
    if mode == "lenient":
        cond = times.matches_lenient("TIME")
    elif mode == "strict":
        cond = times.matches_strict("TIME")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return reports.filter(F.coalesce(cond, F.lit(False)))


def with_time_class(reports: DataFrame, column: str = "reason", mode: str = "lenient") -> DataFrame:
    """Add the time class (ok, missing, bad_pattern, unparseable) of every row."""
    return reports.withColumn(column, times.time_class("TIME", mode))


def quarantined_times(reports: DataFrame, mode: str = "lenient") -> DataFrame:
    """Rows whose time is not ok, with their reason: the quarantine side table."""
    return (with_time_class(reports, mode=mode)
            .filter(F.col("reason") != "ok")
            .select("INDEX_NR", "TIME", "reason"))


def staged_incidents(reports: DataFrame, cutoff: dt.datetime = INCIDENT_CUTOFF) -> DataFrame:
    """Valid reports after the cutoff, one row per INDEX_NR, with exact and hour-rounded times.

    Rows sharing an INDEX_NR are identical copies, so any one of them stands for the report.
    The time class is evaluated before the timestamp is built, so a bad time never reaches
    the timestamp constructor.
    """
    ok = (incidents_after(reports, cutoff)
          .filter(times.time_class("TIME") == "ok")
          .select(
              "INDEX_NR",
              F.col("AIRPORT_ID").alias("airport_id"),
              times.incident_timestamp("INCIDENT_DATE", "TIME").alias("raw_incidented_at"),
          ))
    # Copies of one report are identical, so keeping one row per id loses nothing; the distinct
    # runs as a map-side partial aggregate before its shuffle.
    return (ok.dropDuplicates(["INDEX_NR"])
            .withColumn("incidented_at", times.round_to_hour("raw_incidented_at")))


def with_window(df: DataFrame, tolerance_minutes: int = WINDOW_MINUTES,
                at: str = "raw_incidented_at") -> DataFrame:
    """Add the closed lookup window ``[at - tolerance, at + tolerance]``."""
    delta = times.minutes(tolerance_minutes)
    return (df.withColumn("started_at", F.col(at) - delta)
              .withColumn("ended_at", F.col(at) + delta))


def new_reports(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose INDEX_NR is absent from ``stored``, one per INDEX_NR."""
    return (incoming.join(stored.select("INDEX_NR"), "INDEX_NR", "left_anti")
            .dropDuplicates(["INDEX_NR"]))


def merge_reports(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: one row per INDEX_NR of either table, the ``updates`` row winning.

    Copies within one table are identical, so one row per id is kept (keyed on INDEX_NR rather
    than on all columns); then stored rows whose id is in ``updates`` are dropped by an anti-join
    and the rest is unioned.
    """
    fresh = updates.dropDuplicates(["INDEX_NR"])
    kept = stored.dropDuplicates(["INDEX_NR"]).join(fresh.select("INDEX_NR"), "INDEX_NR", "left_anti")
    return kept.unionByName(fresh)
