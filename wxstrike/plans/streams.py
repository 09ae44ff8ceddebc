"""Streaming jobs over the input tables.

Each job reads its table as a file stream from the tables folder, runs until it has caught up,
and then runs once more from the same checkpoint, as a restarted job would: the second run
finds nothing new, so the result shows that a restart neither repeats nor skips input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables as src
from ..sources.store import Store
from ..streaming import jobs
from .common import open_store, stored_links


def _twice(run: Callable[[], DataFrame]) -> DataFrame:
    run()
    return run()


def stream_time_quality_counts(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Running counts of report time classes; quarantined rows are written as they arrive."""
    store = open_store(spark, store, "stream-time-quality")
    return _twice(lambda: jobs.time_quality_counts(jobs.table_stream(spark, tables, "strike_reports"),
                                                   store, store.path("_checkpoint")))


def stream_hourly_observation_counts(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Observations per station and clock hour, however late they arrive."""
    store = open_store(spark, store, "stream-hourly-counts")
    return _twice(lambda: jobs.hourly_observation_counts(jobs.table_stream(spark, tables, "weather_obs"),
                                                         store, store.path("_checkpoint")))


def stream_latest_observation_per_station(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Each station's latest observation time, its TMP and its row count."""
    store = open_store(spark, store, "stream-latest-observation")
    return _twice(lambda: jobs.latest_observation_per_station(jobs.table_stream(spark, tables, "weather_obs"),
                                                              store, store.path("_checkpoint")))


def stream_load_duration(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Minutes between the first and the last load, kept current as ledger rows arrive."""
    store = open_store(spark, store, "stream-load-duration")
    return _twice(lambda: jobs.load_duration(jobs.table_stream(spark, tables, "load_ledger"),
                                             store, store.path("_checkpoint")))


def stream_service_outcomes(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Each service request's outcome, settled from attempt logs as they arrive."""
    store = open_store(spark, store, "stream-service-outcomes")
    return _twice(lambda: jobs.service_outcomes(jobs.table_stream(spark, tables, "api_responses"),
                                                store, store.path("_checkpoint")))


def stream_dedupe_observations(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Observations with repeated copies dropped before they are stored."""
    store = open_store(spark, store, "stream-dedupe")
    return _twice(lambda: jobs.dedupe_observation_stream(jobs.table_stream(spark, tables, "weather_obs"),
                                                         store, store.path("_checkpoint")))


def stream_upsert_strike_updates(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Revised and new reports arriving on a stream, merged into the stored incident table."""
    store = open_store(spark, store, "stream-upsert")
    base = src.strike_reports(spark, tables)
    merged = _twice(lambda: jobs.upsert_reports(jobs.table_stream(spark, tables, "strike_updates"), base,
                                                store, store.path("_checkpoint")))
    return merged.select("INDEX_NR", "INCIDENT_DATE", "TIME", "AIRPORT_ID", "LATITUDE", "LONGITUDE",
                         "COST_REPAIRS", "DAMAGE_LEVEL", "SPECIES", "REMARKS", "LUPDATE")


def stream_enrich_incidents(spark: SparkSession, tables: str, store: Store | None = None, files_per_batch: int = 100) -> DataFrame:
    """Strike reports enriched as they arrive, against the stored links and observations.

    Every batch looks through the observations of its span of time once, so larger batches cost less in all.
    """
    store = open_store(spark, store, "stream-enrich")
    links = stored_links(spark, tables, store)
    obs = src.weather_obs(spark, tables)
    return _twice(lambda: jobs.enrich_report_stream(jobs.table_stream(spark, tables, "strike_reports", files_per_batch), links, obs,
                                                    store, store.path("_checkpoint")))

