"""Building blocks shared by the jobs: the station table, the link table and the worklist.

Jobs take ``tables``, the folder holding the input Parquet tables, and optionally a ``Store``
where they persist what they write. Without a store each job run writes into a fresh one under
the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import incidents as inc
from ..operators import spatial, stations, temporal
from ..settings import DEFAULT_WATERMARK, INCIDENT_CUTOFF, WINDOW_MINUTES
from ..sources import tables as src
from ..sources.store import Store


def open_store(spark: SparkSession, store: Store | None, job: str) -> Store:
    return store if store is not None else Store.fresh(spark, job)


def station_table(spark: SparkSession, tables: str) -> DataFrame:
    """Located stations active since 2018 with their station id (not stored)."""
    return stations.station_catalogue(src.isd_history(spark, tables))


def compute_links(spark: SparkSession, tables: str, metric: str = "legacy",
                  band_rad: float | None = None, reports: DataFrame | None = None) -> DataFrame:
    """The link table computed from the reports' airport positions and the station catalogue."""
    reports = reports if reports is not None else src.strike_reports(spark, tables)
    return spatial.link_airports(spatial.airport_points(reports), station_table(spark, tables),
                                 metric=metric, band_rad=band_rad)


def stored_links(spark: SparkSession, tables: str, store: Store, table: str = "links",
                 **kwargs) -> DataFrame:
    """Compute the link table and write it to ``store`` as a full replacement."""
    return store.replace(compute_links(spark, tables, **kwargs), table)


def staged(spark: SparkSession, tables: str, cutoff: dt.datetime = INCIDENT_CUTOFF,
           reports: DataFrame | None = None) -> DataFrame:
    reports = reports if reports is not None else src.strike_reports(spark, tables)
    return inc.staged_incidents(reports, cutoff)


def worklist(spark: SparkSession, tables: str, links: DataFrame,
             watermark: dt.datetime | None = DEFAULT_WATERMARK,
             tolerance_minutes: int = WINDOW_MINUTES, reports: DataFrame | None = None) -> DataFrame:
    """Valid incidents after the cutoff, linked to a station, with their lookup windows."""
    return temporal.build_worklist(staged(spark, tables, reports=reports), links, watermark, tolerance_minutes)
