"""Weather-station catalogue filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import station_id
from ..settings import STATION_ACTIVE_SINCE


def located_stations(catalogue: DataFrame) -> DataFrame:
    """Stations whose LAT and LON are both non-null and not NaN; (0, 0) is kept."""
    return catalogue.filter(
        F.col("LAT").isNotNull() & F.col("LON").isNotNull() & ~F.isnan("LAT") & ~F.isnan("LON")
    )


def active_stations(catalogue: DataFrame, since: dt.datetime = STATION_ACTIVE_SINCE) -> DataFrame:
    """Stations with ``END >= since`` (inclusive); NULL END is dropped and BEGIN is not tested."""
    return catalogue.filter(F.col("END") >= F.lit(since).cast("timestamp_ntz"))


def with_station_id(catalogue: DataFrame) -> DataFrame:
    """Add ``meteostation_id`` = USAF followed by WBAN (NULL when either part is NULL)."""
    return catalogue.withColumn("meteostation_id", station_id("USAF", "WBAN"))


def station_catalogue(isd: DataFrame, since: dt.datetime = STATION_ACTIVE_SINCE) -> DataFrame:
    """Located stations active since ``since``, with their station id: the linkable stations."""
    return with_station_id(active_stations(located_stations(isd), since))
