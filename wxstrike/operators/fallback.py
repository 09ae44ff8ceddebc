"""Nearest station *with data*: fall back through stations in distance order.

For each incident the stations are ranked by the legacy distance from the report's own position
(ties: smaller id, NULL ids last, then position). The answer is the first ranked station with an
observation inside the incident's window. The search reuses the grid of the link job: at each
level an incident meets those stations of the 3 x 3 block of cells around it that reported in an
hour of its window, joined on cell and clock hour. An incident without any data near it thus meets
no station at all. When the best such station is closer than anything outside the block, it is the
exact answer, and every station ranked before it lies in the block, so its rank is counted there,
once for all incidents of one position. Unsettled incidents move to coarser levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import times
from ..functions.geo import MILES_PER_DEGREE, distance, lon_scale, to_metric_units
from ..settings import BROADCAST_MAX_ROWS
from ..sources.store import checkpointed
from .spatial import BOUND_MARGIN, _block_offsets, _finite, _grid_levels

# Smallest cell side, in radians: so small that cells of a dense catalogue hold no more stations than those of a sparse one.
FALLBACK_BASE_CELL = 0.00005
RESULT_COLUMNS = ["INDEX_NR", "meteostation_id", "station_rank", "distance", "observed_at"]


def station_hours(observations: DataFrame) -> DataFrame:
    """Per (station, clock hour): the sorted distinct observation times in that hour."""
    return (observations.select("STATION", "DATE").filter(F.col("DATE").isNotNull())
            .groupBy("STATION", times.floor_to_hour("DATE").alias("hour"))
            .agg(F.array_sort(F.collect_set("DATE")).alias("times")))


def _order_key() -> F.Column:
    return F.struct(F.col("distance"), F.col("meteostation_id").isNull().alias("id_null"),
                    F.col("meteostation_id"), F.col("station_lat"), F.col("station_lon"))


def nearest_station_with_data(incidents: DataFrame, stations: DataFrame, observations: DataFrame,
                              base_cell: float = FALLBACK_BASE_CELL) -> DataFrame:
    """``incidents``: INDEX_NR, air_lat, air_lon, started_at, ended_at (closed window).
    ``stations``: meteostation_id, LAT, LON. Returns one row per incident with the first ranked
    station that has an observation in the window, its rank and distance, and the earliest
    observation time in the window; NULLs when no station qualifies.
    """
    metric = "legacy"
    # The catalogue is a small, fixed table: it is re-read per level rather than stored.
    st = (stations.select("meteostation_id", F.col("LAT").alias("station_lat"), F.col("LON").alias("station_lon"))
          .filter(_finite(F.col("station_lat")) & _finite(F.col("station_lon"))))
    inc = checkpointed(incidents.select("INDEX_NR", "air_lat", "air_lon", "started_at", "ended_at")
                       .filter(_finite(F.col("air_lat")) & _finite(F.col("air_lon"))))
    bounds = inc.agg(F.min("started_at").alias("lo"), F.max("ended_at").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    obs = observations
    if bounds["lo"] is not None:
        obs = obs.filter((F.col("DATE") >= F.lit(bounds["lo"]).cast("timestamp_ntz"))
                         & (F.col("DATE") <= F.lit(bounds["hi"]).cast("timestamp_ntz")))
    hours = station_hours(obs)
    n_stations = st.count()
    reporting = checkpointed(hours.join(F.broadcast(st) if n_stations <= BROADCAST_MAX_ROWS else st,
                                        hours["STATION"] == st["meteostation_id"]).drop("STATION"))
    points = inc.select(F.lit("").alias("airport_id"), "air_lat", "air_lon")
    levels, _ = _grid_levels(points, st, metric, base_cell)
    settled: list[DataFrame] = []
    remaining, n_remaining = inc, bounds["n"]
    for k, g in enumerate(levels):
        if n_remaining == 0:
            break
        last = k == len(levels) - 1

        def in_cells(df: DataFrame, lat: str, lon: str, side: float = g) -> DataFrame:
            return df.withColumns({"ci": F.floor(to_metric_units(lat, metric) / side),
                                   "cj": F.floor(to_metric_units(lon, metric) / side)})

        def in_block(df: DataFrame) -> DataFrame:
            spread = df.withColumn("o", F.explode(_block_offsets()))
            return spread.withColumns({"ci": F.col("ci") + F.col("o.di"), "cj": F.col("cj") + F.col("o.dj")}).drop("o")

        # Incidents meet only stations that reported in an hour of their window.
        asked = in_block(in_cells(remaining, "air_lat", "air_lon")).withColumn("hour", F.explode(F.sequence(
            times.floor_to_hour("started_at"), times.floor_to_hour("ended_at"), F.expr("INTERVAL 1 HOUR"))))
        if 9 * n_remaining > BROADCAST_MAX_ROWS:  # Spark judges by the incidents' size before they were spread over cells and hours
            asked = asked.hint("merge")
        hit = (asked.join(in_cells(reporting, "station_lat", "station_lon"), ["ci", "cj", "hour"])
               .withColumn("first_at", F.array_min(F.filter(
                   "times", lambda t: (t >= F.col("started_at")) & (t <= F.col("ended_at")))))
               .filter(F.col("first_at").isNotNull())
               .withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric)))
        if not last:  # stations beyond the bound settle nothing, so they are not compared
            hit = hit.filter(F.col("distance") <= (MILES_PER_DEGREE * g * BOUND_MARGIN) * lon_scale("air_lat", metric))
        hit = hit.select("INDEX_NR", "air_lat", "air_lon", F.struct(_order_key().alias("key"), "first_at").alias("b"))
        best = hit.groupBy("INDEX_NR", "air_lat", "air_lon").agg(F.min("b").alias("b"))
        best = checkpointed(best.select("*", F.col("b.key").alias("chosen")))
        # The rank counts the closer stations, once per position and chosen station.
        cells = in_cells(st, "station_lat", "station_lon")
        cells = F.broadcast(cells) if n_stations <= BROADCAST_MAX_ROWS else cells.hint("merge")
        spot = ["air_lat", "air_lon", "chosen"]
        ranks = (in_block(in_cells(best.select(*spot).distinct(), "air_lat", "air_lon")).join(cells, ["ci", "cj"])
                 .withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric))
                 .filter(_order_key() < F.col("chosen"))
                 .groupBy(*spot).agg(F.count(F.lit(1)).alias("before")))
        settled.append(best.join(ranks, spot, "left").select(
            "INDEX_NR", F.col("chosen.meteostation_id").alias("meteostation_id"),
            (F.coalesce("before", F.lit(0)) + 1).cast("bigint").alias("station_rank"),
            F.col("chosen.distance").alias("distance"), F.col("b.first_at").alias("observed_at")))
        if last:
            break
        n_settled = best.count()
        if n_settled == n_remaining:
            break
        remaining = checkpointed(remaining.join(best.select("INDEX_NR"), "INDEX_NR", "left_anti"))
        n_remaining -= n_settled

    if not settled:
        return incidents.select("INDEX_NR", *[F.lit(None).cast(t).alias(c) for c, t in
                                              zip(RESULT_COLUMNS[1:], ["string", "bigint", "double", "timestamp_ntz"])])
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    return (incidents.select("INDEX_NR").join(found, "INDEX_NR", "left").select(*RESULT_COLUMNS))
