"""Linking airports to weather stations: exact and approximate nearest-neighbour joins.

The link job pairs every airport id with the station closest to any of its reported positions.
A plain cross join with a per-airport ``row_number`` is quadratic, so the search here runs on a
multi-level grid and never forms all pairs:

1. Coordinates are expressed in the metric's units (radians for ``legacy``, degrees for
   ``miles``) and cut into square cells of side ``g``.
2. Each airport position is equi-joined with the stations of the 3 x 3 block of cells around it.
   Any station outside the block differs by more than ``g`` in latitude or longitude, so it lies
   farther than ``69.1 * g * |cos(lat / 57.3)|``. When the best in-block distance is below that
   bound, it is the exact nearest (all its ties are in the block too).
3. Positions not settled at one level move to a level with 4x larger cells. The coarsest level is
   chosen from the data's extent so that its block covers every station; there every remaining
   position is settled.

Per position the best pair is the minimum of ``(distance, id is NULL, id, station lat, lon)``;
per airport id the winner is the minimum of ``(distance, id is NULL, id, air lat, air lon,
station lat, station lon)`` over its positions. This equals ranking all pairs of the airport at
once, with NULL station ids after all others.

Only candidate rows are shuffled: the station side (a fixed catalogue) is broadcast when a count
proves it small, and the per-position minimum is combined map-side before its shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import MILES_PER_DEGREE, distance, lon_scale, to_metric_units
from ..settings import BROADCAST_MAX_ROWS, LINK_BAND_RAD
from ..sources.store import checkpointed
from .incidents import located_incidents

POINT_KEYS = ["airport_id", "air_lat", "air_lon"]
LINK_COLUMNS = ["airport_id", "air_lat", "air_lon", "meteostation_id",
                "station_lat", "station_lon", "distance", "rn"]
# Factor by which each grid level's cells grow.
LEVEL_GROWTH = 4
# Safety margin on the settling bound, against rounding in cell assignment.
BOUND_MARGIN = 1.0 - 1e-9


def _block_offsets() -> Column:
    """The nine (row, column) offsets of a 3 x 3 block of cells."""
    return F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                     for di, dj in product((-1, 0, 1), repeat=2)])


def airport_points(reports: DataFrame) -> DataFrame:
    """Distinct (AIRPORT_ID, LATITUDE, LONGITUDE) of located reports: the positions to link."""
    return located_incidents(reports).select("AIRPORT_ID", "LATITUDE", "LONGITUDE").distinct()


def _as_points(points: DataFrame) -> DataFrame:
    cols = points.columns
    if "airport_id" in cols:
        return points.select(*POINT_KEYS)
    return points.select(F.col("AIRPORT_ID").alias("airport_id"), F.col("LATITUDE").alias("air_lat"),
                         F.col("LONGITUDE").alias("air_lon"))


def _as_stations(stations: DataFrame) -> DataFrame:
    return stations.select("meteostation_id", F.col("LAT").alias("station_lat"),
                           F.col("LON").alias("station_lon"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _pair_key(with_point: bool) -> Column:
    """Ordering of candidate pairs: distance, then NULL ids last, then id, positions."""
    fields = [F.col("distance"), F.col("meteostation_id").isNull().alias("id_null"),
              F.col("meteostation_id")]
    if with_point:
        fields += [F.col("air_lat"), F.col("air_lon")]
    fields += [F.col("station_lat"), F.col("station_lon")]
    return F.struct(*fields)


def _in_band(band_rad: float | None) -> Column:
    if band_rad is None:
        return F.lit(True)
    ra, rs = F.radians("air_lat"), F.radians("station_lat")
    return (ra >= rs - band_rad) & (ra <= rs + band_rad)


def _grid_levels(points: DataFrame, stations: DataFrame, metric: str, base_cell: float) -> tuple[list[float], dict]:
    """Cell sizes for the search, from fine to one whose 3 x 3 block spans every finite coordinate.

    The finest cell holds about a quarter of a station on average over the catalogue's bounding box (never
    finer than ``base_cell``), so a dense catalogue is searched with small cells and a sparse one
    does not climb through empty levels. Exactness does not depend on the sizes.

    The same single aggregate also returns the counts the search needs: finite stations, and
    positions with finite and with non-finite coordinates.
    """
    def extent(df: DataFrame, lat: str, lon: str, station: bool) -> DataFrame:
        u_lat, u_lon = to_metric_units(lat, metric), to_metric_units(lon, metric)
        ok = _finite(u_lat) & _finite(u_lon)
        return df.select(F.when(ok, F.abs(u_lat)).alias("a"), F.when(ok, F.abs(u_lon)).alias("b"),
                         F.when(ok & F.lit(station), u_lat).alias("slat"),
                         F.when(ok & F.lit(station), u_lon).alias("slon"),
                         F.when(F.lit(not station), ok).alias("pok"))

    both = extent(points, "air_lat", "air_lon", False).unionByName(extent(stations, "station_lat", "station_lon", True))
    row = both.agg(F.max(F.greatest("a", "b")).alias("m"), F.count("slat").alias("n"),
                   (F.max("slat") - F.min("slat")).alias("h"), (F.max("slon") - F.min("slon")).alias("w"),
                   F.count(F.when(F.col("pok"), 1)).alias("finite"),
                   F.count(F.when(~F.col("pok"), 1)).alias("odd")).first()
    span = float(row["m"] or 0.0)
    first = base_cell
    if row["n"]:
        area = max(float(row["h"] or 0.0), base_cell) * max(float(row["w"] or 0.0), base_cell)
        first = max(base_cell, 0.5 * math.sqrt(area / row["n"]))
    levels = [first]
    while levels[-1] < 2.0 * span + first:
        levels.append(levels[-1] * LEVEL_GROWTH)
    return levels, {"stations": row["n"], "finite": row["finite"], "odd": row["odd"]}


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


def nearest_per_point(points: DataFrame, stations: DataFrame, metric: str = "legacy",
                      band_rad: float | None = None, accept_factor: float = 1.0) -> DataFrame:
    """For every distinct position, its nearest station (exact when ``accept_factor`` is 1).

    ``points``: airport_id, air_lat, air_lon. ``stations``: meteostation_id, station_lat,
    station_lon. With ``band_rad`` only stations whose latitude is within that many radians of
    the airport's count; positions without such a station get no row. With ``accept_factor``
    above 1 a position settles once its best candidate is within that factor of the bound, so
    the returned distance is at most ``accept_factor`` times the exact minimum.

    Returns airport_id, air_lat, air_lon, meteostation_id, station_lat, station_lon, distance.
    """
    # The catalogue is a small, fixed table: it is re-read per level rather than stored.
    stations = (stations.select("meteostation_id", "station_lat", "station_lon")
                .filter(_finite(F.col("station_lat")) & _finite(F.col("station_lon"))))
    finite = _finite(F.col("air_lat")) & _finite(F.col("air_lon"))
    pts = checkpointed(points.select(*POINT_KEYS).distinct().withColumn("_finite", finite))
    finite_pts = pts.filter("_finite").drop("_finite")

    base = (band_rad or LINK_BAND_RAD) * (1.0 if metric == "legacy" else 180.0 / math.pi)
    levels, counts = _grid_levels(pts, stations, metric, base)
    n_stations = counts["stations"]

    settled: list[DataFrame] = []
    remaining, n_remaining = finite_pts, counts["finite"]
    for k, g in enumerate(levels):
        if n_remaining == 0:
            break
        last = k == len(levels) - 1
        st = (stations
              .withColumn("ci", F.floor(to_metric_units("station_lat", metric) / g))
              .withColumn("cj", F.floor(to_metric_units("station_lon", metric) / g))
              .withColumn("o", F.explode(_block_offsets()))
              .select("meteostation_id", "station_lat", "station_lon",
                      (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj")))
        pt = (remaining
              .withColumn("ci", F.floor(to_metric_units("air_lat", metric) / g))
              .withColumn("cj", F.floor(to_metric_units("air_lon", metric) / g)))
        cand = (pt.join(_broadcast_if_small(st, 9 * n_stations), ["ci", "cj"])
                .filter(_in_band(band_rad))
                .withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric)))
        best = (cand.groupBy(*POINT_KEYS).agg(F.min(_pair_key(False)).alias("b"))
                .select(*POINT_KEYS, "b.meteostation_id", "b.station_lat", "b.station_lon", "b.distance"))
        if not last:
            bound = (MILES_PER_DEGREE * g * BOUND_MARGIN * accept_factor) * lon_scale("air_lat", metric)
            best = best.filter(F.col("distance") <= bound)
        best = checkpointed(best)
        settled.append(best)
        if last:
            break
        n_settled = best.count()
        if n_settled == n_remaining:
            break
        remaining = checkpointed(remaining.join(best.select(*POINT_KEYS), POINT_KEYS, "left_anti"))
        n_remaining -= n_settled

    result = settled[0] if settled else None
    for part in settled[1:]:
        result = result.unionByName(part)
    if counts["odd"]:
        odd = _non_finite_points(pts.filter(~F.col("_finite")).drop("_finite"), stations, metric, band_rad)
        result = odd if result is None else result.unionByName(odd)
    if result is None:
        empty = "airport_id string, air_lat double, air_lon double, meteostation_id string, " \
                "station_lat double, station_lon double, distance double"
        result = points.sparkSession.createDataFrame([], empty)
    return result


def _non_finite_points(odd_pts: DataFrame, stations: DataFrame, metric: str,
                       band_rad: float | None) -> DataFrame:
    """Positions with a NaN or infinite coordinate.

    Their distance to every station is NaN or infinite, i.e. equal for all stations, so the
    winner is the first station in id order (among in-band stations with a band). Without a band
    that is a single catalogue row, attached as literals; with a band it is found through a
    latitude-bucket equi-join, as in the banded search.
    """
    cols = ["meteostation_id", "station_lat", "station_lon"]
    if band_rad is None:
        first = stations.agg(F.min(F.struct(F.col("meteostation_id").isNull().alias("n"), *cols)).alias("f")).first()
        f = first["f"] if first else None
        if f is None:
            return odd_pts.limit(0).select(*POINT_KEYS, *[F.lit(None).cast(t).alias(c) for c, t in
                                                          zip(cols + ["distance"], ["string", "double", "double", "double"])])
        picked = odd_pts.select(*POINT_KEYS, F.lit(f["meteostation_id"]).cast("string").alias("meteostation_id"),
                                F.lit(f["station_lat"]).cast("double").alias("station_lat"),
                                F.lit(f["station_lon"]).cast("double").alias("station_lon"))
        return picked.withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric))
    bucket = F.floor(F.radians("station_lat") / band_rad)
    st = (stations.withColumn("o", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
          .withColumn("bk", bucket + F.col("o")).drop("o"))
    pts = odd_pts.filter(_finite(F.col("air_lat"))).withColumn("bk", F.floor(F.radians("air_lat") / band_rad))
    cand = (pts.join(st, "bk").filter(_in_band(band_rad))
            .withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric)))
    return (cand.groupBy(*POINT_KEYS).agg(F.min(_pair_key(False)).alias("b"))
            .select(*POINT_KEYS, "b.meteostation_id", "b.station_lat", "b.station_lon", "b.distance"))


def best_per_airport(per_point: DataFrame) -> DataFrame:
    """One link per airport id: the best pair over all of its positions, with ``rn = 1``."""
    return (per_point.groupBy("airport_id").agg(F.min(_pair_key(True)).alias("b"))
            .select("airport_id", F.col("b.air_lat").alias("air_lat"), F.col("b.air_lon").alias("air_lon"),
                    F.col("b.meteostation_id").alias("meteostation_id"),
                    F.col("b.station_lat").alias("station_lat"), F.col("b.station_lon").alias("station_lon"),
                    F.col("b.distance").alias("distance"), F.lit(1).cast("bigint").alias("rn")))


def link_airports(points: DataFrame, stations: DataFrame, metric: str = "legacy",
                  band_rad: float | None = None, accept_factor: float = 1.0) -> DataFrame:
    """The link table: each airport id with its nearest station over all of its positions.

    ``points`` are airport positions (AIRPORT_ID/LATITUDE/LONGITUDE or airport_id/air_lat/air_lon);
    ``stations`` is the station catalogue (meteostation_id, LAT, LON).
    """
    per_point = nearest_per_point(_as_points(points), _as_stations(stations), metric, band_rad, accept_factor)
    return best_per_airport(per_point)


def nearest_within(points: DataFrame, stations: DataFrame, metric: str = "legacy") -> DataFrame:
    """For every position the nearest station that is no farther than its ``reach``; positions without one get no row.

    The reach tells at which grid level the block of cells around a position holds every station that counts, so
    each position looks into one level only, and all of them in a single join.
    """
    stations = stations.filter(_finite(F.col("station_lat")) & _finite(F.col("station_lon")))
    levels, counts = _grid_levels(points, stations, metric, LINK_BAND_RAD * (1.0 if metric == "legacy" else 180.0 / math.pi))
    needed = F.col("reach") / (MILES_PER_DEGREE * BOUND_MARGIN * lon_scale("air_lat", metric))
    level = F.floor(F.log(needed / levels[0]) / math.log(LEVEL_GROWTH)) + 1.0
    level = F.greatest(F.lit(0.0), F.least(F.coalesce(level, F.lit(0.0)), F.lit(len(levels) - 1.0))).cast("int")
    size = F.lit(levels[0]) * F.pow(F.lit(float(LEVEL_GROWTH)), F.col("level"))

    def cell(c: str) -> Column:
        return F.floor(to_metric_units(c, metric) / size)

    near = (stations.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
            .withColumn("o", F.explode(_block_offsets()))
            .select(*stations.columns, "level", (cell("station_lat") + F.col("o.di")).alias("ci"), (cell("station_lon") + F.col("o.dj")).alias("cj")))
    at = points.withColumn("level", level).select("*", cell("air_lat").alias("ci"), cell("air_lon").alias("cj"))
    pairs = (at.join(_broadcast_if_small(near, 9 * len(levels) * counts["stations"]), ["level", "ci", "cj"])
             .withColumn("distance", distance("air_lat", "air_lon", "station_lat", "station_lon", metric))
             .filter(F.col("distance") <= F.col("reach")))
    return (pairs.groupBy(*POINT_KEYS).agg(F.min(_pair_key(False)).alias("b"))
            .select(*POINT_KEYS, "b.meteostation_id", "b.station_lat", "b.station_lon", "b.distance"))


def refresh_links(links: DataFrame, points: DataFrame, before: DataFrame, after: DataFrame, metric: str = "legacy") -> DataFrame:
    """The link table for the catalogue ``after``, from the ``links`` made with the catalogue ``before``.

    Only airports whose station is gone or has moved are searched anew. All others keep their link unless one of the
    new or moved stations is nearer, which is looked for within the distance of the present link.
    """
    links, points = checkpointed(links), _as_points(points)
    old, new = _as_stations(before), _as_stations(after)
    station = ["meteostation_id", "station_lat", "station_lon"]
    gone, come = checkpointed(old.subtract(new)), checkpointed(new.subtract(old))
    lost = links.join(gone, reduce(and_, [links[c].eqNullSafe(gone[c]) for c in station]), "left_semi")
    kept = checkpointed(links.join(lost.select("airport_id"), "airport_id", "left_anti").filter(_finite(F.col("distance"))))
    held = kept.select("airport_id", F.col("distance").alias("reach"))
    nearer = nearest_within(points.join(held, "airport_id"), come, metric)
    searched = link_airports(points.join(held, "airport_id", "left_anti"), after, metric)
    return best_per_airport(kept.select(nearer.columns).unionByName(nearer)).unionByName(searched)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``row_number() = 1``; a group limit in the plan)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
