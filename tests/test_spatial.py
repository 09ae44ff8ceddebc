"""Nearest-station linking: hand-worked cases and equality with a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wxstrike.functions.geo import METRICS
from wxstrike.operators import fallback, spatial

POINTS = "AIRPORT_ID string, LATITUDE double, LONGITUDE double"
STATIONS = "meteostation_id string, LAT double, LON double"


def link(spark, points, stations, **kw):
    pts = spark.createDataFrame(points, POINTS)
    sts = spark.createDataFrame(stations, STATIONS)
    rows = spatial.link_airports(pts, sts, **kw).collect()
    return {r["airport_id"]: r for r in rows}


def test_metric_changes_the_winner(spark):
    pts, sts = [("X", 60.0, 10.0)], [("E", 60.0, 11.5), ("N", 61.0, 10.0)]
    legacy = link(spark, pts, sts)["X"]
    assert legacy["meteostation_id"] == "N" and legacy["distance"] == pytest.approx(1.206023, abs=1e-6)
    assert link(spark, pts, sts, metric="miles")["X"]["meteostation_id"] == "E"


def test_band_changes_the_winner_and_can_be_empty(spark):
    sts = [("A", 1.2, 0.0), ("B", 0.5, 30.0)]
    assert link(spark, [("X", 0.0, 0.0)], sts)["X"]["meteostation_id"] == "A"
    assert link(spark, [("X", 0.0, 0.0)], sts, band_rad=0.02)["X"]["meteostation_id"] == "B"
    assert link(spark, [("Y", -40.0, 0.0)], [("A", 0.0, 0.0)], band_rad=0.02) == {}
    assert link(spark, [("Y", -40.0, 0.0)], [("A", 0.0, 0.0)])["Y"]["meteostation_id"] == "A"


def test_ties_no_wrap_and_positions(spark):
    assert link(spark, [("T", 20.0, 50.0)], [("B", 20.0, 51.0), ("A", 20.0, 51.0)])["T"]["meteostation_id"] == "A"
    assert link(spark, [("W", -10.0, 179.9)], [("A", -10.0, -179.9), ("B", -10.0, 178.0)])["W"]["meteostation_id"] == "B"
    two = link(spark, [("P", 10.0, 10.0), ("P", 11.0, 10.0)], [("A", 10.5, 10.0), ("B", 11.1, 10.0)])
    assert len(two) == 1 and two["P"]["meteostation_id"] == "B" and two["P"]["air_lat"] == 11.0


def test_null_station_id_ranks_last_in_a_tie(spark):
    got = link(spark, [("T", 20.0, 50.0)], [(None, 20.0, 51.0), ("Z", 20.0, 51.0)])
    assert got["T"]["meteostation_id"] == "Z"


def brute(points, stations, metric, band):
    import math

    def d(a, s):
        k = (lambda x: math.radians(x)) if metric == "legacy" else (lambda x: x)
        return math.sqrt((69.1 * (k(a[1]) - k(s[1]))) ** 2 + (69.1 * (k(s[2]) - k(a[2])) * math.cos(k(a[1]) / 57.3)) ** 2)

    best = {}
    for a in set(points):
        for s in stations:
            if band is not None:
                ra, rs = math.radians(a[1]), math.radians(s[1])
                if not (rs - band <= ra <= rs + band):
                    continue
            key = (d(a, s), s[0] is None, s[0] or "", a[1], a[2], s[1], s[2])
            if a[0] not in best or key < best[a[0]][0]:
                best[a[0]] = (key, s[0])
    return {k: (v[1], v[0][0]) for k, v in best.items()}


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("band", [None, 0.02])
def test_grid_search_equals_brute_force(spark, metric, band):
    rng = random.Random(7)
    # Clustered and scattered stations, a few far-away airports that need coarse levels.
    stations = [(f"S{i:04d}", rng.uniform(25, 50), rng.uniform(-125, -65)) for i in range(300)]
    stations += [(f"C{i:03d}", 40 + rng.random() * 0.01, -100 + rng.random() * 0.01) for i in range(50)]
    stations += [("F0001", -60.0, 170.0), ("Q0000", 0.0, 0.0)]
    points = [(f"A{i % 60:03d}", rng.uniform(20, 55), rng.uniform(-130, -60)) for i in range(150)]
    points += [("FAR", -89.0, -179.0), ("POLE", 89.9, 0.0)]
    got = link(spark, points, stations, metric=metric, band_rad=band)
    want = brute(points, stations, metric, band)
    assert set(got) == set(want)
    for k, (sid, dist) in want.items():
        assert got[k]["meteostation_id"] == sid, k
        assert got[k]["distance"] == pytest.approx(dist, rel=1e-12)


def test_approximate_search_respects_its_bound(spark):
    rng = random.Random(11)
    stations = [(f"S{i:04d}", rng.uniform(25, 50), rng.uniform(-125, -65)) for i in range(200)]
    points = [(f"A{i:03d}", rng.uniform(20, 55), rng.uniform(-130, -60)) for i in range(100)]
    got = link(spark, points, stations, accept_factor=1.05)
    want = brute(points, stations, "legacy", None)
    for k, (_, dist) in want.items():
        assert got[k]["distance"] <= 1.05 * dist + 1e-12


def test_first_per_key(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", 3.0, "x"), ("a", 1.0, "y"), ("b", 2.0, "z"), ("a", 1.0, "w")],
                               "k string, d double, s string")
    got = {r["k"]: r["s"] for r in spatial.first_per_key(df, ["k"], [F.col("d"), F.col("s")]).collect()}
    assert got == {"a": "w", "b": "z"}


def test_refreshed_links_equal_a_new_search(spark):
    """Random catalogues of which some stations move, close or open; a few airports have several positions."""
    import random

    from wxstrike.operators.spatial import link_airports, refresh_links

    draw = random.Random(12)
    place = lambda: (draw.uniform(-60, 70), draw.uniform(-179, 179))
    before = [(f"S{i:03}", *place()) for i in range(150)]
    after = [(s, *place()) if i % 11 == 0 else (s, lat, lon) for i, (s, lat, lon) in enumerate(before) if i % 13] + [(f"N{i}", *place()) for i in range(12)]
    points = spark.createDataFrame([(f"A{i % 70}", *place()) for i in range(90)], "airport_id string, air_lat double, air_lon double")
    old, new = (spark.createDataFrame(rows, "meteostation_id string, LAT double, LON double") for rows in (before, after))
    for metric in ("legacy", "miles"):
        got = refresh_links(link_airports(points, old, metric), points, old, new, metric)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, link_airports(points, new, metric).collect()))


def test_incidents_spread_over_cells_are_not_broadcast_unbounded(spark, monkeypatch, tmp_path):
    plans, keep = [], fallback.checkpointed
    monkeypatch.setattr(fallback, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    monkeypatch.setattr(fallback, "BROADCAST_MAX_ROWS", 0)
    noon = dt.datetime(2018, 5, 1, 12)
    incidents = spark.createDataFrame([(k, 40.0 + k, -100.0, noon, noon + dt.timedelta(hours=1)) for k in range(5)],
                                      "INDEX_NR long, air_lat double, air_lon double, started_at timestamp_ntz, ended_at timestamp_ntz")
    incidents.write.parquet(f"{tmp_path}/incidents")  # a stored table is small in Spark's eyes, however often its rows are repeated
    incidents = spark.read.parquet(f"{tmp_path}/incidents")
    stations = spark.createDataFrame([(f"{k}{x}", 40.01 + k + x / 100, -100.0) for k in range(5) for x in range(3)], "meteostation_id string, LAT double, LON double")
    seen = spark.createDataFrame([(f"{k}{min(k, 2)}", noon) for k in range(4)], "STATION string, DATE timestamp_ntz")
    found = fallback.nearest_station_with_data(incidents, stations, seen).select("INDEX_NR", "meteostation_id", "station_rank").collect()
    searches = [p for p in plans if "array_min" in p]
    assert searches and not any("BroadcastHashJoin" in p for p in searches)
    assert {tuple(r) for r in found if r.INDEX_NR < 4} == {(0, "00", 1), (1, "11", 2), (2, "22", 3), (3, "32", 3)}
