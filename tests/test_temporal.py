"""Window joins and observation picks: hand-worked cases and equality with a naive range join."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

from wxstrike.operators import temporal
from wxstrike.schemas import OBSERVATION_CORE, WORKLIST
from wxstrike.settings import CORE_OBSERVATION_COLUMNS

T = dt.datetime
NOON = T(2018, 3, 1, 12, 0)


def worklist(spark, rows):
    return spark.createDataFrame(
        [(i, s, t, t - dt.timedelta(minutes=30), t + dt.timedelta(minutes=30)) for i, s, t in rows], WORKLIST)


def observations(spark, rows):
    full = []
    for station, date, tmp in rows:
        values = {c: None for c in CORE_OBSERVATION_COLUMNS}
        values.update(STATION=station, DATE=date, TMP=tmp, REPORT_TYPE="FM-15")
        full.append(tuple(values[c] for c in CORE_OBSERVATION_COLUMNS))
    return spark.createDataFrame(full, OBSERVATION_CORE)


def at(h, m):
    return T(2018, 3, 1, h, m)


def test_window_candidates_and_picks(spark):
    wl = worklist(spark, [(1, "S", NOON)])
    obs = observations(spark, [("S", at(11, 29), "a"), ("S", at(11, 30), "b"), ("S", at(11, 58), "c"),
                               ("S", at(12, 30), "d"), ("S", at(12, 31), "e"), ("OTHER", at(12, 0), "f")])
    pairs = temporal.observations_in_window(wl, obs).select("obs_DATE").collect()
    assert sorted(r[0] for r in pairs) == [at(11, 30), at(11, 58), at(12, 30)]
    earliest = temporal.attach_observation(wl, obs, "earliest").first()
    nearest = temporal.attach_observation(wl, obs, "nearest").first()
    assert earliest["observed_at"] == at(11, 30) and nearest["observed_at"] == at(11, 58)


def test_equal_gaps_go_to_the_earlier_observation(spark):
    wl = worklist(spark, [(1, "S", NOON)])
    obs = observations(spark, [("S", at(11, 50), "a"), ("S", at(12, 10), "b")])
    assert temporal.attach_observation(wl, obs, "nearest").first()["observed_at"] == at(11, 50)
    assert temporal.attach_observation(wl, obs, "earliest").first()["observed_at"] == at(11, 50)


def test_no_observation_gives_empty_json(spark):
    wl = worklist(spark, [(1, "S", NOON), (2, "S", at(18, 0))])
    obs = observations(spark, [("S", at(12, 5), "a")])
    got = {r["INDEX_NR"]: r for r in temporal.attach_observation(wl, obs).collect()}
    assert got[2]["json_data"] == "{}" and got[2]["observed_at"] is None
    assert '"TMP":"a"' in got[1]["json_data"] and '"DATE":"2018-03-01T12:05:00"' in got[1]["json_data"]


def test_exact_time_joins(spark):
    links = spark.createDataFrame([("APT", "S")], "airport_id string, meteostation_id string")
    reports = spark.createDataFrame([(1, "APT", T(2018, 3, 1))], "INDEX_NR bigint, AIRPORT_ID string, INCIDENT_DATE timestamp_ntz")
    obs = observations(spark, [("S", T(2018, 3, 1), "a"), ("S", T(2018, 3, 1), "b"), ("S", NOON, "c")])
    midnight = temporal.join_weather_at_midnight(reports, links, obs).collect()
    assert [r["dated_at"] for r in midnight] == [T(2018, 3, 1)] * 2
    staged = spark.createDataFrame([(1, "APT", at(11, 40), NOON), (2, "NOLINK", at(9, 0), at(9, 0))],
                                   "INDEX_NR bigint, airport_id string, raw_incidented_at timestamp_ntz, "
                                   "incidented_at timestamp_ntz")
    hourly = {r["INDEX_NR"]: r["dated_at"] for r in temporal.join_weather_on_hour(staged, links, obs).collect()}
    assert hourly == {1: NOON, 2: None}


def test_hour_buckets_equal_a_naive_range_join(spark):
    rng = random.Random(3)
    stations = ["S1", "S2", "S3"]
    base = T(2018, 1, 1)
    wl_rows = [(i, rng.choice(stations), base + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60)))
               for i in range(300)]
    obs_rows = [(rng.choice(stations), base + dt.timedelta(minutes=5 * rng.randrange(0, 3 * 24 * 12)), str(k))
                for k in range(2000)]
    obs_rows += obs_rows[:50]  # repeated rows give repeated pairs
    wl, obs = worklist(spark, wl_rows), observations(spark, obs_rows)
    got = sorted((r[0], r[1], r[2]) for r in temporal.observations_in_window(wl, obs)
                 .select("INDEX_NR", "obs_DATE", "obs_TMP").collect())
    naive = (wl.join(obs, (wl["meteostation_id"] == obs["STATION"])
                     & obs["DATE"].between(wl["started_at"], wl["ended_at"]))
             .select("INDEX_NR", "DATE", "TMP").collect())
    assert got == sorted((r[0], r[1], r[2]) for r in naive)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        temporal.observations_in_window(wl, obs).explain()
    assert "NestedLoop" not in buf.getvalue() and "HashJoin" in buf.getvalue()


def test_ordered_worklist_positions(spark):
    rows = [(i, "S", T(2018, 1, 1) + dt.timedelta(minutes=(i * 37) % 500)) for i in range(400)]
    wl = worklist(spark, rows).repartition(7)
    got = temporal.ordered_worklist(wl).collect()
    want = sorted(rows, key=lambda r: (r[2], r[0]))
    assert [r["position"] for r in got] == list(range(1, 401))
    assert [r["INDEX_NR"] for r in got] == [r[0] for r in want]


def test_worklist_watermark_is_strict(spark):
    staged = spark.createDataFrame([(1, "A", NOON), (2, "A", at(12, 1)), (3, "B", at(13, 0))],
                                   "INDEX_NR bigint, airport_id string, raw_incidented_at timestamp_ntz")
    links = spark.createDataFrame([("A", "S")], "airport_id string, meteostation_id string")
    got = temporal.build_worklist(staged, links, watermark=NOON).select("INDEX_NR").collect()
    assert [r[0] for r in got] == [2]
