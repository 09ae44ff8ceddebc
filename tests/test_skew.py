"""A station holding a third of all rows: results stay exact (checked against pandas)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pandas as pd
import pytest

from wxstrike.operators import temporal
from wxstrike.plans import observations as obs_jobs
from wxstrike.schemas import WEATHER_OBS, WORKLIST
from wxstrike.settings import CORE_OBSERVATION_COLUMNS

T = dt.datetime


@pytest.fixture(scope="module")
def skewed_tables(spark):
    rng = random.Random(21)
    base = T(2018, 1, 1)
    rows = []
    for k in range(6000):
        hot = k % 3 == 0
        station = "HOT00000000" if hot else f"S{rng.randrange(40):010d}"
        date = base + dt.timedelta(minutes=rng.randrange(0, 20 * 24 * 60))
        values = {c: None for c in WEATHER_OBS.names}
        values.update(STATION=station, DATE=date, TMP=f"+{rng.randrange(300):04d},1", REPORT_TYPE="FM-15",
                      source_file=f"2018-{station}.csv")
        rows.append(tuple(values[c] for c in WEATHER_OBS.names))
    rows += rows[:300]  # repeated copies of some hot and other rows
    folder = tempfile.mkdtemp(prefix="skewed-")
    spark.createDataFrame(rows, WEATHER_OBS).repartition(6).write.parquet(os.path.join(folder, "weather_obs.parquet"))
    return folder, pd.DataFrame(rows, columns=WEATHER_OBS.names)


def test_station_gaps_with_a_hot_station(spark, skewed_tables):
    folder, pdf = skewed_tables
    got = {r["STATION"]: r for r in obs_jobs.station_observation_gaps(spark, folder).collect()}
    for station, g in pdf.groupby("STATION"):
        times = sorted(set(g["DATE"]))
        gaps = [(b - a).total_seconds() / 60 for a, b in zip(times, times[1:])]
        row = got[station]
        assert row["observations"] == len(g)
        assert row["max_gap_minutes"] == (max(gaps) if gaps else None)


def test_hourly_snapshot_and_dedupe_with_a_hot_station(spark, skewed_tables):
    folder, pdf = skewed_tables
    snap = obs_jobs.hourly_station_snapshot(spark, folder).toPandas()
    hour = (pdf["DATE"] + pd.Timedelta(minutes=30)).dt.floor("h")
    assert len(snap) == len(pdf.assign(hour=hour).groupby(["STATION", "hour"]))
    assert snap["reports"].sum() == len(pdf)
    dedup = obs_jobs.dedupe_observations(spark, folder).toPandas()
    want = pdf[CORE_OBSERVATION_COLUMNS].astype(str).value_counts()
    assert len(dedup) == len(want) and dedup["copies"].sum() == len(pdf)


def test_window_join_with_a_hot_station(spark, skewed_tables):
    folder, pdf = skewed_tables
    rng = random.Random(5)
    incidents = []
    for i in range(400):
        station = "HOT00000000" if i % 2 == 0 else f"S{rng.randrange(40):010d}"
        t = T(2018, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 20 * 24 * 60))
        incidents.append((i, station, t, t - dt.timedelta(minutes=30), t + dt.timedelta(minutes=30)))
    wl = spark.createDataFrame(incidents, WORKLIST)
    obs = spark.read.parquet(os.path.join(folder, "weather_obs.parquet"))
    got = temporal.observations_in_window(wl, obs).groupBy("INDEX_NR").count().toPandas()
    got = dict(zip(got["INDEX_NR"], got["count"]))
    for i, station, _, lo, hi in incidents:
        n = int(((pdf["STATION"] == station) & (pdf["DATE"] >= lo) & (pdf["DATE"] <= hi)).sum())
        assert got.get(i, 0) == n, i
