"""Streaming jobs over several micro-batches equal their batch jobs, and restarts change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wxstrike.operators import incidents as inc
from wxstrike.operators import temporal
from wxstrike.plans import observations
from wxstrike.plans.common import compute_links
from wxstrike.schemas import TABLE_SCHEMAS
from wxstrike.sources import tables as src
from wxstrike.sources.store import Store
from wxstrike.streaming import jobs


def split_stream(spark, df, name, parts=4):
    """Write ``df`` as ``parts`` files and read them back as a stream, one file per batch."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_k").drop("_k") \
        .write.mode("overwrite").parquet(folder)
    return lambda: (spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder))


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.fixture()
def store(spark):
    return Store.fresh(spark, "test-stream")


def test_hourly_counts(spark, sf001, store):
    obs = src.weather_obs(spark, sf001)
    stream = split_stream(spark, obs, "weather_obs")
    ck = store.path("_ck")
    jobs.hourly_observation_counts(stream(), store, ck)
    got = jobs.hourly_observation_counts(stream(), store, ck)
    want = (obs.groupBy("STATION", F.date_trunc("hour", "DATE").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("observations")))
    assert same(got.select("STATION", "window_start", "observations"), want)


def test_latest_observation_and_load_duration(spark, sf001, store):
    obs = src.weather_obs(spark, sf001)
    got = jobs.latest_observation_per_station(split_stream(spark, obs, "weather_obs")(), store, store.path("_a"))
    want = obs.groupBy("STATION").agg(F.max("DATE").alias("d"), F.count(F.lit(1)).alias("n"))
    assert same(got.select("STATION", "last_observed_at", "observations"), want)
    ledger = src.load_ledger(spark, sf001)
    dur = jobs.load_duration(split_stream(spark, ledger, "load_ledger")(), store, store.path("_b")).first()[0]
    assert dur == pytest.approx(observations.service_load_duration(spark, sf001).first()[0])


def test_dedupe(spark, data_dir, store):
    odd = os.path.join(data_dir, "odd")
    obs = src.weather_obs(spark, odd)
    stream = split_stream(spark, obs, "weather_obs")
    jobs.dedupe_observation_stream(stream(), store, store.path("_ck"))
    got = jobs.dedupe_observation_stream(stream(), store, store.path("_ck"))
    assert same(got, obs.select(*got.columns).distinct())


def test_upsert_and_enrich(spark, sf001, store):
    reports, updates = src.strike_reports(spark, sf001), src.strike_updates(spark, sf001)
    stream = split_stream(spark, updates, "strike_updates", parts=3)
    jobs.upsert_reports(stream(), reports, store, store.path("_a"))
    got = jobs.upsert_reports(stream(), reports, store, store.path("_a"))
    assert same(got, inc.merge_reports(reports, updates))
    assert store.versions(spark, "incidents") == [1]  # the second run had nothing to fold in

    links = compute_links(spark, sf001)
    obs = src.weather_obs(spark, sf001)
    # Later files repeat some reports: they must add nothing.
    replay = reports.unionByName(reports.limit(40))
    stream = split_stream(spark, replay, "strike_reports", parts=3)
    jobs.enrich_report_stream(stream(), links, obs, store, store.path("_b"))
    got = jobs.enrich_report_stream(stream(), links, obs, store, store.path("_b"))
    want = temporal.attach_observation(temporal.build_worklist(inc.staged_incidents(reports), links), obs)
    assert got.count() == got.select("INDEX_NR").distinct().count()
    assert same(got, want)


def test_later_updates_are_folded_into_the_stored_incidents(spark, tmp_path):
    """Made-up reports: a later arrival revises what an earlier one revised, and the table it began with is not needed again."""
    landing, store = str(tmp_path / "landing"), Store(str(tmp_path / "store"))
    table = lambda *rows: spark.createDataFrame(rows, "INDEX_NR long, REMARKS string")
    for step, rows in enumerate([[(1, "b"), (3, "b")], [(1, "c"), (4, "c")], []]):
        table(*rows).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("INDEX_NR long, REMARKS string").parquet(landing)
        got = jobs.upsert_reports(stream, table((1, "a"), (2, "a"), (2, "a")) if step == 0 else table(), store, store.path("_ck"))
    assert sorted(map(tuple, got.collect())) == [(1, "c"), (2, "a"), (3, "b"), (4, "c")]
    assert store.versions(spark, "incidents") == [1, 2]


def test_old_rows_arriving_late_are_kept(spark, sf001, tmp_path):
    """Files of 2022, 2023 and 2005 in that order: every observation is counted and stored once."""
    from pyspark.sql import functions as F

    from wxstrike.schemas import TABLE_SCHEMAS

    landing, store = str(tmp_path / "landing"), Store(str(tmp_path / "store"))
    rows = spark.read.schema(TABLE_SCHEMAS["weather_obs"]).parquet(f"{sf001}/weather_obs.parquet").limit(5)
    for year in (2022, 2023, 2005, 2005):
        moved = rows.withColumn("DATE", F.expr(f"make_timestamp_ntz({year}, 3, 4, 5, 6, 7)"))
        moved.coalesce(1).write.mode("append").parquet(landing)

        def stream():
            return spark.readStream.schema(TABLE_SCHEMAS["weather_obs"]).parquet(landing)

        counts = jobs.hourly_observation_counts(stream(), store, str(tmp_path / "counts"))
        kept = jobs.dedupe_observation_stream(stream(), store, str(tmp_path / "kept"))
    assert counts.agg(F.sum("observations")).first()[0] == 20
    assert kept.count() == kept.distinct().count() == 3 * rows.drop("DATE", "source_file", "AA1", "MA1", "REM").distinct().count()
