"""Resumable enrichment over the sf0.01 tables: reruns add nothing, restarts end at the same table."""

from __future__ import annotations

from pyspark.sql import functions as F

from wxstrike.operators import incidents as inc
from wxstrike.plans import catalog, enrichment, linking
from wxstrike.plans.common import stored_links, worklist
from wxstrike.schemas import ENRICHED
from wxstrike.sources import tables as src
from wxstrike.sources.store import Store, checkpointed


def ids(df):
    return sorted(r[0] for r in df.select("INDEX_NR").collect())


def test_enrichment_rerun_appends_nothing(spark, sf001):
    store = Store.fresh(spark, "test-rerun")
    first = enrichment.enrich_incidents_with_weather(spark, sf001, store)
    n = first.count()
    again = enrichment.enrich_incidents_with_weather(spark, sf001, store)
    assert again.count() == n == first.select("INDEX_NR").distinct().count()


def test_resume_modes(spark, sf001):
    by_keys = enrichment.enrich_incidents_resume_keys(spark, sf001)
    by_mark = enrichment.enrich_incidents_resume_watermark(spark, sf001)
    reports = src.strike_reports(spark, sf001)
    grown = reports.unionByName(inc.new_reports(src.strike_updates(spark, sf001), reports))
    links = linking.link_airports_nearest_station(spark, sf001)
    full = worklist(spark, sf001, links, reports=grown)
    assert ids(by_keys) == ids(full)
    first = worklist(spark, sf001, links, reports=reports)
    mark = first.agg(F.max("raw_incidented_at")).first()[0]
    late = full.join(first, "INDEX_NR", "left_anti").filter(F.col("raw_incidented_at") <= mark)
    expected = sorted(set(ids(first)) | set(ids(full.filter(F.col("raw_incidented_at") > mark))))
    assert ids(by_mark) == expected
    assert set(ids(late)).isdisjoint(ids(by_mark))


def test_batches_equal_one_shot_and_survive_a_stop(spark, sf001):
    store = Store.fresh(spark, "test-batches")
    links = stored_links(spark, sf001, store)
    wl = checkpointed(worklist(spark, sf001, links))
    obs = src.weather_obs(spark, sf001)
    rounds_first = enrichment.enrich_in_batches(spark, wl, obs, store, batch_size=64, max_rounds=2)
    assert rounds_first == 2
    stored = store.read(spark, "enriched_batches")
    assert stored.count() == 128 and stored.agg(F.max("round")).first()[0] == 1
    enrichment.enrich_in_batches(spark, wl, obs, store, batch_size=64)
    n = wl.count()
    final = store.read(spark, "enriched_batches")
    assert final.agg(F.max("round")).first()[0] + 1 == -(-n // 64)
    one_shot = enrichment.enrich_incidents_with_weather(spark, sf001)
    cols = ENRICHED.names
    assert sorted(map(tuple, final.select(*cols).collect())) == sorted(map(tuple, one_shot.select(*cols).collect()))
    assert enrichment.enrich_in_batches(spark, wl, obs, store, batch_size=64) == 0


def test_more_rounds_take_no_more_jobs(spark, sf001):
    wl = checkpointed(worklist(spark, sf001, stored_links(spark, sf001, Store.fresh(spark, "test-round-links"))).limit(60))
    jobs = {}
    for size in (1, 30):
        spark.sparkContext.setJobGroup(f"rounds-of-{size}", "")
        assert enrichment.enrich_in_batches(spark, wl, src.weather_obs(spark, sf001), Store.fresh(spark, "test-rounds"), size) == 60 // size
        jobs[size] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-of-{size}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < jobs[30] + 20


def test_every_report_is_accounted_for(spark, sf001):
    acc = {r["outcome"]: r["reports"] for r in enrichment.incident_enrichment_accounting(spark, sf001).collect()}
    assert sum(acc.values()) == src.strike_reports(spark, sf001).select("INDEX_NR").distinct().count()
    assert acc["worklist"] == enrichment.build_enrichment_worklist(spark, sf001).count()


def test_quarantine_and_ok_rows_make_up_the_input(spark, sf001):
    total = src.strike_reports(spark, sf001).count()
    bad = catalog.quarantine_bad_times(spark, sf001).count()
    ok = {r["reason"]: r["n"] for r in catalog.time_quality_summary(spark, sf001).collect()}["ok"]
    assert bad + ok == total


def test_merge_is_idempotent(spark, sf001):
    store = Store.fresh(spark, "test-merge")
    once = sorted(map(tuple, catalog.merge_strike_updates(spark, sf001, store).collect()))
    twice = sorted(map(tuple, catalog.merge_strike_updates(spark, sf001, store).collect()))
    assert once == twice


def test_link_new_airports_keeps_stored_links(spark, sf001):
    store = Store.fresh(spark, "test-new-airports")
    before = {r["airport_id"]: tuple(r) for r in linking.link_airports_nearest_station(spark, sf001, store).collect()}
    after = {r["airport_id"]: tuple(r) for r in linking.link_new_airports(spark, sf001, store).collect()}
    assert all(after[k] == v for k, v in before.items())
    again = linking.link_new_airports(spark, sf001, store).count()
    assert again == len(after)


def test_refresh_enriches_changed_incidents_only(spark, sf001):
    from wxstrike.plans import upkeep

    store = Store.fresh(spark, "test-refresh")
    first = {r["INDEX_NR"]: r for r in upkeep.refresh_revised_incidents(spark, sf001, store).collect()}
    assert {r["change"] for r in first.values()} >= {"kept", "added"}
    again = {r["INDEX_NR"]: r for r in upkeep.refresh_revised_incidents(spark, sf001, store).collect()}
    assert {r["change"] for r in again.values()} == {"kept"}
    assert {i: r["json_data"] for i, r in again.items()} == {i: r["json_data"] for i, r in first.items()}
    # Without any observation at hand, what is stored stays, and only an incident that moved loses its weather.
    current = store.read(spark, "enriched", ENRICHED).select(*ENRICHED.names[:5])
    moved = current.agg(F.min("INDEX_NR")).first()[0]
    later = current.withColumn("raw_incidented_at", F.when(F.col("INDEX_NR") == moved, F.col("raw_incidented_at") + F.expr("INTERVAL 1 MINUTE")).otherwise(F.col("raw_incidented_at")))
    last = {r["INDEX_NR"]: r for r in upkeep.refresh_enriched(later, src.weather_obs(spark, sf001).limit(0), store).collect()}
    assert [i for i, r in last.items() if r["change"] == "revised"] == [moved] and last[moved]["json_data"] == "{}"
    assert all(r["json_data"] == again[i]["json_data"] for i, r in last.items() if i != moved)
