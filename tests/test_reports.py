"""Manifests, approximate reports, service enrichment and damage figures against plain Python over the same tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from wxstrike.plans import enrichment, linking, observations
from wxstrike.sources import tables as src
from wxstrike.sources.store import Store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def test_manifest_names_one_file_per_station_and_year(spark, tables, tmp_path):
    store = Store(str(tmp_path))
    stations = {r[0] for r in linking.list_linked_stations(spark, tables).collect()}
    rows = linking.observation_download_manifest(spark, tables, (2018, 2019), "https://example.org/data", store).collect()
    assert {tuple(r) for r in rows} == {(s, y, f"https://example.org/data/{y}/{s}.csv") for s in stations for y in (2018, 2019)}
    assert len(rows) == 2 * len(stations)
    assert sorted(r[0] for r in spark.read.text(store.path("manifest_urls")).collect()) == sorted(r.url for r in rows)
    names = linking.manifest_local_file_names(spark, tables, (2018,), "https://example.org/data").collect()
    assert {r.url.split("/")[-1] for r in names} == {f"{s}.csv" for s in stations}
    assert {r.local_name for r in names} == {f"2018-{s}.csv" for s in stations}


def test_approximate_reports_stay_near_the_exact_ones(spark, tables):
    distances = sorted(r.distance for r in linking.link_airports_nearest_station(spark, tables).collect())
    for r in linking.approx_link_distance_quantiles(spark, tables).collect():
        assert distances[max(int(r.quantile * len(distances)) - 2, 0)] <= r.distance <= distances[min(int(r.quantile * len(distances)) + 1, len(distances) - 1)]
    obs = src.weather_obs(spark, tables).select("STATION", "DATE").collect()
    months = defaultdict(set)
    for r in obs:
        months[r.DATE.date().replace(day=1) if r.DATE else None].add(r.STATION)
    found = {r.month: r.stations for r in observations.approx_distinct_stations_per_month(spark, tables).collect()}
    assert found.keys() == months.keys() and all(abs(n - len(months[m])) <= 0.05 * len(months[m]) + 1 for m, n in found.items())
    counts = Counter(r.STATION for r in obs)
    top = observations.approx_top_stations_by_observations(spark, tables).collect()
    assert [r.observations for r in top] == [n for _, n in counts.most_common(10)] and all(counts[r.STATION] == r.observations for r in top)


def test_flat_weather_and_damage_come_from_the_nearest_observation(spark, tables):
    enriched = {r.INDEX_NR: r for r in enrichment.attach_nearest_observation(spark, tables).collect()}
    fields = ["REPORT_TYPE", "TMP", "DEW", "WND", "VIS", "CIG", "SLP"]
    flat = enrichment.flatten_enriched_weather(spark, tables).collect()
    assert len(flat) == len(enriched)
    for r in flat:
        record = json.loads(enriched[r.INDEX_NR].json_data)
        assert r.observed_at == enriched[r.INDEX_NR].observed_at and [r[f] for f in fields] == [record.get(f) for f in fields]
    damaged = {r.INDEX_NR for r in src.strike_reports(spark, tables).where("INDICATED_DAMAGE = 1").collect()}
    incidents, hurt = Counter(), Counter()
    for r in enriched.values():
        seen = (json.loads(r.json_data).get("VIS") or "").split(",")[0]
        metres = int(seen) if seen.isdigit() and seen != "999999" else None
        band = "none" if metres is None else "<1600" if metres < 1600 else "1600-4999" if metres < 5000 else "5000-9999" if metres < 10000 else ">=10000"
        incidents[band] += 1
        hurt[band] += r.INDEX_NR in damaged
    found = enrichment.damage_by_visibility(spark, tables).collect()
    assert {r.band: (r.incidents, r.damaged, r.damage_rate) for r in found} == {b: (n, hurt[b], hurt[b] / n) for b, n in incidents.items()}


def _records(row) -> list | None:
    try:
        body = json.loads(row.body) if row.status_code == 200 else None
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, list) else None
