"""DuckDB reference SQL for the jobs whose result plain SQL can state exactly.

Each statement runs over the input tables registered as views under their own names. They use
the naive forms on purpose (a full cross join for the nearest station, a plain range join for
the lookup window) so that they check the distributed rewrites independently. Approximate jobs,
jobs with free tie choices inside JSON text, and jobs that depend on files have no entry.
"""

from __future__ import annotations

import re

# Lenient clock pattern (whole-string match), hour/minute reader, and the cutoffs.
_CLASS = r"""
    CASE WHEN TIME IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(TIME, '(?s)(?:.*[01][0-9]:[0-5][0-9]|2[0-3]:[0-5][0-9].*)') THEN 'bad_pattern'
         WHEN _h IS NULL OR _m IS NULL OR _h > 23 OR _m > 59 THEN 'unparseable'
         ELSE 'ok' END"""

_PARSED = r"""
parsed AS (
    SELECT *,
           TRY_CAST(NULLIF(regexp_extract(TIME, '^\s*([0-9]+):([0-9]+)', 1), '') AS BIGINT) AS _h,
           TRY_CAST(NULLIF(regexp_extract(TIME, '^\s*([0-9]+):([0-9]+)', 2), '') AS BIGINT) AS _m
    FROM strike_reports),
classed AS (SELECT *, """ + _CLASS + """ AS reason FROM parsed)"""

_STAGED = _PARSED + """,
staged AS (
    SELECT DISTINCT INDEX_NR, AIRPORT_ID AS airport_id,
           make_timestamp(year(INCIDENT_DATE), month(INCIDENT_DATE), day(INCIDENT_DATE), _h, _m, 0)
               AS raw_incidented_at
    FROM classed
    WHERE INCIDENT_DATE > TIMESTAMP '2018-01-01' AND reason = 'ok')"""

_STATIONS = """
stations AS (
    SELECT *, USAF || WBAN AS meteostation_id FROM isd_history
    WHERE LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON)
      AND "END" >= TIMESTAMP '2018-01-01')"""

_LEGACY = ("sqrt(pow(69.1 * (radians(a.air_lat) - radians(s.station_lat)), 2) + "
           "pow(69.1 * (radians(s.station_lon) - radians(a.air_lon)) * cos(radians(a.air_lat) / 57.3), 2))")
_MILES = ("sqrt(pow(69.1 * (a.air_lat - s.station_lat), 2) + "
          "pow(69.1 * (s.station_lon - a.air_lon) * cos(a.air_lat / 57.3), 2))")
_BAND = "WHERE radians(a.air_lat) BETWEEN radians(s.station_lat) - 0.02 AND radians(s.station_lat) + 0.02"


def _links(name: str = "links", dist: str = _LEGACY, where: str = "") -> str:
    return f"""
{name}_pairs AS (
    SELECT a.airport_id, a.air_lat, a.air_lon, s.meteostation_id, s.station_lat, s.station_lon,
           {dist} AS distance
    FROM (SELECT DISTINCT AIRPORT_ID AS airport_id, LATITUDE AS air_lat, LONGITUDE AS air_lon
          FROM strike_reports
          WHERE AIRPORT_ID IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) a
    CROSS JOIN (SELECT meteostation_id, LAT AS station_lat, LON AS station_lon FROM stations) s
    {where}),
{name} AS (
    SELECT airport_id, air_lat, air_lon, meteostation_id, station_lat, station_lon, distance,
           CAST(1 AS BIGINT) AS rn
    FROM (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY distance, meteostation_id NULLS LAST,
                                       air_lat, air_lon, station_lat, station_lon) AS _rn
          FROM {name}_pairs) WHERE _rn = 1)"""


_WORKLIST = _STAGED + "," + _STATIONS + "," + _links() + """,
worklist AS (
    SELECT s.INDEX_NR, l.meteostation_id, s.raw_incidented_at,
           s.raw_incidented_at - INTERVAL 30 MINUTE AS started_at,
           s.raw_incidented_at + INTERVAL 30 MINUTE AS ended_at
    FROM staged s JOIN links l ON s.airport_id = l.airport_id
    WHERE s.raw_incidented_at > TIMESTAMP '2018-01-01')"""

_CANDIDATES = _WORKLIST + """,
candidates AS (
    SELECT w.*, o.* EXCLUDE (AA1, MA1, REM, source_file)
    FROM worklist w JOIN weather_obs o
      ON o.STATION = w.meteostation_id AND o.DATE BETWEEN w.started_at AND w.ended_at)"""

_OBS_JSON = """json_object('STATION', STATION, 'DATE', strftime(DATE, '%Y-%m-%dT%H:%M:%S'), 'SOURCE', SOURCE,
        'LATITUDE', LATITUDE, 'LONGITUDE', LONGITUDE, 'ELEVATION', ELEVATION, 'NAME', NAME,
        'REPORT_TYPE', REPORT_TYPE, 'CALL_SIGN', CALL_SIGN, 'QUALITY_CONTROL', QUALITY_CONTROL, 'WND', WND,
        'CIG', CIG, 'VIS', VIS, 'TMP', TMP, 'DEW', DEW, 'SLP', SLP)::VARCHAR"""

_TIE_ORDER = ("SOURCE NULLS FIRST, LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST, "
              "NAME NULLS FIRST, REPORT_TYPE NULLS FIRST, CALL_SIGN NULLS FIRST, QUALITY_CONTROL NULLS FIRST, "
              "WND NULLS FIRST, CIG NULLS FIRST, VIS NULLS FIRST, TMP NULLS FIRST, DEW NULLS FIRST, SLP NULLS FIRST")


def _enriched(order: str) -> str:
    return _CANDIDATES + f""",
picked AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY INDEX_NR ORDER BY {order}, {_TIE_ORDER}) AS _rn
                   FROM candidates) WHERE _rn = 1)
SELECT w.INDEX_NR, w.meteostation_id, w.raw_incidented_at, w.started_at, w.ended_at,
       p.DATE AS observed_at,
       CASE WHEN p.INDEX_NR IS NULL THEN '{{}}' ELSE {_OBS_JSON.replace('STATION, ', 'p.STATION, ')} END AS json_data
FROM worklist w LEFT JOIN picked p ON p.INDEX_NR = w.INDEX_NR"""


def _renamed(sql: str, suffix: str, **tables: str) -> str:
    """The same steps under names of their own, over other input tables."""
    for name in re.findall(r"(\w+) AS \(\s*SELECT", sql):
        sql = re.sub(rf"\b{name}\b", name + suffix, sql)
    for old, new in tables.items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return sql


# Reports after a later export, and links that also cover its new airports.
_REVISED = _WORKLIST + """,
reports_2 AS (
    SELECT * FROM strike_updates
    UNION ALL SELECT * FROM strike_reports WHERE INDEX_NR NOT IN (SELECT INDEX_NR FROM strike_updates)),
unlinked AS (
    SELECT * FROM (SELECT * FROM strike_reports UNION ALL SELECT * FROM strike_updates)
    WHERE AIRPORT_ID NOT IN (SELECT airport_id FROM links))""" + "," + _renamed(_links("added"), "", strike_reports="unlinked") + """,
links_2 AS (SELECT * FROM links UNION ALL SELECT * FROM added),""" + _renamed(_STAGED, "_2", strike_reports="reports_2") + """,
worklist_2 AS (
    SELECT s.INDEX_NR, l.meteostation_id, s.raw_incidented_at,
           s.raw_incidented_at - INTERVAL 30 MINUTE AS started_at, s.raw_incidented_at + INTERVAL 30 MINUTE AS ended_at
    FROM staged_2 s JOIN links_2 l ON s.airport_id = l.airport_id
    WHERE s.raw_incidented_at > TIMESTAMP '2018-01-01')"""

def _part(column: str, index: int, missing: int) -> str:
    """A coded part as a number, NULL for its missing marker."""
    part = f"split_part({column}, ',', {index})"
    return f"CASE WHEN regexp_full_match({part}, '[0-9+-]+') THEN nullif(TRY_CAST({part} AS BIGINT), {missing}) END"


_VISIBILITY = _part("VIS", 1, 999999)

_NEAREST_ORDER = "abs(epoch_us(DATE) - epoch_us(raw_incidented_at)), DATE"


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the input tables."""
    links_only = "WITH" + _STATIONS + "," + _links()
    return {
        "located_stations": "SELECT * FROM isd_history WHERE LAT IS NOT NULL AND LON IS NOT NULL "
                            "AND NOT isnan(LAT) AND NOT isnan(LON)",
        "active_stations": "SELECT * FROM isd_history WHERE \"END\" >= TIMESTAMP '2018-01-01'",
        "station_ids": "SELECT USAF, WBAN, USAF || WBAN AS meteostation_id FROM isd_history",
        "load_station_catalogue": "WITH" + _STATIONS + " SELECT * FROM stations",
        "load_strike_reports": "SELECT * FROM strike_reports",
        "located_incidents": "SELECT INDEX_NR, AIRPORT_ID, LATITUDE, LONGITUDE FROM strike_reports "
                             "WHERE AIRPORT_ID IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL",
        "incidents_after_cutoff": "SELECT INDEX_NR, INCIDENT_DATE, TIME FROM strike_reports "
                                  "WHERE INCIDENT_DATE > TIMESTAMP '2018-01-01'",
        "valid_incident_times": "SELECT INDEX_NR, TIME FROM strike_reports WHERE "
                                "regexp_full_match(TIME, '(?s)(?:.*[01][0-9]:[0-5][0-9]|2[0-3]:[0-5][0-9].*)')",
        "strict_incident_times": "SELECT INDEX_NR, TIME FROM strike_reports WHERE "
                                 "regexp_full_match(TIME, '(?:[01][0-9]|2[0-3]):[0-5][0-9]')",
        "time_quality_summary": "WITH" + _PARSED + " SELECT reason, count(*) AS n FROM classed GROUP BY reason",
        "quarantine_bad_times": "WITH" + _PARSED + " SELECT INDEX_NR, TIME, reason FROM classed WHERE reason <> 'ok'",
        "stage_incidents": "WITH" + _STAGED + """
            SELECT INDEX_NR, airport_id, raw_incidented_at,
                   date_trunc('hour', raw_incidented_at + INTERVAL 30 MINUTE) AS incidented_at FROM staged""",
        "incident_time_windows": "WITH" + _STAGED + """
            SELECT INDEX_NR, raw_incidented_at, raw_incidented_at - INTERVAL 30 MINUTE AS started_at,
                   raw_incidented_at + INTERVAL 30 MINUTE AS ended_at FROM staged""",
        "new_incidents": """
            SELECT DISTINCT INDEX_NR, INCIDENT_DATE, TIME, AIRPORT_ID, LATITUDE, LONGITUDE, LUPDATE
            FROM strike_updates WHERE INDEX_NR NOT IN (SELECT INDEX_NR FROM strike_reports)""",
        "merge_strike_updates": """
            SELECT DISTINCT INDEX_NR, INCIDENT_DATE, TIME, AIRPORT_ID, LATITUDE, LONGITUDE, COST_REPAIRS,
                   DAMAGE_LEVEL, SPECIES, REMARKS, LUPDATE FROM strike_updates
            UNION ALL
            SELECT DISTINCT INDEX_NR, INCIDENT_DATE, TIME, AIRPORT_ID, LATITUDE, LONGITUDE, COST_REPAIRS,
                   DAMAGE_LEVEL, SPECIES, REMARKS, LUPDATE FROM strike_reports
            WHERE INDEX_NR NOT IN (SELECT INDEX_NR FROM strike_updates)""",
        "airport_points": "SELECT DISTINCT AIRPORT_ID, LATITUDE, LONGITUDE FROM strike_reports "
                          "WHERE AIRPORT_ID IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL",
        "link_airports_nearest_station": links_only + " SELECT * FROM links",
        "link_airports_banded": "WITH" + _STATIONS + "," + _links(where=_BAND) + " SELECT * FROM links",
        "nearest_station_miles": "WITH" + _STATIONS + "," + _links(dist=_MILES) + " SELECT * FROM links",
        "list_linked_stations": links_only + " SELECT DISTINCT meteostation_id FROM links "
                                             "WHERE meteostation_id IS NOT NULL",
        "link_distance_summary": "WITH" + _STATIONS + "," + _links() + "," + _links("banded", where=_BAND) + """,
            ch AS (SELECT count(*) AS changed FROM links p FULL OUTER JOIN banded b ON p.airport_id = b.airport_id
                   WHERE p.airport_id IS NULL OR b.airport_id IS NULL
                      OR p.meteostation_id IS DISTINCT FROM b.meteostation_id)
            SELECT 'plain' AS method, count(*) AS links, min(distance) AS min_distance,
                   avg(distance) AS avg_distance, max(distance) AS max_distance, (SELECT changed FROM ch) AS changed
            FROM links
            UNION ALL
            SELECT 'banded', count(*), min(distance), avg(distance), max(distance), (SELECT changed FROM ch)
            FROM banded""",
        "build_enrichment_worklist": "WITH" + _WORKLIST + " SELECT * FROM worklist",
        "worklist_after_watermark": "WITH" + _WORKLIST + " SELECT * FROM worklist "
                                                         "WHERE raw_incidented_at > TIMESTAMP '2018-06-30 12:00:00'",
        "ordered_worklist": "WITH" + _WORKLIST + """
            SELECT row_number() OVER (ORDER BY raw_incidented_at, INDEX_NR) AS position, * FROM worklist""",
        "observations_in_window": "WITH" + _CANDIDATES + """
            SELECT INDEX_NR, meteostation_id, raw_incidented_at, DATE AS observed_at, REPORT_TYPE, TMP
            FROM candidates""",
        "enrich_incidents_with_weather": "WITH" + _enriched("DATE"),
        "attach_nearest_observation": "WITH" + _enriched(_NEAREST_ORDER),
        "high_watermark": "WITH" + _WORKLIST + """
            SELECT COALESCE(max(raw_incidented_at), TIMESTAMP '2018-01-01') AS watermark FROM worklist""",
        "join_strike_weather_midnight": "WITH" + _STATIONS + "," + _links() + """
            SELECT r.AIRPORT_ID AS airport_id, r.INCIDENT_DATE AS incidented_at, r.INDEX_NR, o.DATE AS dated_at
            FROM strike_reports r
            LEFT JOIN links l ON r.AIRPORT_ID = l.airport_id
            LEFT JOIN weather_obs o ON o.STATION = l.meteostation_id AND o.DATE = r.INCIDENT_DATE
            WHERE r.INCIDENT_DATE > TIMESTAMP '2018-01-01'""",
        "join_strike_weather_hourly": "WITH" + _STAGED + "," + _STATIONS + "," + _links() + """
            SELECT s.INDEX_NR, s.airport_id, s.h AS incidented_at, o.DATE AS dated_at
            FROM (SELECT *, date_trunc('hour', raw_incidented_at + INTERVAL 30 MINUTE) AS h FROM staged) s
            LEFT JOIN links l ON s.airport_id = l.airport_id
            LEFT JOIN weather_obs o ON o.STATION = l.meteostation_id AND o.DATE = s.h""",
        "station_date_ranges": "WITH" + _WORKLIST + """
            SELECT meteostation_id, min(raw_incidented_at) AS first_incident_at,
                   max(raw_incidented_at) AS last_incident_at, count(*) AS incidents
            FROM worklist GROUP BY meteostation_id""",
        "station_years_needed": "WITH" + _WORKLIST + """
            SELECT meteostation_id, list_sort(list_distinct(list(y))) AS years,
                   len(list_distinct(list(y))) = 1 AS single_year
            FROM (SELECT meteostation_id, CAST(year(started_at) AS INT) AS y FROM worklist
                  UNION ALL SELECT meteostation_id, CAST(year(ended_at) AS INT) FROM worklist)
            GROUP BY meteostation_id""",
        "incident_enrichment_accounting": "WITH" + _PARSED + "," + _STATIONS + "," + _links() + """,
            one AS (SELECT DISTINCT INDEX_NR, INCIDENT_DATE, AIRPORT_ID, reason FROM classed)
            SELECT outcome, count(*) AS reports FROM (
                SELECT CASE WHEN INCIDENT_DATE <= TIMESTAMP '2018-01-01' THEN 'before_cutoff'
                            WHEN reason <> 'ok' THEN 'bad_time'
                            WHEN l.airport_id IS NULL THEN 'no_link' ELSE 'worklist' END AS outcome
                FROM one LEFT JOIN links l ON one.AIRPORT_ID = l.airport_id) GROUP BY outcome""",
        "match_rate_by_airport": "WITH" + _enriched("DATE").replace(
            "\nSELECT w.INDEX_NR,", ",\nenriched AS (SELECT w.INDEX_NR,", 1) + """)
            SELECT s.airport_id, e.meteostation_id, count(*) AS incidents, count(e.observed_at) AS matched,
                   count(e.observed_at) / count(*) AS match_rate
            FROM enriched e JOIN staged s ON s.INDEX_NR = e.INDEX_NR
            GROUP BY s.airport_id, e.meteostation_id""",
        "monthly_match_rate": "WITH" + _enriched("DATE").replace(
            "\nSELECT w.INDEX_NR,", ",\nenriched AS (SELECT w.INDEX_NR,", 1) + """)
            SELECT CAST(date_trunc('month', raw_incidented_at) AS DATE) AS month, count(*) AS incidents,
                   count(observed_at) AS matched, count(observed_at) / count(*) AS match_rate
            FROM enriched GROUP BY 1""",
        "dedupe_observations": """
            SELECT STATION, DATE, SOURCE, LATITUDE, LONGITUDE, ELEVATION, NAME, REPORT_TYPE, CALL_SIGN,
                   QUALITY_CONTROL, WND, CIG, VIS, TMP, DEW, SLP, count(*) AS copies
            FROM weather_obs GROUP BY ALL""",
        "station_observation_gaps": """
            WITH d AS (SELECT DISTINCT STATION, DATE FROM weather_obs),
            g AS (SELECT STATION, (epoch_us(DATE) - epoch_us(lag(DATE) OVER (PARTITION BY STATION ORDER BY DATE)))
                         / 6e7 AS gap FROM d)
            SELECT t.STATION, t.observations, t.first_at, t.last_at, m.max_gap_minutes
            FROM (SELECT STATION, count(*) AS observations, min(DATE) AS first_at, max(DATE) AS last_at
                  FROM weather_obs GROUP BY STATION) t
            JOIN (SELECT STATION, max(gap) AS max_gap_minutes FROM g GROUP BY STATION) m USING (STATION)""",
        "hourly_station_snapshot": """
            WITH h AS (SELECT STATION, DATE, TMP, date_trunc('hour', DATE + INTERVAL 30 MINUTE) AS hour
                       FROM weather_obs),
            r AS (SELECT *, count(*) OVER (PARTITION BY STATION, hour) AS reports,
                         row_number() OVER (PARTITION BY STATION, hour
                             ORDER BY abs(epoch_us(DATE) - epoch_us(hour)), DATE, TMP NULLS FIRST) AS rn
                  FROM h)
            SELECT STATION, hour, DATE AS observed_at, reports, TMP FROM r WHERE rn = 1""",
        "observation_file_check": """
            SELECT source_file, count(*) AS rows, count(DISTINCT STATION) AS stations,
                   bool_and(COALESCE(STATION = regexp_extract(source_file, '^[0-9]{4}-(.*)\\.csv$', 1), false))
                       AS station_ok,
                   bool_and(COALESCE(year(DATE) = TRY_CAST(regexp_extract(source_file, '^([0-9]{4})-', 1) AS INT),
                                     false)) AS year_ok,
                   min(DATE) AS first_at, max(DATE) AS last_at,
                   count(*) - count(DISTINCT (STATION, DATE, SOURCE, LATITUDE, LONGITUDE, ELEVATION, NAME,
                       REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL, WND, CIG, VIS, TMP, DEW, SLP)) AS repeated
            FROM weather_obs GROUP BY source_file""",
        "linked_observations": links_only + """
            SELECT STATION, DATE, REPORT_TYPE, TMP, source_file FROM weather_obs
            WHERE STATION IN (SELECT meteostation_id FROM links)""",
        "station_link_changes": links_only + "," + _renamed(_STATIONS + "," + _links(), "_later", isd_history="isd_history_later") + """
            SELECT COALESCE(o.airport_id, n.airport_id) AS airport_id, o.meteostation_id AS old_meteostation_id,
                   n.meteostation_id AS new_meteostation_id, o.distance AS old_distance, n.distance AS new_distance,
                   o.rn IS DISTINCT FROM n.rn OR o.meteostation_id IS DISTINCT FROM n.meteostation_id AS station_changed
            FROM links o FULL OUTER JOIN links_later n ON o.airport_id = n.airport_id""",
        "strike_rate_by_visibility": "WITH" + _WORKLIST + """,
            seen AS (
                SELECT STATION, date_trunc('hour', DATE) AS hour, min(""" + _VISIBILITY + """) AS v FROM weather_obs
                WHERE STATION IN (SELECT meteostation_id FROM links) GROUP BY ALL HAVING v IS NOT NULL),
            struck AS (
                SELECT INDEX_NR, s.v FROM worklist w LEFT JOIN seen s
                ON s.STATION = w.meteostation_id AND s.hour = date_trunc('hour', w.raw_incidented_at)),
            banded AS (
                SELECT CASE WHEN v IS NULL THEN 'none' WHEN v < 1600 THEN '<1600' WHEN v < 5000 THEN '1600-4999'
                            WHEN v < 10000 THEN '5000-9999' ELSE '>=10000' END AS band, hours, struck
                FROM (SELECT v, 1 AS hours, 0 AS struck FROM seen UNION ALL SELECT v, 0, 1 FROM struck))
            SELECT band, CAST(sum(hours) AS BIGINT) AS station_hours, CAST(sum(struck) AS BIGINT) AS incidents,
                   CASE WHEN sum(hours) > 0 THEN 1000.0 * sum(struck) / sum(hours) END AS incidents_per_1000_hours
            FROM banded GROUP BY band""",
        "refresh_revised_incidents": "WITH" + _REVISED + _renamed(_enriched("DATE").removeprefix(_WORKLIST), "", worklist="worklist_2").replace(
            "AS json_data", """AS json_data,
                CASE WHEN b.INDEX_NR IS NULL THEN 'added' WHEN b.raw_incidented_at = w.raw_incidented_at
                     AND b.meteostation_id IS NOT DISTINCT FROM w.meteostation_id THEN 'kept' ELSE 'revised' END AS change""") + """
            LEFT JOIN worklist b ON b.INDEX_NR = w.INDEX_NR""",
        "weather_before_incident": "WITH" + _WORKLIST + """,
            seen AS (
                SELECT INDEX_NR, DATE, """ + ", ".join(f"{v} / {d} AS {n}" if d else f"{v} AS {n}" for n, v, d in [
                    ("t", _part("TMP", 1, 9999), "10.0"), ("w", _part("WND", 4, 9999), "10.0"), ("v", _part("VIS", 1, 999999), ""), ("p", _part("SLP", 1, 99999), "10.0")]) + """
                FROM worklist JOIN weather_obs ON STATION = meteostation_id
                 AND DATE BETWEEN raw_incidented_at - INTERVAL 24 HOUR AND raw_incidented_at),
            pressure AS (SELECT INDEX_NR, DATE, min(p) AS p FROM seen WHERE p IS NOT NULL GROUP BY ALL)
            SELECT INDEX_NR, count(DISTINCT DATE) AS observation_times, min(t) AS temp_min_c, max(t) AS temp_max_c,
                   max(w) AS wind_max_ms, CAST(min(v) AS INTEGER) AS visibility_min_m,
                   (SELECT arg_max(p, DATE) - arg_min(p, DATE) FROM pressure q WHERE q.INDEX_NR = i.INDEX_NR) AS slp_change_hpa
            FROM worklist i LEFT JOIN seen USING (INDEX_NR) GROUP BY INDEX_NR""",
        "compare_service_with_files": """
            WITH answers AS (
                SELECT station, strptime(start_date, '%Y-%m-%dT%H:%M:%S') AS lo, strptime(end_date, '%Y-%m-%dT%H:%M:%S') AS hi, records
                FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN
                                     CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END END AS records FROM api_responses)
                WHERE records IS NOT NULL),
            listed AS (SELECT station, lo, hi, unnest(records) AS r FROM answers),
            served AS (
                SELECT station, try_strptime(r->>'DATE', '%Y-%m-%dT%H:%M:%S') AS seen_at, (r->>'REPORT_TYPE', r->>'TMP', r->>'DEW', r->>'WND', r->>'VIS', r->>'CIG', r->>'SLP')::VARCHAR AS f
                FROM listed WHERE (r->>'STATION') = station AND seen_at BETWEEN lo AND hi),
            filed AS (
                SELECT STATION AS station, DATE AS seen_at, (REPORT_TYPE, TMP, DEW, WND, VIS, CIG, SLP)::VARCHAR AS f FROM weather_obs o
                WHERE EXISTS (SELECT 1 FROM answers a WHERE a.station = o.STATION AND o.DATE BETWEEN a.lo AND a.hi)),
            times AS (SELECT station, seen_at FROM served UNION SELECT station, seen_at FROM filed)
            SELECT station, seen_at AS observed_at,
                   CASE WHEN (station, seen_at) NOT IN (SELECT (station, seen_at) FROM filed) THEN 'service_only'
                        WHEN (station, seen_at) NOT IN (SELECT (station, seen_at) FROM served) THEN 'files_only'
                        WHEN EXISTS (SELECT 1 FROM served s JOIN filed g USING (station, seen_at, f) WHERE s.station = t.station AND s.seen_at = t.seen_at) THEN 'same'
                        ELSE 'different' END AS result
            FROM times t""",
        "yearly_coverage": """
            WITH i AS (SELECT CAST(year(INCIDENT_DATE) AS INT) AS year, count(DISTINCT INDEX_NR) AS incidents
                       FROM strike_reports GROUP BY 1),
                 o AS (SELECT CAST(year(DATE) AS INT) AS year, count(*) AS observations FROM weather_obs GROUP BY 1)
            SELECT COALESCE(i.year, o.year) AS year, COALESCE(incidents, 0) AS incidents,
                   COALESCE(observations, 0) AS observations,
                   CASE WHEN COALESCE(observations, 0) > 0 THEN COALESCE(incidents, 0) / observations END AS ratio
            FROM i FULL OUTER JOIN o ON i.year = o.year""",
        "ledger_file_loads": """
            SELECT src, count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
                   max(id) AS last_id FROM load_ledger GROUP BY src""",
        "service_load_duration": """
            SELECT (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) / 6e7 AS load_duration FROM load_ledger""",
        "nearest_station_with_observation": "WITH" + _STAGED + "," + _STATIONS + """,
            inc AS (SELECT s.INDEX_NR, s.raw_incidented_at, p.LATITUDE AS air_lat, p.LONGITUDE AS air_lon
                    FROM staged s JOIN (SELECT DISTINCT INDEX_NR, LATITUDE, LONGITUDE FROM strike_reports
                                        WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) p USING (INDEX_NR)),
            ranked AS (
                SELECT i.INDEX_NR, i.raw_incidented_at, s.meteostation_id, """ + _LEGACY.replace("a.", "i.").replace(
                    "s.station_lat", "s.LAT").replace("s.station_lon", "s.LON") + """ AS distance,
                       row_number() OVER (PARTITION BY i.INDEX_NR ORDER BY """ + _LEGACY.replace("a.", "i.").replace(
                    "s.station_lat", "s.LAT").replace("s.station_lon", "s.LON") + """,
                           s.meteostation_id NULLS LAST, s.LAT, s.LON) AS station_rank
                FROM inc i CROSS JOIN stations s),
            hits AS (
                SELECT r.INDEX_NR, r.meteostation_id, r.station_rank, r.distance, min(o.DATE) AS observed_at
                FROM ranked r JOIN weather_obs o
                  ON o.STATION = r.meteostation_id
                 AND o.DATE BETWEEN r.raw_incidented_at - INTERVAL 30 MINUTE AND r.raw_incidented_at + INTERVAL 30 MINUTE
                GROUP BY ALL),
            first_hit AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY INDEX_NR ORDER BY station_rank) AS k
                                         FROM hits) WHERE k = 1)
            SELECT i.INDEX_NR, f.meteostation_id, f.station_rank, f.distance, f.observed_at
            FROM inc i LEFT JOIN first_hit f USING (INDEX_NR)""",
        "service_request_params": "WITH" + _WORKLIST + """
            SELECT INDEX_NR, meteostation_id AS stations, strftime(started_at, '%Y-%m-%dT%H:%M:%S') AS startDate,
                   strftime(ended_at, '%Y-%m-%dT%H:%M:%S') AS endDate, 'global-hourly' AS dataset, 'json' AS format
            FROM worklist""",
    }
