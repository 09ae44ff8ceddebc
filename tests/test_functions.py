"""Hand-worked cases for the Column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxstrike.functions import files, geo, times, weather

T = dt.datetime

TIME_CASES = [
    # TIME, lenient, strict, class, (hour, minute) when ok
    ("00:00", True, True, "ok", (0, 0)),
    ("23:59", True, True, "ok", (23, 59)),
    ("9:15", False, False, "bad_pattern", None),
    ("24:00", False, False, "bad_pattern", None),
    ("12:60", False, False, "bad_pattern", None),
    (" 09:15", True, False, "ok", (9, 15)),
    ("09:15 ", False, False, "bad_pattern", None),
    ("21:05 ", True, False, "ok", (21, 5)),
    (" 21:05", False, False, "bad_pattern", None),
    ("09:15:30", True, False, "ok", (9, 15)),
    ("09:25:30", False, False, "bad_pattern", None),
    ("25:10:15", True, False, "unparseable", None),
    ("x09:15", True, False, "unparseable", None),
    ("", False, False, "bad_pattern", None),
    ("0915", False, False, "bad_pattern", None),
    ("UNK", False, False, "bad_pattern", None),
    ("09:15\n", False, False, "bad_pattern", None),
    (None, None, None, "missing", None),
]


def test_time_classes(spark):
    df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "TIME string")
    got = df.select(
        "TIME", times.matches_lenient("TIME").alias("lenient"), times.matches_strict("TIME").alias("strict"),
        times.time_class("TIME").alias("cls"),
        times.incident_timestamp(F.lit(T(2018, 5, 1)).cast("timestamp_ntz"), "TIME").alias("ts"),
    ).collect()
    for row, (t, lenient, strict, cls, hm) in zip(got, TIME_CASES):
        assert (row["lenient"], row["strict"], row["cls"]) == (lenient, strict, cls), t
        if hm is not None:
            assert row["ts"] == T(2018, 5, 1, *hm), t


@pytest.mark.parametrize("ts,expected", [
    (T(2018, 3, 1, 13, 29), T(2018, 3, 1, 13, 0)),
    (T(2018, 3, 1, 13, 30), T(2018, 3, 1, 14, 0)),
    (T(2018, 12, 31, 23, 30), T(2019, 1, 1, 0, 0)),
    (T(2018, 3, 1, 0, 0), T(2018, 3, 1, 0, 0)),
])
def test_round_to_hour(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert df.select(times.round_to_hour("t")).first()[0] == expected


def test_minutes_between_has_microsecond_precision(spark):
    df = spark.createDataFrame([(T(2023, 3, 1, 0, 0, 0), T(2023, 3, 1, 0, 1, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(times.minutes_between("a", "b")).first()[0] == 1.5


def test_station_id_keeps_text_and_propagates_null(spark):
    df = spark.createDataFrame([("007018", "99999"), ("A00030", "93795"), ("722950", None)], "USAF string, WBAN string")
    assert [r[0] for r in df.select(geo.station_id()).collect()] == ["00701899999", "A0003093795", None]


def test_distance_metrics(spark):
    # Airport (60, 10) with stations E (60, 11.5) and N (61, 10).
    df = spark.createDataFrame([(60.0, 10.0, 60.0, 11.5), (60.0, 10.0, 61.0, 10.0)], "a double, b double, c double, d double")
    legacy = [r[0] for r in df.select(geo.distance("a", "b", "c", "d", "legacy")).collect()]
    miles = [r[0] for r in df.select(geo.distance("a", "b", "c", "d", "miles")).collect()]
    assert legacy[1] == pytest.approx(1.206023, abs=1e-6) and legacy[1] < legacy[0]
    assert miles[0] == pytest.approx(51.83, abs=0.01) and miles[0] < miles[1]


def test_weather_decoding(spark):
    df = spark.createDataFrame([
        ("+0123,1", "-0050,1", "280,1,N,0078,1", "22000,1,9,N", "016093,1,9,9", "10132,1"),
        ("+9999,9", "+9999,9", "999,9,9,9999,9", "99999,9,9,9", "999999,9,9,9", "99999,9"),
        ("abc", None, "", "12a", "1,2", "x"),
    ], "TMP string, DEW string, WND string, CIG string, VIS string, SLP string")
    rows = df.select(
        weather.temperature_c("TMP"), weather.temperature_c("DEW"), weather.wind_direction_deg("WND"),
        weather.wind_speed_ms("WND"), weather.ceiling_m("CIG"), weather.visibility_m("VIS"),
        weather.sea_level_pressure_hpa("SLP")).collect()
    assert tuple(rows[0]) == (12.3, -5.0, 280, 7.8, 22000, 16093, 1013.2)
    assert tuple(rows[1]) == (None,) * 7
    assert tuple(rows[2]) == (None, None, None, None, None, 1, None)


def test_file_names(spark):
    df = spark.createDataFrame([("https://data.example.org/global-hourly/access/2018/72327013897.csv",)], "url string")
    assert df.select(files.local_file_name("url")).first()[0] == "2018-72327013897.csv"
    names = spark.createDataFrame([("2018-72327013897.csv",), ("bad.csv",)], "n string")
    got = names.select(files.file_year("n"), files.file_station("n")).collect()
    assert tuple(got[0]) == (2018, "72327013897") and tuple(got[1]) == (None, None)
    url = spark.range(1).select(files.observation_url("https://x/access", F.lit(2018), F.lit("007018")))
    assert url.first()[0] == "https://x/access/2018/007018.csv"


def test_parse_timestamp_with_century_pivot(spark):
    df = spark.createDataFrame([("01/02/95 13:05",), ("01/02/18 00:00",), ("bad",)], "t string")
    got = [r[0] for r in df.select(times.parse_timestamp("t", "MM/dd/yy HH:mm", 30)).collect()]
    assert got == [T(1995, 1, 2, 13, 5), T(2018, 1, 2, 0, 0), None]
    plain = [r[0] for r in df.select(times.parse_timestamp("t", "MM/dd/yy HH:mm")).collect()]
    assert plain[0] == T(2095, 1, 2, 13, 5)


def test_read_table_with_bound_parameters(spark, sf001):
    from wxstrike.sources.tables import read_table

    cutoff = T(2018, 6, 30, 12, 0)
    got = read_table(spark, sf001, "strike_reports", "INCIDENT_DATE > :cutoff AND TIME IS NOT NULL",
                     {"cutoff": cutoff})
    full = read_table(spark, sf001, "strike_reports")
    want = full.filter((F.col("INCIDENT_DATE") > F.lit(cutoff).cast("timestamp_ntz")) & F.col("TIME").isNotNull())
    assert got.columns == full.columns and got.count() == want.count() > 0


def test_strict_time_classes(spark):
    df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "TIME string")
    got = [r[0] for r in df.select(times.time_class("TIME", "strict")).collect()]
    want = ["missing" if c[0] is None else ("ok" if c[2] else "bad_pattern") for c in TIME_CASES]
    assert got == want
