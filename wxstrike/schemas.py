"""Explicit schemas of the input tables and of the stored tables.

Ids are text (station ids keep leading zeros and letters), times are ``timestamp_ntz``: reported
times are wall-clock values and are never shifted between zones.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from .settings import CORE_OBSERVATION_COLUMNS


def _struct(spec: str) -> StructType:
    types = {"bigint": LongType(), "double": DoubleType(), "string": StringType(),
             "ts": TimestampNTZType(), "boolean": BooleanType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


STRIKE_REPORTS = _struct(
    "INDEX_NR bigint, INCIDENT_DATE ts, INCIDENT_MONTH bigint, INCIDENT_YEAR bigint, TIME string,"
    "TIME_OF_DAY string, AIRPORT_ID string, AIRPORT string, LATITUDE double, LONGITUDE double,"
    "RUNWAY string, STATE string, FAAREGION string, OPID string, OPERATOR string, REG string,"
    "FLT string, AIRCRAFT string, AC_CLASS string, AC_MASS double, TYPE_ENG string, NUM_ENGS double,"
    "PHASE_OF_FLIGHT string, HEIGHT double, SPEED double, DISTANCE double, SKY string,"
    "PRECIPITATION string, COST_REPAIRS double, COST_OTHER double, INDICATED_DAMAGE bigint,"
    "DAMAGE_LEVEL string, STR_WINDSHLD bigint, DAM_WINDSHLD bigint, STR_ENG1 bigint, DAM_ENG1 bigint,"
    "ING_ENG1 bigint, STR_FUSE bigint, DAM_FUSE bigint, EFFECT string, SPECIES_ID string,"
    "SPECIES string, REMARKS string, NUM_SEEN string, NUM_STRUCK string, SIZE string,"
    "NR_INJURIES double, NR_FATALITIES double, COMMENTS string, REPORTED_TITLE string,"
    "SOURCE string, LUPDATE string, TRANSFER bigint"
)

ISD_HISTORY = _struct(
    "USAF string, WBAN string, STATION_NAME string, CTRY string, STATE string, ICAO string,"
    "LAT double, LON double, ELEV_M double, BEGIN ts, END ts"
)

STATIONS = StructType(ISD_HISTORY.fields + [StructField("meteostation_id", StringType(), True)])

OBSERVATION_CORE = _struct(
    "STATION string, DATE ts, SOURCE string, LATITUDE double, LONGITUDE double, ELEVATION double,"
    "NAME string, REPORT_TYPE string, CALL_SIGN string, QUALITY_CONTROL string, WND string,"
    "CIG string, VIS string, TMP string, DEW string, SLP string"
)
assert OBSERVATION_CORE.names == CORE_OBSERVATION_COLUMNS

WEATHER_OBS = StructType(
    OBSERVATION_CORE.fields
    + _struct("AA1 string, MA1 string, REM string, source_file string").fields
)

STORED_OBSERVATIONS = StructType(OBSERVATION_CORE.fields + [StructField("source_file", StringType(), True)])

LOAD_LEDGER = _struct("id bigint, loaded_at ts, src string, json_payload string")

API_RESPONSES = _struct(
    "response_id bigint, requested_at ts, station string, start_date string, end_date string,"
    "attempt bigint, status_code bigint, body string"
)

LINKS = _struct(
    "airport_id string, air_lat double, air_lon double, meteostation_id string,"
    "station_lat double, station_lon double, distance double, rn bigint"
)

WORKLIST = _struct(
    "INDEX_NR bigint, meteostation_id string, raw_incidented_at ts, started_at ts, ended_at ts"
)

ENRICHED = StructType(WORKLIST.fields + _struct("observed_at ts, json_data string").fields)

TABLE_SCHEMAS = {
    "strike_reports": STRIKE_REPORTS,
    "strike_updates": STRIKE_REPORTS,
    "isd_history": ISD_HISTORY,
    "isd_history_later": ISD_HISTORY,
    "weather_obs": WEATHER_OBS,
    "load_ledger": LOAD_LEDGER,
    "api_responses": API_RESPONSES,
}
