"""Default parameters of the jobs.

Each default keeps results comparable with earlier enrichment runs; every job takes it as a
parameter so a user can change it.
"""

from __future__ import annotations

import datetime as dt

# Incidents dated on or before this day are out of scope (strict comparison).
INCIDENT_CUTOFF = dt.datetime(2018, 1, 1)
# Stations whose END date is before this day are inactive (inclusive comparison).
STATION_ACTIVE_SINCE = dt.datetime(2018, 1, 1)
# Resume point used when nothing has been enriched yet.
DEFAULT_WATERMARK = dt.datetime(2018, 1, 1)
# Half-width of the lookup window around an incident, in minutes.
WINDOW_MINUTES = 30
# Latitude band of the banded link job, in radians.
LINK_BAND_RAD = 0.02
# Base address of the station-year observation files.
OBSERVATION_BASE_URL = "https://www.ncei.noaa.gov/data/global-hourly/access"

# The 16 core columns of an observation file, in file order.
CORE_OBSERVATION_COLUMNS = [
    "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE",
    "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP",
]

# Remote observation service: dataset and format requested for every window.
SERVICE_DATASET = "global-hourly"
SERVICE_FORMAT = "json"
SERVICE_ATTEMPTS = 3

# Broadcast limit: a join side is broadcast only when a count proves it has at most this many
# rows (narrow rows of a few tens of bytes, so the hashed side stays well under 100 MB).
BROADCAST_MAX_ROWS = 500_000
