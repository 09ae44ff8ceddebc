"""Decoding the coded weather text of surface observations and serialising observations.

Each coded field is comma-separated parts with quality codes, e.g. ``TMP = "+0123,1"``. The first
part of TMP, DEW and SLP is a signed number in tenths; WND is direction, quality, type, speed in
tenths of m/s, quality. A part made only of nines marks a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import CORE_OBSERVATION_COLUMNS

# Missing-value markers of the coded fields.
MISSING_TEMPERATURE = 9999       # TMP, DEW (written +9999)
MISSING_WIND_DIRECTION = 999     # WND part 1
MISSING_WIND_SPEED = 9999        # WND part 4
MISSING_CEILING = 99999          # CIG part 1
MISSING_VISIBILITY = 999999      # VIS part 1
MISSING_PRESSURE = 99999         # SLP part 1

# Options used whenever an observation is written as JSON: every core field is present (NULLs
# included) and times use the service's ISO format.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coded_part(field: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) comma-separated part of a coded field, as an integer.

    NULL when the field is NULL, the part is absent or the part is not an integer.
    """
    f = _col(field)
    part = F.substring_index(F.substring_index(f, ",", index), ",", -1)
    present = F.size(F.split(f, ",", index + 1)) >= index if index > 1 else F.lit(True)
    # Only signs and digits (no spaces, no decimal point), and a valid integer.
    plain = F.translate(part, "0123456789+-", "") == ""
    return F.when(present & plain, part.try_cast("bigint"))


def _unless(value: Column, missing: int) -> Column:
    return F.when(value != missing, value)


def temperature_c(field: str | Column) -> Column:
    """TMP or DEW in degrees Celsius; NULL for +9999."""
    v = coded_part(field, 1)
    return (_unless(v, MISSING_TEMPERATURE) / 10.0).cast("double")


def wind_direction_deg(field: str | Column) -> Column:
    return _unless(coded_part(field, 1), MISSING_WIND_DIRECTION).cast("int")


def wind_speed_ms(field: str | Column) -> Column:
    return (_unless(coded_part(field, 4), MISSING_WIND_SPEED) / 10.0).cast("double")


def ceiling_m(field: str | Column) -> Column:
    return _unless(coded_part(field, 1), MISSING_CEILING).cast("int")


def visibility_m(field: str | Column) -> Column:
    return _unless(coded_part(field, 1), MISSING_VISIBILITY).cast("int")


def sea_level_pressure_hpa(field: str | Column) -> Column:
    return (_unless(coded_part(field, 1), MISSING_PRESSURE) / 10.0).cast("double")


def observation_struct(prefix: str = "") -> Column:
    """The 16 core fields of an observation as one struct (names unprefixed)."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in CORE_OBSERVATION_COLUMNS])


def observation_json(obs: Column) -> Column:
    """A chosen observation struct as a JSON object, or exactly ``'{}'`` when there is none."""
    return F.coalesce(F.to_json(obs, JSON_OPTIONS), F.lit("{}"))
