"""Station ids and airport-to-station distances.

Two flat-earth distances are offered:

* ``legacy``: the link job's default formula. It converts coordinates to radians and then
  applies constants meant for degrees (69.1 miles per degree, cosine of latitude / 57.3), so its
  unit is not miles and it barely scales longitude. It decides which station wins, so it stays
  the default.
* ``miles``: the same formula fed degrees, giving approximate miles.

Neither wraps at 180 degrees of longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Miles per degree of latitude and degrees per radian, as used by the distance formula.
MILES_PER_DEGREE = 69.1
DEGREES_PER_RADIAN = 57.3

METRICS = ("legacy", "miles")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_id(usaf: str | Column = "USAF", wban: str | Column = "WBAN") -> Column:
    """USAF immediately followed by WBAN, as exact text; NULL when either part is NULL."""
    return F.concat(_col(usaf), _col(wban))


def to_metric_units(deg: str | Column, metric: str) -> Column:
    """The coordinate as the distance formula consumes it: radians (legacy) or degrees (miles)."""
    if metric == "legacy":
        return F.radians(_col(deg))
    if metric == "miles":
        return _col(deg)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def distance(air_lat: str | Column, air_lon: str | Column, st_lat: str | Column,
             st_lon: str | Column, metric: str = "legacy") -> Column:
    """Flat-earth distance between an airport and a station (coordinates in degrees)."""
    a_lat, a_lon = to_metric_units(air_lat, metric), to_metric_units(air_lon, metric)
    s_lat, s_lon = to_metric_units(st_lat, metric), to_metric_units(st_lon, metric)
    return F.sqrt(
        F.pow(MILES_PER_DEGREE * (a_lat - s_lat), 2)
        + F.pow(MILES_PER_DEGREE * (s_lon - a_lon) * F.cos(a_lat / DEGREES_PER_RADIAN), 2)
    )


def lon_scale(air_lat: str | Column, metric: str = "legacy") -> Column:
    """|cos(lat / 57.3)| in the metric's units: the factor applied to longitude differences."""
    return F.abs(F.cos(to_metric_units(air_lat, metric) / DEGREES_PER_RADIAN))


def metric_units_per_degree(metric: str) -> float:
    """How many metric coordinate units one degree is (pi / 180 for legacy, 1 for miles)."""
    return math.pi / 180.0 if metric == "legacy" else 1.0
