"""Names of station-year observation files and their download addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def observation_url(base: str, year: str | Column, station: str | Column) -> Column:
    """``<base>/<year>/<station>.csv``: the address of one station-year file."""
    return F.concat(F.lit(base.rstrip("/") + "/"), _col(year).cast("string"), F.lit("/"),
                    _col(station), F.lit(".csv"))


def local_file_name(url: str | Column) -> Column:
    """``<year>-<file>``: the last two '/'-separated parts of an address joined by '-'.

    ``.../2018/72327013897.csv`` is saved as ``2018-72327013897.csv``.
    """
    parts = F.split(_col(url), "/", -1)
    n = F.size(parts)
    return F.concat(F.get(parts, n - 2), F.lit("-"), F.get(parts, n - 1))


def file_year(name: str | Column) -> Column:
    """The year of a ``YEAR-STATION.csv`` file name, or NULL."""
    return F.regexp_extract(_col(name), r"\A([0-9]{4})-", 1).try_cast("int")


def file_station(name: str | Column) -> Column:
    """The station part of a ``YEAR-STATION.csv`` file name, or NULL."""
    s = F.regexp_extract(_col(name), r"\A[0-9]{4}-(.*)\.csv\z", 1)
    return F.when(s != "", s)
