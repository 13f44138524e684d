"""Column expressions shared by the jobs.

All are built from Spark's own functions so they stay inside whole-stage code
generation, and none of them throws on malformed text under ANSI mode: bad input
yields NULL.
"""

from __future__ import annotations

import unicodedata
from typing import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

EARTH_RADIUS_KM = 6371.0

# m:ss.SSS, minutes one or more digits, seconds 00-59.
LAP_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})$"
# Race totals H:mm:ss.SSS; gaps +s.SSS or +m:ss.SSS.
RACE_TOTAL_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)\.(\d{3})$"
GAP_SECONDS_PATTERN = r"^\+(\d+)\.(\d{3})$"
GAP_MINUTES_PATTERN = r"^\+(\d+):([0-5]\d)\.(\d{3})$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_label(label: str) -> Column:
    """Lineage column stamped on every processed row."""
    return F.lit(label).alias("data_source")


def full_name(name_struct: str | Column) -> Column:
    """Forename, one blank, surname; NULL when the struct or either part is NULL."""
    s = col_of(name_struct)
    return F.concat(s.getField("forename"), F.lit(" "), s.getField("surname"))


def iso_date(text: str | Column) -> Column:
    """Text parsed as yyyy-MM-dd; any other text gives NULL."""
    t = col_of(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Race day plus HH:mm:ss start time as a UTC wall-clock timestamp.

    The explicit +0000 offset makes the result independent of the session time zone.
    Anything but an exact HH:mm:ss (``\\N``, HH:mm) gives NULL, never midnight.
    """
    text = F.concat(col_of(date).cast("string"), F.lit(" "), col_of(time), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xx"))


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("bigint")


def lap_time_ms(text: str | Column) -> Column:
    """m:ss.SSS lap or stage time in milliseconds (int); other text gives NULL."""
    t = col_of(text)
    ms = _group(t, LAP_TIME_PATTERN, 1) * 60000 + _group(t, LAP_TIME_PATTERN, 2) * 1000 + _group(
        t, LAP_TIME_PATTERN, 3
    )
    return F.when(t.rlike(LAP_TIME_PATTERN), ms.try_cast("int"))


def race_time_kind(text: str | Column) -> Column:
    """'total' for a winner's race time, 'gap' for a gap to the winner, else NULL."""
    t = col_of(text)
    return (
        F.when(t.rlike(RACE_TOTAL_PATTERN), F.lit("total"))
        .when(t.rlike(GAP_SECONDS_PATTERN) | t.rlike(GAP_MINUTES_PATTERN), F.lit("gap"))
    )


def race_time_ms(text: str | Column) -> Column:
    """Race total or gap text in milliseconds (bigint); other text gives NULL."""
    t = col_of(text)
    total = (
        _group(t, RACE_TOTAL_PATTERN, 1) * 3600000
        + _group(t, RACE_TOTAL_PATTERN, 2) * 60000
        + _group(t, RACE_TOTAL_PATTERN, 3) * 1000
        + _group(t, RACE_TOTAL_PATTERN, 4)
    )
    gap_s = _group(t, GAP_SECONDS_PATTERN, 1) * 1000 + _group(t, GAP_SECONDS_PATTERN, 2)
    gap_m = (
        _group(t, GAP_MINUTES_PATTERN, 1) * 60000
        + _group(t, GAP_MINUTES_PATTERN, 2) * 1000
        + _group(t, GAP_MINUTES_PATTERN, 3)
    )
    return (
        F.when(t.rlike(RACE_TOTAL_PATTERN), total)
        .when(t.rlike(GAP_SECONDS_PATTERN), gap_s)
        .when(t.rlike(GAP_MINUTES_PATTERN), gap_m)
    )


def spelling_key(text: str | Column) -> Column:
    """Case- and surrounding-blank-insensitive key, e.g. for nationalities."""
    return F.lower(F.trim(col_of(text)))


def _nfc() -> Callable[[Column], Column]:
    """An Arrow-batched NFC normaliser.

    The function is built here rather than at module level so it is shipped to the
    workers by value: they need pandas, not this package.
    """

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return pandas_udf(normalise, StringType())


def name_part_key(text: str | Column) -> Column:
    """Unicode NFC, trimmed, inner white space collapsed to one blank, lower case; accents kept."""
    collapsed = F.regexp_replace(_nfc()(col_of(text)), r"\s+", " ")
    return F.lower(F.trim(collapsed))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lng: Column) -> list[Column]:
    """Point on the unit sphere; chord length there grows with great-circle distance."""
    p, lmb = F.radians(lat), F.radians(lng)
    return [F.cos(p) * F.cos(lmb), F.cos(p) * F.sin(lmb), F.sin(p)]
