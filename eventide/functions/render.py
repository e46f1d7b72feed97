"""Render readings as the text a console or side output shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import as_col


def plain_double(c: Column | str) -> Column:
    """Shortest decimal that reads back as the same double, never in E notation.

    Spark already prints the shortest digits (``36.0``, ``1.5E20``); for the
    scientific form, the point moves within these digits and zeros fill the
    rest.  NaN prints as ``NaN`` and null stays null.
    """
    v = as_col(c)
    s = v.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"0+$", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    moved = F.concat(part(1), F.when(power >= 0, large).otherwise(small))
    return F.when(s.contains("E"), moved).otherwise(s)


def sensor_reading(
    id_col: str = "sensor_id", ts_col: str = "event_s", temp_col: str = "temperature"
) -> Column:
    """``SensorReading{id='ID', timestamp=TS, temperature=T}``; a null temperature prints null."""
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(F.col(id_col), F.lit("null")),
        F.lit("', timestamp="),
        F.coalesce(F.col(ts_col).cast("string"), F.lit("null")),
        F.lit(", temperature="),
        F.coalesce(plain_double(temp_col), F.lit("null")),
        F.lit("}"),
    )
