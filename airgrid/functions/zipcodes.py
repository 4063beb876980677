"""Expressions that normalise gazetteer ZIP codes and centroid text.

Gazetteer exports store ZIPs as numbers, so leading zeros are lost: New England
ZIPs arrive with four digits and Puerto Rico's with three.  Three-digit values
starting with 2 or 5 cannot come from a lost zero and are known to be bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.functions.parsing import DECIMAL_PATTERN, DIGITS_PATTERN

ZIP_PREFIX = "z"

# Reasons a gazetteer row is dropped, in the order they are tested.
BAD_ZIP = "bad_zip"
KNOWN_BAD = "known_bad"
BAD_GEOPOINT = "bad_geopoint"


def zip_digits(raw: Column) -> Column:
    """The ZIP text with surrounding spaces removed, or null if it is not all digits."""
    t = F.trim(raw)
    return F.when(t.rlike(DIGITS_PATTERN), t)


def zip_value(digits: Column) -> Column:
    """The digits written without leading zeros; all zeros give ``0``."""
    d = F.regexp_replace(digits, "^0+", "")
    return F.when(d == F.lit(""), F.lit("0")).otherwise(d)


def is_known_bad(value: Column) -> Column:
    """Three-digit values starting with 2 or 5."""
    return (F.length(value) == 3) & (F.substr(value, F.lit(1), F.lit(1)).isin("2", "5"))


def padded_zip(value: Column) -> Column:
    """``z`` plus the value, with four digits padded to five and three digits to five."""
    n = F.length(value)
    text = (
        F.when(n == 4, F.concat(F.lit("0"), value))
        .when(n == 3, F.concat(F.lit("00"), value))
        .otherwise(value)
    )
    return F.concat(F.lit(ZIP_PREFIX), text)


def geopoint_part(geopoint: Column, i: int) -> Column:
    """Part ``i`` of ``lat,lon`` text as a double, null if missing or not a decimal number."""
    part = F.trim(F.get(F.split(geopoint, ","), i))
    return F.when(part.rlike(DECIMAL_PATTERN), part.try_cast("double"))


def request_zip(typed: Column) -> Column:
    """A ZIP as a request gives it: ``z`` plus the typed text, unchanged."""
    return F.concat(F.lit(ZIP_PREFIX), F.coalesce(typed, F.lit("")))
