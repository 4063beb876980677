"""Column expressions that parse the text fields of the exports.

Every parser returns null for a value it cannot read instead of raising, so
one bad row never fails a job that reads hundreds of shards.  All are built
from native functions and keep whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours 7 to 18 are day; 19 to 6 are night.
DAY_START_HOUR = 7
DAY_END_HOUR = 19

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(text: Column | str) -> Column:
    """A date from text that is exactly ``yyyy-MM-dd`` and a real calendar day."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def local_hour(text: Column | str) -> Column:
    """The hour of ``H:mm`` or ``HH:mm`` text with hour 0-23 and minute 00-59."""
    # Other text gives an empty match, which is no number.
    return F.regexp_extract(_col(text), TIME_PATTERN, 1).try_cast("int")


def is_day(hour: Column | str, start: int = DAY_START_HOUR, end: int = DAY_END_HOUR) -> Column:
    """True for ``start <= hour < end``, false for other hours, null for a null hour."""
    h = _col(hour)
    return (h >= F.lit(start)) & (h < F.lit(end))


def float32(value: Column | str) -> Column:
    """The value rounded to a 32-bit float, with NaN turned into null."""
    f = _col(value).cast("float")
    return F.when(~F.isnan(f), f)


def float32_in_range(value: Column | str, bound: float) -> Column:
    """A coordinate rounded to 32 bits, null when null, NaN or outside [-bound, bound]."""
    f = _col(value).cast("float")
    return F.when(~F.isnan(f) & (f >= F.lit(-bound)) & (f <= F.lit(bound)), f)


def finite_or_null(value: Column | str) -> Column:
    """The double unchanged, or null when it is NaN."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def site_id(state: Column | str = "state_code", county: Column | str = "county_code",
            site: Column | str = "site_num") -> Column:
    """Monitor site identity, ``state-county-site`` as text."""
    return F.concat_ws("-", _col(state), _col(county), _col(site))


def month_key(year: Column | str = "year", month: Column | str = "month") -> Column:
    """The month as the integer ``100 * year + month``."""
    return _col(year) * 100 + _col(month)


def round3_half_even(value: Column | str) -> Column:
    """Round to three places, half to even, as ``rint(x * 1000) / 1000`` in doubles."""
    return F.rint(_col(value) * F.lit(1000.0)) / F.lit(1000.0)


def weighted_mean(total: Column, weight: Column) -> Column:
    """``total / weight`` as a double, null when the weight is zero or null."""
    return F.try_divide(total.cast("double"), weight.cast("double"))


def glob_to_regex(pattern: str) -> str:
    """A regular expression matching the whole text for a glob.

    ``*`` matches any characters, slashes included, and ``?`` one character;
    every other character matches itself.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + r"\z"
