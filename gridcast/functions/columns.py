"""Scalar Column helpers: rounding, the normal CDF, number parsing and code cleaning.

All of them are built from Spark's built-in functions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.config import RELOCATED_CODES

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def col_of(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_to(value, digits: int) -> Column:
    """Round to `digits` decimals the way NumPy and pandas do: scale, round half to even, unscale.

    Spark's `round` rounds the shortest decimal text of a double half up, which differs on values
    such as -4.225 (stored just above the tie), so the scaled value is rounded with `rint` instead.
    """
    scale = float(10**digits)
    return F.rint(col_of(value) * F.lit(scale)) / F.lit(scale)


def wall_clock(instant: Column, zone: str) -> Column:
    """What clocks in `zone` show at an instant, whatever the session's own time zone is."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def nan_to_null(value) -> Column:
    c = col_of(value)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_number(value) -> Column:
    """Text to double; blanks, NULL and anything but a plain number become NULL."""
    c = F.trim(col_of(value).cast("string"))
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))


def clean_code(value) -> Column:
    """Trim and upper-case a team code."""
    return F.upper(F.trim(col_of(value)))


def current_code(value) -> Column:
    """Map relocated franchise codes to their current code; other codes pass through."""
    mapping = F.create_map(*[F.lit(x) for pair in RELOCATED_CODES.items() for x in pair])
    c = col_of(value)
    return F.coalesce(F.try_element_at(mapping, c), c)


def erf(x) -> Column:
    """Error function, Abramowitz and Stegun 7.1.26 (absolute error below 1.5e-7)."""
    x = col_of(x)
    # Coefficients of the rational approximation, in order p, a1..a5.
    p, a1, a2, a3, a4, a5 = 0.3275911, 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * ax)
    poly = ((((F.lit(a5) * t + a4) * t + a3) * t + a2) * t + a1) * t
    y = F.lit(1.0) - poly * F.exp(-(ax * ax))
    return F.signum(x) * y


def normal_cdf(z) -> Column:
    """Standard normal CDF; exactly 0.5 at z = 0 so that ties stay ties."""
    z = col_of(z)
    return F.when(F.abs(z) < 1e-9, F.lit(0.5)).otherwise(F.lit(0.5) * (F.lit(1.0) + erf(z / F.lit(math.sqrt(2.0)))))


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(x)))


def clamp(value, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_of(value), F.lit(lo)), F.lit(hi))
