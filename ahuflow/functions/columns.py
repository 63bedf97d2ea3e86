"""Scalar column expressions shared by every job.

All of them are compositions of built-in functions: no Python runs per row, integer
arithmetic is exact, and time arithmetic stays on zone-less timestamps so the session
time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HALF_MINUTE_MICROS = 30_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, as BIGINT.

    Built from calendar fields, which Spark reads from a zone-less value without any
    time zone; ``timestampdiff`` would convert through the session zone first and shift
    values that fall in a daylight-saving gap.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    second = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(MINUTE_MICROS) + second)


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds for zone-less timestamps."""
    return ntz_micros(end) - ntz_micros(start)


def round_minute(ts) -> Column:
    """Round a zone-less timestamp to the nearest minute.

    Exact half-minutes go to the even number of minutes since 1970-01-01 00:00 (banker's
    rounding, as pandas does), so 00:00:30 becomes 00:00 and 00:01:30 becomes 00:02.
    Minutes since 1970 have the parity of the minute-of-hour field (an hour and a day
    are even numbers of minutes), so no epoch arithmetic is needed: the timestamp moves
    by whole microseconds to its floor or its ceiling minute.  The expression stays
    small enough for whole-stage code generation.
    """
    t = _col(ts)
    second = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    up = (second > HALF_MINUTE_MICROS) | ((second == HALF_MINUTE_MICROS) & (F.pmod(F.minute(t), F.lit(2)) == 1))
    shift = F.when(up, F.lit(MINUTE_MICROS) - second).otherwise(-second)
    return F.timestamp_add("MICROSECOND", shift, t)


def step_calendar(seconds, step_seconds: int = 600, steps_per_day: int | None = None):
    """Day of week and step of day of a simulator clock.

    ``k = floor(seconds / step) - 1``; ``step_of_day = k mod steps_per_day`` and
    ``day_of_week = floor(k / steps_per_day) mod 7``, with non-negative modulo.  The
    weekday counts from the start of the run, so 0 seconds is day 6, last step.
    Returns ``(day_of_week, step_of_day)`` as INT columns.
    """
    if steps_per_day is None:
        steps_per_day = 86_400 // step_seconds
    s = _col(seconds).cast("long")
    k = ((s - F.pmod(s, F.lit(step_seconds))) / F.lit(step_seconds)).cast("long") - 1
    step_of_day = F.pmod(k, F.lit(steps_per_day))
    day_index = ((k - step_of_day) / F.lit(steps_per_day)).cast("long")
    return F.pmod(day_index, F.lit(7)).cast("int"), step_of_day.cast("int")


def sum_channels(cols) -> Column:
    """Add flags across a row; NULL and NaN count as 0, so all-missing gives 0."""
    total = None
    for c in cols:
        term = F.coalesce(F.nanvl(_col(c), F.lit(None).cast("double")), F.lit(0.0))
        total = term if total is None else total + term
    return total


def rescale_channel(c, factor: float = 2.0) -> Column:
    """Multiply a channel by a factor (simulator fan 0/1 to field fan 0/2); NULL stays NULL."""
    return _col(c) * F.lit(float(factor))


def response_delta(ambient, response) -> Column:
    """Temperature drop ``ambient - response``; NULL when either side is NULL or NaN."""
    return nan_to_null(_col(ambient)) - nan_to_null(_col(response))


def snap_level(c) -> Column:
    """Round a control value to its integer level, exact halves to the even integer.

    NULL or NaN gives NULL.  ``bround`` implements half-to-even; ``round`` would send
    2.5 to 3.
    """
    c = nan_to_null(_col(c))
    return F.bround(c, 0).cast("int")


def minmax_scale(c, lo: float, hi: float) -> Column:
    """``(x - min) / (max - min)``, unclipped; 0 for a constant range; NULL stays NULL."""
    c = _col(c)
    if hi == lo:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(float(lo))) / F.lit(float(hi - lo))


def minmax_unscale(c, lo: float, hi: float) -> Column:
    """Inverse of :func:`minmax_scale`: ``z * (max - min) + min``; NULL stays NULL."""
    c = _col(c)
    return c * F.lit(float(hi - lo)) + F.lit(float(lo))
