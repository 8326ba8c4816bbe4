"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Rates and means are computed in exact integer arithmetic and rounded once, half away from zero,
which is what a decimal SQL engine returns and what binary floating point does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE = "decimal(12,2)"
AMOUNT = "decimal(20,2)"

# The five clickstream event types of the purchase funnel, in funnel order.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of two non-negative integral values (no floating point)."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def round_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` for integral values, rounded to a whole number half away from zero.

    NULL when ``den`` is 0 or either side is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    q = int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, (q * sign.cast("decimal(38,0)")).cast("decimal(38,0)"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` rounded to 2 places half away from zero; NULL when ``den`` is 0."""
    hundredths = round_div(_col(num).cast("decimal(38,0)") * 10000, den)
    return (hundredths / 100).cast(RATE)


def cents(amount: Column | str) -> Column:
    """A 2-place decimal amount as a whole number of cents."""
    return (_col(amount) * 100).cast("decimal(38,0)")


def exact_mean(total: Column | str, n: Column | str, when_empty: Column | None = None) -> Column:
    """Mean of 2-place amounts from their exact sum and count, rounded once to cents.

    ``when_empty`` is returned when ``n`` is 0 (NULL unless given).
    """
    mean = (round_div(cents(total), n) / 100).cast(RATE)
    if when_empty is None:
        return mean
    return F.when(_col(n) == 0, when_empty.cast(RATE)).otherwise(mean)


def ratio_pct(num_amount: Column | str, den_amount: Column | str) -> Column:
    """``num / den * 100`` for 2-place amounts, exact, 2 places; NULL when ``den`` is 0."""
    return pct(cents(num_amount), cents(den_amount))


def round_cents(amount: Column) -> Column:
    """Round any decimal amount to cents, half away from zero (Spark's decimal ``round``)."""
    return F.round(amount, 2)


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp; NULL when it is NULL."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def normalize_term(term: Column | str) -> Column:
    """Lower-case a search term, trim white space (of any script) at the edges and collapse inner runs to one
    blank; accents are kept.  Empty results become NULL."""
    lowered = F.lower(_col(term))
    trimmed = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return F.when(collapsed != "", collapsed)


def zero_if_null(c: Column | str, dtype: str | None = None) -> Column:
    out = F.coalesce(_col(c), F.lit(0))
    return out.cast(dtype) if dtype else out


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero, on wall-clock
    timestamps (no time-zone shifts)."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later)).cast("bigint")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall_clock: Column | str) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as the instant with the same reading in UTC, for operators
    that need an instant (event-time watermarks); independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), _col(wall_clock)))


def as_wall_clock(instant: Column | str) -> Column:
    """Inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch())
