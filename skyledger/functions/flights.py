"""Row predicates and measures over flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Departure clock time (hhmm) that separates morning and afternoon legs; a leg
# leaving exactly at noon may start or finish a trip.
NOON = 1200


def operated() -> Column:
    """True unless the flight is cancelled; a missing flag counts as operated."""
    return ~F.col("cancelled").eqNullSafe(F.lit(1))


def is_finite(column: str | Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.abs(c) < F.lit(INFINITY), F.lit(False))


def finite_or_null(column: str | Column) -> Column:
    """The value when finite, else null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(is_finite(c), c)


def truncated(column: str | Column) -> Column:
    """A finite measure truncated toward zero to a whole number (-1.7 becomes -1)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(is_finite(c), c.try_cast("long"))


def is_leg() -> Column:
    """A flight that can be part of a trip: flag present and not 1, departure known."""
    return (F.col("cancelled").isNotNull() & (F.col("cancelled") != 1)
            & F.col("dep_time").isNotNull())


def is_first_leg(cutoff: int = NOON) -> Column:
    return is_leg() & (F.col("dep_time") <= cutoff)


def is_second_leg(cutoff: int = NOON) -> Column:
    return is_leg() & (F.col("dep_time") >= cutoff)


def flight_date() -> Column:
    """The flight date built from its three integer parts; null if impossible."""
    y, m, d = F.col("year"), F.col("month"), F.col("day_of_month")
    ok = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    return F.when(d.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))
