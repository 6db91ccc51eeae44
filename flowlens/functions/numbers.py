"""Reading numbers written as text, and finiteness tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITE = r"(?i)^[+-]?(inf|infinity)\z"
_NAN = r"(?i)^[+-]?nan\z"


def read_number(c: Column) -> Column:
    """Read number text as a double after trimming white space.

    'Infinity', 'Inf' and 'NaN' in any case and with an optional sign are the
    special values; any other text that is not a plain decimal number is NULL.
    """
    t = F.trim(c)
    return (
        F.when(t.rlike(_PLAIN), t.try_cast("double"))
        .when(t.rlike(_INFINITE),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(t.rlike(_NAN), F.lit(float("nan")))
    )


def size_ratio(fwd: Column, bwd: Column) -> Column:
    """Mean forward packet length over mean backward packet length.

    Both sides are number text.  NULL when either is unreadable or the divisor
    is zero; otherwise the floating-point quotient, possibly infinite or NaN.
    """
    a, b = read_number(fwd), read_number(bwd)
    return F.when(b != 0, F.try_divide(a, b))


def is_nan(c: Column) -> Column:
    return F.isnan(c)


def is_not_finite(c: Column) -> Column:
    """True for NaN, +Infinity and -Infinity; NULL stays NULL."""
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def is_finite(c: Column) -> Column:
    """True when a value is present and neither NaN nor infinite."""
    return c.isNotNull() & ~is_not_finite(c)
