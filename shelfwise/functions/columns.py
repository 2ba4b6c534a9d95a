"""Scalar column rules used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half up, judging ties by the value's decimal form: 1.005 gives 1.01 at two digits.

    For values of zero or more; a computed ratio whose ties matter should be
    rounded from its whole numbers instead.
    """
    return F.round(col(c).cast("double"), digits)


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def clean_class(c: Column | str) -> Column:
    """ABC class trimmed and upper-cased; null when not A, B or C."""
    v = F.upper(F.trim(col(c)))
    return F.when(v.isin("A", "B", "C"), v)


def clean_label(c: Column | str) -> Column:
    """Free-text category trimmed and lower-cased, so spelling variants group together."""
    return F.lower(F.trim(col(c)))


def capitalize_word(c: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased (not ``initcap``, which works per word)."""
    v = col(c)
    return F.concat(F.upper(F.substring(v, 1, 1)), F.lower(v.substr(F.lit(2), F.length(v))))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(col(later), col(earlier)).cast("int")


def add_days(c: Column | str, days: Column | str) -> Column:
    """Date plus a day count; null when either is null."""
    return F.date_add(col(c), col(days).cast("int"))
