"""Column expressions shared by the reports and jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import MONEY, TOTAL


# Case- and accent-insensitive comparison, used where names must merge.
FOLDED = "UNICODE_CI_AI"


def zero() -> Column:
    """0 as a money value, so CASE branches keep the decimal(10,2) type."""
    return F.lit(0).cast(MONEY)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """An enumeration value as compared: spaces trimmed, lower case."""
    return F.lower(F.trim(col(c)))


def is_value(c: str | Column, value: str) -> Column:
    """True when the trimmed, case-folded value equals ``value``; NULL when c is NULL."""
    return norm(c) == F.lit(value)


def final_amount(total: str | Column = "total_amount", discount: str | Column = "discount_amount") -> Column:
    """A bill's final amount: total minus discount, NULL read as 0 (decimal(11,2))."""
    return F.coalesce(col(total), zero()) - F.coalesce(col(discount), zero())


def as_total(c: str | Column) -> Column:
    """A money or usage sum in the reported width, decimal(20,2)."""
    return col(c).cast(TOTAL)


def hundredths(amount: str | Column) -> Column:
    """An amount with two places as a whole number, which takes less room in sums."""
    return (col(amount) * 100).cast("bigint")


def typed_amount(usage_type: str, type_col: str | Column = "usage_type", amount: str | Column = "amount") -> Column:
    """The amount of a usage row of the given type, else 0; NULL amounts stay NULL.

    Summing this gives the per-type total in which a NULL amount adds nothing and a
    total whose every input is NULL is NULL.
    """
    return F.when(is_value(type_col, usage_type), col(amount)).otherwise(zero())


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def month_of(c: str | Column) -> Column:
    """The calendar month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def hour_of(c: str | Column) -> Column:
    """The clock hour of a timestamp without zone, whatever the session's time zone."""
    at = col(c)
    return F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0))


def mb_to_gb(mb: str | Column) -> Column:
    """Megabytes to gigabytes, rounded to 2 places with halves away from zero."""
    return F.round(col(mb) / F.lit(1024), 2).cast(TOTAL)


def weekday_name(ts: str | Column) -> Column:
    """English weekday name of the date, first letter upper case ('Monday')."""
    return F.date_format(col(ts), "EEEE")


def part_of_day(ts: str | Column) -> Column:
    """night before 06:00 or from 21:00; morning to 12:00; afternoon to 18:00; evening to 21:00."""
    h = F.hour(col(ts))
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h < 6) | (h >= 21), "night")
        .when(h < 12, "morning")
        .when(h < 18, "afternoon")
        .otherwise("evening")
    )


def folded(c: str | Column) -> Column:
    """The value under case- and accent-insensitive collation."""
    return F.collate(col(c), FOLDED)


def key_text(*cols: str | Column) -> Column:
    """Key values as decimal text joined by '|', NULL parts written as empty text."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
