"""Parsing of dates written in several layouts within one column."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in this order; the first valid reading wins, so month-first beats day-first.
DATE_FORMATS = ["yyyy-M-d", "M/d/yyyy", "M-d-yyyy", "d/M/yyyy", "d-M-yyyy"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _may_read(c: Column, layout: str) -> Column:
    """False where ``layout`` certainly fails: a separator is missing, or stands where the first year must have a digit."""
    fits = [c.contains(separator) for separator in "/-" if separator in layout]
    if layout.startswith(("yyyy/", "yyyy-")):
        fits.append(~F.substring(c, 2, 3).contains(layout[4]))
    return reduce(and_, fits, F.lit(True))


def parse_mixed_date(c: str | Column, formats: list[str] | None = None) -> Column:
    """Parse each value with the first layout that gives a valid date; otherwise NULL.

    ``try_to_date`` is strict: impossible dates, trailing times and two-digit years
    give NULL instead of failing the query under ANSI mode. A failed attempt costs many
    times a successful one, so layouts that cannot fit are not tried.
    """
    c = _col(c)
    return F.coalesce(*[F.when(_may_read(c, f), F.try_to_date(c, f)) for f in (formats or DATE_FORMATS)])


def date_layout(c: str | Column, formats: list[str] | None = None) -> Column:
    """Name of the first layout that parses the value, 'missing' for NULL, else 'invalid'."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit("missing"))
    for f in formats or DATE_FORMATS:
        expr = expr.when(F.try_to_date(c, f).isNotNull(), F.lit(f))
    return expr.otherwise(F.lit("invalid"))


def is_ambiguous_day_month(c: str | Column) -> Column:
    """True for year-last values whose two leading numbers are both months and differ.

    Such a value reads as two different valid dates month-first and day-first.
    """
    c = _col(c)
    pattern = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$"
    a = F.regexp_extract(c, pattern, 1).try_cast("int")
    b = F.regexp_extract(c, pattern, 2).try_cast("int")
    sep_ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") | c.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")
    return F.coalesce(sep_ok & a.between(1, 12) & b.between(1, 12) & (a != b), F.lit(False))
