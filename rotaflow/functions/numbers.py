"""Numeric parsing, rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_number(col: Column, percent: bool = False, default=None) -> Column:
    """Text number with separators, currency signs or ``%``; placeholders give ``default``.

    ``(12.5)`` is read as negative. With ``percent`` a ``%`` value is divided by 100.
    """
    t = F.trim(col.cast("string"))
    neg = t.rlike(r"^\(.*\)$") | t.rlike(r"^-")
    body = F.regexp_replace(t, r"[,$€£\s()%+\-]", "")
    v = body.try_cast("double")
    v = F.when(neg, -v).otherwise(v)
    if percent:
        v = F.when(t.contains("%"), v / 100.0).otherwise(v)
    if default is not None:
        v = F.coalesce(v, F.lit(default))
    return v


def parse_int_text(col: Column) -> Column:
    """Integer text with thousands separators (``2,104``) to BIGINT, null when not a number."""
    return F.regexp_replace(F.trim(col), ",", "").try_cast("decimal(38,6)").cast("long")


def round_half_up(col: Column, decimals: int = 0) -> Column:
    """Rounds half away from zero (Spark ``round``)."""
    return F.round(col, decimals)


def round_half_even(col: Column, decimals: int = 0) -> Column:
    return F.bround(col, decimals)


def floor_to(col: Column, step: float) -> Column:
    return F.floor(col / F.lit(step)) * F.lit(step)


def ceil_to(col: Column, step: float) -> Column:
    """Rounds up to a multiple of ``step``; tolerant of floating noise."""
    return F.ceil(F.round(col / F.lit(step), 9)) * F.lit(step)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is 0 or null."""
    return F.when(den != 0, num / den)


def clip(col: Column, lo=None, hi=None) -> Column:
    out = col
    if lo is not None:
        out = F.when(out.isNull(), out).otherwise(F.greatest(out, F.lit(lo)))
    if hi is not None:
        out = F.when(out.isNull(), out).otherwise(F.least(out, F.lit(hi)))
    return out
