"""Text cleaning and extraction expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_key(col: Column) -> Column:
    """Join key for e-mail addresses: trimmed and lower-cased."""
    return F.lower(F.trim(col))


def digits_only(col: Column) -> Column:
    """Identifier text with quotes, padding and non-digits removed; null when empty."""
    return F.nullif(F.regexp_replace(col, r"[^0-9]", ""), F.lit(""))


def clean_id(col: Column) -> Column:
    """Identifier to BIGINT, tolerating ``'123'``, `` 123 `` and ``123.0``."""
    t = F.regexp_replace(F.trim(col.cast("string")), r"^['\"]+|['\"]+$", "")
    return t.try_cast("decimal(38,6)").cast("long")


def clean_text(col: Column) -> Column:
    """Flattens line breaks, drops leading bullets, collapses white space; null when empty."""
    flat = F.regexp_replace(col, r"[\r\n]+", " ")
    no_bullets = F.regexp_replace(flat, r"(^|\s)[•\-]+\s*", "$1")
    collapsed = F.trim(F.regexp_replace(no_bullets, r"\s+", " "))
    return F.nullif(collapsed, F.lit(""))


def extract_field(col: Column, pattern: str, group: int = 1) -> Column:
    """Capture group of ``pattern`` or null when it does not match."""
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))


def yes_flag(col: Column) -> Column:
    """True for yes/y in any case and spacing."""
    return F.lower(F.regexp_replace(col, r"\s+", "")).isin("yes", "y")


def normalize_name(col: Column) -> Column:
    """``Last, CamelFirst`` to ``CAMEL FIRST LAST``."""
    last = F.trim(F.split(col, ",").getItem(0))
    first = F.trim(F.element_at(F.split(col, ","), -1))
    spaced = F.regexp_replace(first, r"(?<=[a-z])(?=[A-Z])", " ")
    return F.upper(F.when(col.contains(","), F.concat_ws(" ", spaced, last)).otherwise(F.trim(col)))


def token_slice(col: Column, start: int = 4) -> Column:
    """Drops the first ``start - 1`` space-separated tokens and rejoins the rest."""
    parts = F.split(F.trim(col), r"\s+")
    return F.array_join(F.slice(parts, start, F.greatest(F.size(parts) - start + 1, F.lit(0))), " ")


def extract_email(col: Column, preferred_domain: str | None = None) -> Column:
    """Address in the preferred domain, else the first address, else the input."""
    any_addr = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]+"
    first = extract_field(col, f"({any_addr})")
    if preferred_domain:
        pref = extract_field(col, r"([A-Za-z0-9._%+\-]+@" + preferred_domain.replace(".", r"\.") + ")")
        return F.coalesce(pref, first, col)
    return F.coalesce(first, col)


def composite_key(cols: list[Column], sep: str = "|", blank_nulls: bool = True) -> Column:
    """Joins key parts with ``sep``; nulls become blanks, or make the key null with ``blank_nulls=False``."""
    parts = [c.cast("string") for c in cols]
    if blank_nulls:
        return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def fill_missing(sources: list[Column], sentinels: tuple = ("", "0"), default=None) -> Column:
    """First usable value across columns (blank, ``"0"`` and NaN count as missing), then a constant."""
    usable = []
    for c in sources:
        s = c.cast("string")
        usable.append(F.when(~F.trim(s).isin(*sentinels) & ~F.isnan(F.coalesce(s.try_cast("double"), F.lit(0.0))), c))
    if default is not None:
        usable.append(F.lit(default))
    return F.coalesce(*usable)
