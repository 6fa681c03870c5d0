"""Zone-free parsing and arithmetic for wall-clock times.

Workforce exports carry local wall-clock times as text in several layouts.
Everything here produces ``TIMESTAMP_NTZ`` values built from the text's own
fields (``try_make_timestamp_ntz``), so results never depend on the session
time zone and a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


@dataclass(frozen=True)
class TimestampLayout:
    """One accepted text layout.

    ``pattern`` must match the whole text; ``iso`` rewrites the match into
    ``YYYY-M-D h:m:s[.f]`` text (``$n`` refers to groups), which is then cast to
    ``TIMESTAMP_NTZ``. ``ampm_group`` names the group holding AM/PM, if any; the
    hour is then read as a 12-hour clock.
    """

    name: str
    pattern: str
    iso: str
    ampm_group: int = 0
    hour_group: int = 0


# The three layouts of the agent state log, in the order they are tried.
ISO_SPACE = TimestampLayout(
    "YYYY-MM-DD HH:MM:SS",
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$",
    "$1-$2-$3 $4:$5:$6",
)
US_12H = TimestampLayout(
    "MM/DD/YYYY hh:mm:ss AM",
    r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$",
    "$3-$1-$2 $4:$5:$6",
    ampm_group=7,
    hour_group=4,
)
ISO_T_FRACTION = TimestampLayout(
    "YYYY-MM-DDTHH:MM:SS.fff",
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$",
    "$1-$2-$3 $4:$5:$6",
)
STATE_LOG_LAYOUTS = (ISO_SPACE, US_12H, ISO_T_FRACTION)
# Footer stamp of schedule exports, e.g. ``2/27/2026 12:25 PM``.
US_SHORT_12H = TimestampLayout(
    "M/D/YYYY h:mm AM",
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$",
    "$3-$1-$2 $4:$5:00",
    ampm_group=6,
    hour_group=4,
)


def parse_with_layout(text: Column, layout: TimestampLayout) -> Column:
    """Timestamp from ``text`` when it matches ``layout`` exactly, else null."""
    matched = text.rlike(layout.pattern)
    built = F.regexp_replace(text, layout.pattern, layout.iso).try_cast("timestamp_ntz")
    if layout.ampm_group:
        hour = F.regexp_extract(text, layout.pattern, layout.hour_group).cast("int")
        pm = F.upper(F.regexp_extract(text, layout.pattern, layout.ampm_group)) == "PM"
        shift = F.when(pm & (hour != 12), 12).when(~pm & (hour == 12), -12).otherwise(0)
        built = F.when((hour >= 1) & (hour <= 12), F.timestamp_add("HOUR", shift, built))
    return F.when(matched, built)


def parse_timestamp(text: Column, layouts=STATE_LOG_LAYOUTS) -> Column:
    """First layout that parses wins, decided per row; unparseable text is null.

    The state log's own three layouts take a fast path (:func:`parse_state_log_time`).
    """
    if tuple(layouts) == STATE_LOG_LAYOUTS:
        return parse_state_log_time(text)
    t = F.trim(text)
    return F.coalesce(*[parse_with_layout(t, lay) for lay in layouts])


def parse_state_log_time(text: Column) -> Column:
    """The state log layouts, tried in order, with cheap positional guards.

    Each layout is first recognised by its length and separator positions; only
    then is its full pattern checked (one regex per value at most) and the text
    assembled into ISO form with substrings and cast. Results equal
    ``parse_with_layout`` over ``STATE_LOG_LAYOUTS``.
    """
    t = F.trim(text)
    n = F.length(t)

    def at(i: int) -> Column:
        return F.substring(t, i, 1)

    iso_space = (n == 19) & (at(5) == "-") & (at(8) == "-") & (at(11) == " ") & (at(14) == ":") & t.rlike(ISO_SPACE.pattern)
    us = (n == 22) & (at(3) == "/") & (at(6) == "/") & (at(11) == " ") & t.rlike(US_12H.pattern)
    iso_t = (n >= 19) & (n <= 26) & (at(11) == "T") & (at(5) == "-") & t.rlike(ISO_T_FRACTION.pattern)
    us_iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2), F.lit(" "), F.substring(t, 12, 8))
    hour = F.substring(t, 12, 2).cast("int")
    pm = F.upper(F.substring(t, 21, 2)) == "PM"
    shift = F.when(pm & (hour != 12), 12).when(~pm & (hour == 12), -12).otherwise(0)
    return (
        F.when(iso_space, t.try_cast("timestamp_ntz"))
        .when(us, F.when((hour >= 1) & (hour <= 12), F.timestamp_add("HOUR", shift, us_iso.try_cast("timestamp_ntz"))))
        .when(iso_t, t.try_cast("timestamp_ntz"))
    )


def _hour_24(hour: Column, ampm: Column) -> Column:
    """12-hour clock hour to 0-23; null when out of range."""
    pm = F.upper(ampm) == "PM"
    return (
        F.when((hour < 1) | (hour > 12), F.lit(None))
        .when(pm & (hour == 12), F.lit(12))
        .when(pm, hour + 12)
        .when(hour == 12, F.lit(0))
        .otherwise(hour)
    )


def parse_us_date(text: Column) -> Column:
    """``M/D/YYYY`` to a date, null when the text is not such a date."""
    pat = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
    return F.when(
        text.rlike(pat),
        F.try_make_timestamp_ntz(
            F.regexp_extract(text, pat, 3).cast("int"),
            F.regexp_extract(text, pat, 1).cast("int"),
            F.regexp_extract(text, pat, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0).cast("decimal(16,6)"),
        ).cast("date"),
    )


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight from ``h:mm AM``, ``HH:MM[:SS]`` or ``HHMM``; null otherwise.

    Built from ``split`` and integer casts only (no regular expressions): this
    runs on every row of every schedule export.
    """
    t = F.upper(F.trim(text))
    suffix = F.substring(t, -2, 2)
    return _clock_from_parts(t, suffix.isin("AM", "PM"), suffix)


def _clock_from_parts(t: Column, has_ampm: Column, suffix: Column) -> Column:
    body = F.when(has_ampm, F.rtrim(F.substring(t, F.lit(1), F.length(t) - 2))).otherwise(t)
    parts = F.split(body, ":")
    n = F.size(parts)
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m_txt = F.try_element_at(parts, F.lit(2))
    m = m_txt.try_cast("int")
    s_txt = F.when(n == 3, F.try_element_at(parts, F.lit(3)))
    sec = F.coalesce(s_txt.try_cast("int"), F.lit(0))
    colon_ok = (
        ((n == 2) | (n == 3)) & (F.length(F.try_element_at(parts, F.lit(1))) >= 1) & (F.length(F.try_element_at(parts, F.lit(1))) <= 2)
        & (F.length(m_txt) == 2) & m.between(0, 59) & (F.coalesce(F.length(s_txt), F.lit(2)) == 2) & sec.between(0, 59)
    )
    pm = suffix == "PM"
    h12 = F.when(h.between(1, 12), F.when(pm, F.when(h == 12, 12).otherwise(h + 12)).otherwise(F.when(h == 12, 0).otherwise(h)))
    v12 = h12 * 3600 + m * 60 + sec
    v24 = F.when(h.between(0, 23), h * 3600 + m * 60 + sec)
    hh = F.substring(t, 1, 2).try_cast("int")
    mm = F.substring(t, 3, 2).try_cast("int")
    compact_ok = (F.length(t) == 4) & ~t.contains(":") & hh.between(0, 24) & mm.between(0, 59) & ~t.contains("-") & ~t.contains("+")
    return (
        F.when(has_ampm & colon_ok, v12)
        .when(~has_ampm & (n > 1) & colon_ok, v24)
        .when(~has_ampm & compact_ok, hh * 3600 + mm * 60)
    )


def day_fraction_seconds(text: Column) -> Column:
    """A spreadsheet day fraction such as ``0.4375`` to seconds since midnight (minute-rounded)."""
    frac = F.trim(text).try_cast("double")
    return F.when(
        F.trim(text).rlike(r"^0?\.\d+$|^0$|^1(\.0+)?$"),
        F.round(frac * 1440).cast("long") * 60,
    )


def at_seconds(day: Column, seconds: Column) -> Column:
    """Timestamp for ``seconds`` after midnight of ``day`` (may run past 24 h)."""
    return F.timestamp_add("SECOND", seconds.cast("long"), day.cast("timestamp_ntz"))


def micros_since_epoch(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, epoch_ntz())


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("SECOND", start, end)


def exact_seconds(start: Column, end: Column) -> Column:
    """Elapsed seconds as a double, keeping fractions."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def slot_floor(ts: Column, width_minutes: int = 30) -> Column:
    """Start of the wall-clock slot of ``width_minutes`` holding ``ts``."""
    w = width_minutes * 60 * 1_000_000
    us = micros_since_epoch(ts)
    return from_micros(us - F.pmod(us, F.lit(w)))


def slot_label(slot_start: Column, width_minutes: int = 30, inclusive: bool = False) -> Column:
    """``10:00-10:30`` style label, or ``10:00-10:29`` with ``inclusive``."""
    end = F.timestamp_add("MINUTE", F.lit(width_minutes - (1 if inclusive else 0)), slot_start)
    return F.concat(F.date_format(slot_start, "HH:mm"), F.lit("-"), F.date_format(end, "HH:mm"))


def week_monday(d: Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.trunc(d.cast("date"), "week")


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def format_hhmm(ts: Column) -> Column:
    return F.date_format(ts, "HHmm")


def parse_duration(text: Column) -> Column:
    """``H:M:S``, ``M:S`` or plain seconds text to seconds (double); null when not a duration."""
    t = F.trim(text)
    parts = F.split(t, ":")
    n = F.size(parts)
    nums = F.transform(parts, lambda p: p.try_cast("double"))
    ok = F.forall(nums, lambda x: x.isNotNull() & (x >= 0))
    secs = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc * 60 + x)
    return F.when((n >= 1) & (n <= 3) & ok & (F.length(t) > 0), secs)


def hours_from_text(text: Column) -> Column:
    """Decimal hours (``2.5``) or clock text (``2:30``) to hours."""
    t = F.trim(text)
    return F.when(t.contains(":"), parse_duration(t) / 60.0).otherwise(t.try_cast("double"))


def convert_zone(ts: Column, src: str, dst: str) -> Column:
    """Wall-clock conversion between zones.

    An ambiguous source time takes the earlier instant; a source time that does
    not exist (skipped by a daylight-saving change) is null, found by converting
    to universal time and back. Two instants may share a target time, where its clock goes back.
    """
    local = ts.cast("timestamp_ntz")
    instant = F.convert_timezone(F.lit(src), F.lit("UTC"), local)
    back = F.convert_timezone(F.lit("UTC"), F.lit(src), instant)
    return F.when(back == local, F.convert_timezone(F.lit("UTC"), F.lit(dst), instant))


def from_serial(serial: Column) -> Column:
    """Spreadsheet serial day number (days since 1899-12-30, fraction = time of day) to a timestamp."""
    us = F.round(serial.cast("double") * 86_400_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", us, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar labels of a date: year, quarter and month labels, ISO year and week, week's Monday,
    month start and next Monday."""
    d = d.cast("date")
    return {
        "year": F.year(d),
        "quarter": F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")),
        "month_label": F.date_format(d, "yyyy-MM"),
        "iso_year": F.year(F.date_add(F.trunc(d, "week"), 3)),
        "iso_week": F.weekofyear(d),
        "week_start": F.trunc(d, "week"),
        "month_start": F.trunc(d, "month"),
        "next_monday": F.next_day(d, "Mon"),
    }


def day_part(ts: Column, scheme: str = "contact") -> Column:
    """Morning, Mid (from 12:00), Night (from 18:00); the roster scheme adds Other before 05:00."""
    h = F.hour(ts)
    base = F.when(h >= 18, "Night").when(h >= 12, "Mid").otherwise("Morning")
    if scheme == "roster":
        return F.when(h < 5, "Other").otherwise(base)
    return base
