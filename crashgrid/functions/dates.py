"""Calendar features of crashes and feed windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in order, Monday first; a crash's weekday number is its position.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Month names in calendar order; a month's number is its position plus one.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]

# The eight three-hour bands of insurer claims and the period of day each falls in.
BAND_PERIODS = {
    "00:00-02:59": "night", "03:00-05:59": "night",
    "06:00-08:59": "morning", "09:00-11:59": "morning",
    "12:00-14:59": "afternoon", "15:00-17:59": "afternoon",
    "18:00-20:59": "evening", "21:00-23:59": "evening",
}

# Bands counted as rush hour in the crash history.
RUSH_BANDS = ["06:00-08:59", "15:00-17:59"]

# Hours (inclusive ranges, local time) counted as rush hour for live feeds.
RUSH_HOURS = [(7, 9), (16, 18)]

LOCAL_ZONE = "America/Los_Angeles"


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def weekday_number(name: Column) -> Column:
    """``monday`` 0 ... ``sunday`` 6, else null (exact lower-case match)."""
    return _lookup({d: i for i, d in enumerate(WEEKDAYS)}, name).cast("int")


def month_number(name: Column) -> Column:
    """``january`` 1 ... ``december`` 12, else null (exact lower-case match)."""
    return _lookup({m: i + 1 for i, m in enumerate(MONTHS)}, name).cast("int")


def is_weekend_number(weekday: Column) -> Column:
    """1 for weekday numbers 5 and 6 (Saturday, Sunday), else 0."""
    return F.when(weekday.isin(5, 6), 1).otherwise(0).cast("int")


def is_weekend_dow(day_of_week: Column) -> Column:
    """1 for Spark day-of-week 1 (Sunday) or 7 (Saturday), else 0."""
    return F.when(day_of_week.isin(1, 7), 1).otherwise(0).cast("int")


def season(month: Column) -> Column:
    """Months 3-5 spring, 6-8 summer, 9-11 autumn, 12/1/2 winter, else null."""
    return (F.when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer")
            .when(month.isin(9, 10, 11), "autumn")
            .when(month.isin(12, 1, 2), "winter"))


def season_or_winter(month: Column) -> Column:
    """As :func:`season`, but anything outside spring to autumn is winter."""
    return F.coalesce(season(month), F.lit("winter"))


def period_from_band(band: Column) -> Column:
    """Period of day of a three-hour band; null for an unlisted band."""
    return _lookup(BAND_PERIODS, band)


def period_from_hour(hour: Column) -> Column:
    """6-11 morning, 12-17 afternoon, 18-23 evening; anything else, even null, night."""
    return (F.when(hour.between(6, 11), "morning")
            .when(hour.between(12, 17), "afternoon")
            .when(hour.between(18, 23), "evening")
            .otherwise("night"))


def rush_from_band(band: Column) -> Column:
    return F.when(band.isin(*RUSH_BANDS), 1).otherwise(0).cast("int")


def rush_from_hour(hour: Column, ranges=RUSH_HOURS) -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | hour.between(lo, hi)
    return F.when(cond, 1).otherwise(0).cast("int")


def wall_clock(ts: Column, zone: str) -> Column:
    """Local wall-clock time of instant ``ts`` in ``zone``, independent of the session zone."""
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))


def utc_minute_text(ts: Column) -> Column:
    """Instant truncated to the UTC minute as ISO text with an explicit +00:00 offset."""
    local = F.date_trunc("minute", wall_clock(ts, "UTC"))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(wall_clock(ts, "UTC"))


INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\z"


def instant(text: Column) -> Column:
    """Time of an ISO-8601 text with date, time and offset; null for any other text, such as a time without a date."""
    # Seconds and the colon of the offset may be missing, but not for the parser.
    full = F.regexp_replace(F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00"), r"([+-]\d\d)(\d\d)$", "$1:$2")
    return F.when(F.rlike(text, F.lit(INSTANT)), F.try_to_timestamp(full))


def local_calendar(ts: Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Month, day, hour, day of week and derived flags of ``ts`` in local time."""
    local = wall_clock(ts, zone)
    hour = F.hour(local)
    month = F.month(local)
    dow = F.dayofweek(local)
    return {
        "month": month.cast("int"),
        "day": F.dayofmonth(local).cast("int"),
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "time_period": period_from_hour(hour),
        "season": season_or_winter(month),
        "pct_is_weekend": is_weekend_dow(dow),
        "pct_is_rush_hour": rush_from_hour(hour),
    }
