"""UTC calendar helpers as Spark Columns.

Readings are UTC instants and every report works on UTC days and hours. The
helpers compute from the instant's epoch microseconds, so results never depend
on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0..23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def day_start_utc(day: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86_400))


def utc_text(ts: Column | str) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss``, fractions dropped."""
    t = _col(ts)
    second_of_day = F.pmod(F.floor(F.unix_micros(t) / F.lit(1_000_000)), F.lit(86_400))
    return F.when(t.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_day(t), "yyyy-MM-dd"),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int")))


def year_int(day: Column | str) -> Column:
    return F.year(_col(day)).cast("int")


def month_int(day: Column | str) -> Column:
    return F.month(_col(day)).cast("int")


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Number of calendar days of a (year, month)."""
    first = F.make_date(_col(year), _col(month), F.lit(1))
    return F.dayofmonth(F.last_day(first)).cast("int")


def strict_iso_date(text: Column | str) -> Column:
    """Parse trimmed ``YYYY-MM-DD`` text to a date; null unless it is exactly that and exists."""
    t = F.trim(_col(text))
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    return F.when(shaped & (F.date_format(parsed, "yyyy-MM-dd") == t), parsed)


def day_first_date(text: Column | str) -> Column:
    """Parse ``D/M/YYYY`` (day and month of one or two digits) to a date; null if invalid."""
    t = _col(text)
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    d = F.regexp_extract(t, pattern, 1)
    m = F.regexp_extract(t, pattern, 2)
    y = F.regexp_extract(t, pattern, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(pattern), strict_iso_date(iso))


def parse_request_date(value: str | _dt.date | _dt.datetime) -> tuple[int, int]:
    """UTC (year, month) of a request date; an invalid date raises ValueError."""
    if isinstance(value, _dt.datetime):
        moment = value if value.tzinfo is None else value.astimezone(_dt.timezone.utc)
        return moment.year, moment.month
    if isinstance(value, _dt.date):
        return value.year, value.month
    text = str(value).strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    moment = _dt.datetime.fromisoformat(text)
    if moment.tzinfo is not None:
        moment = moment.astimezone(_dt.timezone.utc)
    return moment.year, moment.month


def _period(prefix: str) -> tuple[_dt.datetime, _dt.datetime] | None:
    """[start, end) in UTC of a whole-period prefix 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD'; None otherwise."""
    m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?", prefix)
    if not m:
        return None
    y, mo, d = int(m.group(1)), m.group(2), m.group(3)
    try:
        if d is not None:
            start = _dt.datetime(y, int(mo), int(d), tzinfo=_dt.timezone.utc)
            return start, start + _dt.timedelta(days=1)
        if mo is not None:
            start = _dt.datetime(y, int(mo), 1, tzinfo=_dt.timezone.utc)
            end = _dt.datetime(y + (int(mo) == 12), int(mo) % 12 + 1, 1, tzinfo=_dt.timezone.utc)
            return start, end
        return (_dt.datetime(y, 1, 1, tzinfo=_dt.timezone.utc), _dt.datetime(y + 1, 1, 1, tzinfo=_dt.timezone.utc))
    except ValueError:
        return None


def in_utc_month(ts: Column | str, year: int, month: int) -> Column:
    """``ts`` lies in a UTC month, as a range that Spark pushes into the scan."""
    start, end = _period(f"{year:04d}-{month:02d}")
    return (_col(ts) >= F.lit(start)) & (_col(ts) < F.lit(end))


def text_prefix_predicate(ts: Column | str, prefix: str) -> Column:
    """``ts`` written as UTC 'yyyy-MM-dd HH:mm:ss' is LIKE ``prefix`` followed by '%'.

    A whole year, month or day ('2024', '2024-01', '2024-01-05') becomes the
    equivalent half-open range on ``ts``, which Spark pushes into the Parquet
    scan; any other prefix ('2024-01-0', '_' wildcards, an hour) is matched
    with LIKE on the text. A null ``ts`` never matches.
    """
    period = _period(prefix)
    t = _col(ts)
    if period is not None:
        start, end = period
        return (t >= F.lit(start)) & (t < F.lit(end))
    pattern = prefix.replace("\\", "\\\\") + "%"
    return F.coalesce(utc_text(t).like(pattern), F.lit(False))
