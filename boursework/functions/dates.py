"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from boursework.functions.text import clean_text
from boursework.market import TIME_ZONE

Grain = Literal["day", "month", "year"]

_SECONDS_PER_DAY = 86_400

# Matches yyyy or yyyy-M alone, or yyyy-M-d followed by a space, T or end of input. Rejects year 0.
_YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)\d{4}(?:(?:-\d\d?)?\z|-\d\d?-\d\d?(?=[ T]|\z))"

# Matches an ISO 8601 timestamp with an offset, in extended or basic format but not a mix of both.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?=\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d)|\d{8}T\d{4}(?!:))"
    r"(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def trading_date(ts: Column | str, tz: str | None = TIME_ZONE) -> Column:
    """Return the date in the exchange's time zone. Pass ``tz=None`` for local timestamps."""
    if tz is None:
        return F.to_date(ts)
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def timestamp_sort_key(ts: str, tie_breaker: str) -> Column:
    """Pack a timestamp and a 64-bit integer tie-breaker into a single decimal sort key.

    With a struct key, ``min_by`` and ``max_by`` make Spark sort their entire input. A fixed-width
    decimal allows a hash aggregate instead. The key supports the years 1 to 9999.
    """
    return F.expr(f"CAST(unix_micros({ts}) AS DECIMAL(19)) * {2**64}BD + {tie_breaker}")


def calendar_keys(date_col: Column, grain: Grain) -> list[Column]:
    """Return the grouping columns for a date at day, month or year grain."""
    if grain == "day":
        return [date_col.alias("date")]
    if grain == "month":
        return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]
    if grain == "year":
        return [F.year(date_col).alias("year")]
    raise ValueError(f"grain must be 'day', 'month' or 'year', not {grain!r}")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for any other input."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``, returning null for any other input."""
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def news_date(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a year-first date, falling back to ``formats``. Return null if none matches."""
    stripped = clean_text(text)
    year_first = F.regexp_substr(stripped, F.lit(_YEAR_FIRST_DATE_PATTERN)).try_cast(
        "date"
    )
    return F.coalesce(
        year_first, *(F.try_to_date(stripped, pattern) for pattern in formats)
    )


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def month(cls, year: int, month: int) -> DateRange:
        """Return the range covering one calendar month."""
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    def months(self) -> set[tuple[int, int]]:
        """Return ``(year, month)`` for each month that overlaps the range."""
        days = (
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        )
        return {(day.year, day.month) for day in days}

    def key(self, grain: Grain) -> tuple[int, ...]:
        """Return the start date's ``(year,)`` or ``(year, month)``, depending on ``grain``."""
        return (
            (self.start.year,)
            if grain == "year"
            else (self.start.year, self.start.month)
        )

    def holds_date(self, date_col: Column) -> Column:
        """Return a predicate matching dates within the range."""
        return (date_col >= self.start.isoformat()) & (date_col < self.end.isoformat())

    def holds_instant(self, ts: Column, tz: str = TIME_ZONE) -> Column:
        """Return a timestamp range predicate that can be pushed down to the scan."""
        start, end = (
            datetime.combine(d, time(), ZoneInfo(tz)) for d in (self.start, self.end)
        )
        return (ts >= start) & (ts < end)


def get_previous_period(
    as_of: date | None, grain: Grain, tz: str = TIME_ZONE
) -> DateRange:
    """Return the calendar month or year before ``as_of`` (default: today in exchange time)."""
    as_of = as_of or datetime.now(ZoneInfo(tz)).date()
    if grain == "month":
        last_day = as_of.replace(day=1) - timedelta(days=1)
        return DateRange.month(last_day.year, last_day.month)
    if grain == "year":
        return DateRange(date(as_of.year - 1, 1, 1), date(as_of.year, 1, 1))
    raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
