"""Months, windows and the time axis of weather series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_month(period: Column) -> Column:
    """First day of a 'yyyy-MM' period; text that names no month gives null."""
    return F.try_to_date(period, "yyyy-MM")


def month_start(day: Column) -> Column:
    return F.trunc(day, "MM")


def month_end(day: Column) -> Column:
    """Last day of the month, leap years included; a month end stays put."""
    return F.last_day(day)


def iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def series_length(start_s: Column, end_s: Column, step_s: Column) -> Column:
    """Instants start + k*step strictly before end: ceil((end - start) / step), at least 0."""
    span = end_s - start_s
    n = F.when(step_s > 0, F.ceil(span / step_s)).otherwise(F.lit(0))
    return F.greatest(n.cast("bigint"), F.lit(0).cast("bigint"))


def local_date(epoch_s: Column, utc_offset_s: Column) -> Column:
    """Calendar date of an epoch instant shifted by a fixed UTC offset (no daylight saving).

    Pure day arithmetic, so the result does not depend on the session time zone.
    """
    days = F.floor((epoch_s + utc_offset_s) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def parse_date(text: Column, fmt: str | None = None) -> Column:
    """Strict date parsing: text that is not a date fails the query (ANSI mode).

    Without a format, ISO dates and 'yyyy-MM' months are accepted.
    """
    return F.to_date(text, fmt) if fmt else text.cast("date")
