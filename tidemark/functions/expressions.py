"""Small column expressions shared by the cleaning, star and mart code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as double; null when ``whole`` is zero."""
    return F.lit(100.0) * part / F.nullif(whole, F.lit(0))


def lower_city(col: str) -> Column:
    """City under full Unicode lower-case mapping; spaces and accents untouched."""
    return F.lower(F.col(col))


def upper_state(col: str) -> Column:
    """State under full Unicode upper-case mapping; spaces and accents untouched."""
    return F.upper(F.col(col))


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (23:00 to 01:00 next day is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (Jan 31 to Feb 1 is 1)."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def year_month_key(ts: Column) -> Column:
    """Integer month key ``year * 100 + month`` (201805), null for a null time."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
