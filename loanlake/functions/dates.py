"""Calendar helpers: month spines and first-of-month predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_bounds(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date] | None:
    """First and last month of the range, or None when the range has no month.

    The range runs from the first day of ``start``'s month through ``end``,
    inclusive; a start whose month begins after ``end`` gives no month.
    """
    first = parse_date(start).replace(day=1)
    end_d = parse_date(end)
    if first > end_d:
        return None
    return first, end_d.replace(day=1)


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per first-of-month date of the range, column ``snapshot_date``."""
    bounds = month_bounds(start, end)
    if bounds is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("snapshot_date"))
    first, last = bounds
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("snapshot_date")
    )


def in_month_range(col: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """True when ``col`` is exactly one of the range's first-of-month dates.

    Written as a date range plus a day-of-month test, so the range part is
    pushed down to the Parquet scan and no join with the spine is needed.
    """
    c = F.col(col) if isinstance(col, str) else col
    bounds = month_bounds(start, end)
    if bounds is None:
        return F.lit(False)
    first, last = bounds
    return c.between(F.lit(first), F.lit(last)) & (F.dayofmonth(c) == 1)


def is_first_of_month(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofmonth(c) == 1


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def delay_days(snapshot_date: Column | str, extract_ts: Column | str) -> Column:
    """Whole days from midnight UTC at the start of ``snapshot_date`` to ``extract_ts``.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    d = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    ts = F.col(extract_ts) if isinstance(extract_ts, str) else extract_ts
    micros = F.unix_micros(ts) - F.unix_date(d).cast("long") * F.lit(86_400_000_000)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
