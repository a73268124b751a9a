"""Run dates, day windows and the date formats of file names and report lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def previous_day(run_date: DateLike) -> dt.date:
    """The calendar day a run date reports on: the day before it."""
    return as_date(run_date) - dt.timedelta(days=1)


def ntz_literal(moment: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal, folded by Catalyst so comparisons reach the scan."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def on_day(ts: Column | str, day: DateLike) -> Column:
    """``ts`` falls on calendar day ``day`` (00:00:00 to 23:59:59.999999).

    Written as a half-open range on the raw column, so Parquet gets a pushed range
    filter and a table partitioned by day can prune, unlike ``to_date(ts) = day``.
    """
    start = as_date(day)
    column = F.col(ts) if isinstance(ts, str) else ts
    return (column >= ntz_literal(start)) & (column < ntz_literal(start + dt.timedelta(days=1)))


def file_stamp(run_date: DateLike) -> str:
    """The ``DD_MM_YYYY`` stamp of file names."""
    return as_date(run_date).strftime("%d_%m_%Y")


def report_date_text(ts: Column | str) -> Column:
    """A date as report lines show it: ``DD-MON-YY`` with the month in capitals."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.upper(F.date_format(column, "dd-MMM-yy"))


def whole_second(ts: Column | str) -> Column:
    """Cut a timestamp_ntz to the whole second (toward the past), in any session time
    zone: taking the fraction off never passes through a zoned timestamp."""
    column = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.extract(F.lit("SECOND"), column) % 1
    return column - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def date_range(start: DateLike, end: DateLike) -> list[dt.date]:
    """Every calendar day from ``start`` to ``end`` inclusive."""
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
