"""Report-period arithmetic.

Report parameters (a month, an ``as_of`` day) are turned into literal bounds in
Python, so Catalyst folds them and the Parquet scan gets plain range filters on
the raw timestamp column instead of ``year()``/``month()`` calls it cannot push.
Jobs never read the clock.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``).

    Python datetimes become zone-aware literals interpreted in the process's
    time zone; the tables' times carry no zone, so every bound is built from
    its text instead and compares the same under any session time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_day(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def parse_month(value: str) -> tuple[int, int]:
    """``'2024-11'`` or ``'202411'`` -> (2024, 11)."""
    text = str(value).replace("-", "")
    return int(text[:4]), int(text[4:6])


def _last_day(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def _add_months(year: int, month: int, n: int) -> tuple[int, int]:
    k = year * 12 + (month - 1) + n
    return k // 12, k % 12 + 1


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[first midnight, next month's first midnight)`` of a month."""
    y, m = parse_month(month)
    ny, nm = _add_months(y, m, 1)
    return dt.datetime(y, m, 1), dt.datetime(ny, nm, 1)


def month_end_cutoff(month: str) -> dt.datetime:
    """Midnight starting the last day of the month after ``month``.

    The contract audits accept rows created up to that instant, so the rest of
    that last day is excluded.
    """
    y, m = parse_month(month)
    ny, nm = _add_months(y, m, 1)
    return dt.datetime.combine(_last_day(ny, nm), dt.time())


def this_month_cutoff(month: str) -> dt.datetime:
    """Midnight starting the last day of ``month`` itself."""
    y, m = parse_month(month)
    return dt.datetime.combine(_last_day(y, m), dt.time())


def day_after(day: str | dt.date) -> dt.datetime:
    """Midnight after ``day``: the exclusive upper bound of an inclusive day range."""
    return dt.datetime.combine(parse_day(day) + dt.timedelta(days=1), dt.time())


def fiscal_lookback_start(as_of: str | dt.date) -> dt.datetime:
    """Start of the tax report's look-back window.

    July 1 of ``year(as_of) - 1`` when the month of the day before ``as_of`` is
    after July, else July 1 of ``year(as_of) - 2``.  On January 1 the day
    before falls in December of the previous year, so the window starts a year
    later than on January 2.
    """
    day = parse_day(as_of)
    prev = day - dt.timedelta(days=1)
    year = day.year - 1 if prev.month > 7 else day.year - 2
    return dt.datetime(year, 7, 1)


def prior_month_last_day(as_of: str | dt.date) -> dt.datetime:
    """Midnight of the last day of the month before ``as_of``."""
    day = parse_day(as_of)
    return dt.datetime.combine(day.replace(day=1) - dt.timedelta(days=1), dt.time())


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trunc(col.cast("date"), "month")


def ymd_text(col: Column | str) -> Column:
    """``yyyymmdd`` text built from year, month and day parts.

    Follows the ledger extracts' convention of concatenating the parts with
    NULLs skipped and zero-padding month and day to two characters, so a NULL
    date reads ``'00'`` rather than NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.concat_ws("", F.year(col).cast("string"), _pad2(F.month(col)), _pad2(F.dayofmonth(col)))


def ym_text(col: Column | str) -> Column:
    """``yyyymm`` text with the same NULL convention (a NULL date reads ``'0'``)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.concat_ws("", F.year(col).cast("string"), _pad2(F.month(col)))


def _pad2(part: Column) -> Column:
    """``'0'`` prefixed, last two characters kept: ``7`` -> ``'07'``, NULL -> ``'0'``."""
    return F.right(F.concat_ws("", F.lit("0"), part.cast("string")), F.lit(2))


def in_batch_range(journal, start: dt.datetime | None = None, end: dt.datetime | None = None,
                   col: str = "ctcr_batch_prog_dt"):
    """Journal rows with ``start <= col < end`` (either bound optional).

    The bounds are literal timestamps, pushed to the Parquet scan.  When the
    journal is the month-partitioned table written by the ingest job (it has
    a ``batch_month`` column), the same range is also applied to
    ``batch_month``, so whole months outside it are never listed or read.
    """
    out = journal
    if start is not None:
        out = out.filter(F.col(col) >= ntz(start))
    if end is not None:
        out = out.filter(F.col(col) < ntz(end))
    if "batch_month" in journal.columns:
        if start is not None:
            out = out.filter(F.col("batch_month") >= F.lit(start.date().replace(day=1)))
        if end is not None:
            out = out.filter(F.col("batch_month") <= F.lit((end - dt.timedelta(microseconds=1)).date().replace(day=1)))
    return out
