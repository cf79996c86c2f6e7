"""Date expressions: month labels, month starts and run-day stamps.

Stored days are ``YYYY-MM-DD`` text. Reports label a month ``MM/YY``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form of a stored collection day.
DAY_FORMAT = "yyyy-MM-dd"
#: Month label used by every report: two-digit month, slash, two-digit year.
MONTH_LABEL_FORMAT = "MM/yy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """Stored day text to a DATE. Text that is not a valid calendar day fails the job.

    The failure is raised explicitly, so it does not depend on the session's ANSI setting.
    """
    c = _col(c)
    parsed = F.try_to_date(c, DAY_FORMAT)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a YYYY-MM-DD day: "), c)).cast("date")).otherwise(parsed)


def day_text(c) -> Column:
    """A DATE written back as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), DAY_FORMAT)


def month_start(c) -> Column:
    """First day of the calendar month of a DATE."""
    return F.trunc(_col(c), "month")


def month_label(c) -> Column:
    """``MM/YY`` label of a DATE (2023-10-18 gives 10/23)."""
    return F.date_format(_col(c), MONTH_LABEL_FORMAT)


def month_label_of_text(c) -> Column:
    """``MM/YY`` label of stored day text, validating the day: invalid text fails the job."""
    return month_label(parse_day(c))


def month_label_slice(c) -> Column:
    """``MM/YY`` label cut from day text (characters 6-7, a slash, characters 3-4), unvalidated.

    Cheaper than parsing and never fails, so 2023-02-30 gives 02/23; on valid text it equals
    :func:`month_label_of_text`.
    """
    c = _col(c)
    return F.concat(F.substring(c, 6, 2), F.lit("/"), F.substring(c, 3, 2))


def months_since(c, origin: str = "2020-01-01") -> Column:
    """Whole calendar months from the month of ``origin`` to the month of a DATE."""
    c = _col(c)
    return (F.year(c) - F.lit(int(origin[:4]))) * 12 + (F.month(c) - F.lit(int(origin[5:7])))


def utc_date(ts) -> Column:
    """The UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero; negative if end is first)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / F.lit(1_000_000)).cast("long")


def latest_key(day, row_id) -> Column:
    """One sortable number for the pair (day, row id): larger day first, then larger id.

    ``max_by(value, latest_key(...))`` picks the latest day's row and breaks ties by id, while
    staying a hash aggregate with a map-side partial (a struct key would force a sort).
    """
    days = F.unix_date(_col(day)).cast("decimal(38,0)")
    shifted_id = _col(row_id).cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    return days * F.lit(str(10**20)).cast("decimal(38,0)") + shifted_id
