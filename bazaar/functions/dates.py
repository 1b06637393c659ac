"""Date helpers that are independent of the session time zone.

Timestamps are instants; business dates are their UTC calendar dates.  Deriving the date
from epoch microseconds keeps results identical whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` with a zero-padded month; NULL when either part is NULL."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def on_time_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """NULL if undelivered, 1 if delivered at or before the estimate, else 0.

    A delivered order without an estimate counts as late.
    """
    d, e = _col(delivered), _col(estimated)
    return (
        F.when(d.isNull(), F.lit(None).cast("int"))
        .when(e.isNotNull() & (d <= e), F.lit(1))
        .otherwise(F.lit(0))
    )


def delivery_days(delivered: Column | str, purchased: Column | str) -> Column:
    """Calendar days between the UTC purchase and delivery dates; negatives are kept."""
    d, p = _col(delivered), _col(purchased)
    return F.when(d.isNotNull(), F.datediff(utc_date(d), utc_date(p)))
