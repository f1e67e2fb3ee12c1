"""Business-date helpers.

The business date D is a Python ``date`` on the driver.  Everything derived
from it (its month key, its midnight) is folded into literals here, so the
comparisons that use it reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """Accept a ``date``, a ``datetime`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value.strip())
    raise TypeError(f"not a business date: {value!r}")


def date_lit(value) -> Column:
    """D as a DATE literal."""
    return F.lit(as_date(value))


def day_start(value) -> Column:
    """Midnight of D as a TIMESTAMP_NTZ literal (no time-zone shift)."""
    return F.lit(as_date(value)).cast("timestamp_ntz")


def next_day_start(value) -> Column:
    """Midnight after D as a TIMESTAMP_NTZ literal."""
    return F.lit(as_date(value) + _dt.timedelta(days=1)).cast("timestamp_ntz")


def month_key(value) -> str:
    """D's billing month as six-digit ``yyyyMM`` text.

    Billing months are compared as text, so the key must have exactly this
    shape: ``2020-03`` would sort before ``202002``.
    """
    return as_date(value).strftime("%Y%m")


def iso(value) -> str:
    """D as ``yyyy-MM-dd`` text, the form of the snapshot column ``dt``."""
    return as_date(value).isoformat()
