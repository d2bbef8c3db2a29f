"""Clocks, tenure and version identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

_ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(text, safe: bool = False) -> Column:
    """Read ISO text as an instant, taking text without a zone as UTC.

    Independent of the session time zone.  With ``safe`` unreadable text gives NULL;
    otherwise it fails the job (ANSI cast), as staging requires.
    """
    text = _col(text)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp") if safe else zoned.cast("timestamp")


def tenure_days(start="start_date", as_of: dt.date | str | None = None) -> Column:
    """Days from ``start`` to ``as_of`` (today when omitted); negative for future starts."""
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.datediff(end, _col(start))


def round_years(days, digits: int = 1) -> Column:
    """Days as years of 365 days, rounded half away from zero."""
    return F.round(_col(days) / F.lit(float(DAYS_PER_YEAR)), digits)


def version_id(key="id", updated_at="updated_at") -> Column:
    """Lower-case hex MD5 of ``key || '|' || microseconds since epoch of updated_at``."""
    return F.md5(F.concat(_col(key), F.lit("|"), F.unix_micros(_col(updated_at)).cast("string")))
