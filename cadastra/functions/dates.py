"""Load-date stamping from one reading of the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_DATE_KEYS = ["year", "month", "day"]


def run_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """A timestamp literal for the run clock.

    A naive ``datetime`` or a string is read in the session time zone; an aware
    ``datetime`` keeps its instant.  ``None`` reads the clock once per query.
    """
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, str):
        return F.to_timestamp(F.lit(run_ts))
    if run_ts.tzinfo is not None:
        return F.lit(run_ts)
    return F.to_timestamp(F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def load_date_columns(run_ts: dt.datetime | str | None = None) -> dict[str, Column]:
    """Zero-padded text ``year``, ``month`` and ``day`` of the run clock."""
    ts = run_timestamp(run_ts)
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
