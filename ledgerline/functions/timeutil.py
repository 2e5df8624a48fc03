"""Time literals that do not depend on the session or machine time zone.

Table datetimes are ``timestamp_ntz`` (UTC wall clock) and feed commit
times are ``timestamp`` (instants). Python datetimes are turned into Spark
literals through their text form, so a naive value means UTC wall-clock
time on every machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(value: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; an aware value is first converted to UTC."""
    v = parse(value)
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


def instant(value: str | dt.datetime) -> Column:
    """A ``timestamp`` literal; a naive value is read as UTC."""
    v = parse(value)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return F.lit(v.isoformat(sep=" ")).cast("timestamp")
