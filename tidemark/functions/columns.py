"""Column expressions for clocks, activity flags and validity intervals.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: zoned instants are
converted through epoch microseconds, never through a cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz(value: str | dt.datetime) -> Column:
    """A zoneless timestamp literal, e.g. ``ntz("2024-01-15 12:00:00")``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def epoch_ntz() -> Column:
    return ntz("1970-01-01 00:00:00")


def to_utc_ntz(col: Column | str) -> Column:
    """A zoned instant as the zoneless UTC wall-clock time, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_ntz())


def ntz_to_ltz(col: Column | str) -> Column:
    """A zoneless UTC time as a zoned instant, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), c))


def is_active(op: Column | str, delete_op: str = "delete") -> Column:
    """True unless the operation is a delete; NULL when the operation is NULL.

    Unknown operations count as active, matching a soft-delete model where
    only an explicit delete deactivates an entity.
    """
    c = F.col(op) if isinstance(op, str) else op
    return c != F.lit(delete_op)


def valid_at(t: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Half-open interval test with an open end: ``valid_from <= t < valid_to``."""
    return (F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (F.col(valid_to) > t))


def name_key(col: Column | str) -> Column:
    """A matching key for free-text names: whitespace runs collapsed, ends trimmed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def group_key(col: Column | str) -> Column:
    """How group names are compared: lower case, no outer spaces, inner runs of spaces made one; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, " +", " ")))


def instant_index(t: Column | str, instants: list[dt.datetime]) -> Column:
    """How many of the ascending, zoneless ``instants`` lie before ``t``: the index of the first one at or after it.

    A search tree of comparisons, so a row costs the logarithm of the list's length
    and stays in generated code.  Meant for lists such as reporting dates.
    """
    c = F.col(t) if isinstance(t, str) else t

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(c <= ntz(instants[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(instants))
