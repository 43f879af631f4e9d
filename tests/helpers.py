"""Small hand-built change logs for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.spec import RAW_EMPLOYEE_SCHEMA

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def stamp(s: str) -> dt.datetime:
    """A load stamp (zoned instant) given in UTC."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def raw(spark, rows):
    """Raw log rows: (id, name, dept, salary, op, event_ts, ingestion_ts) with strings for times."""
    out = []
    for r in rows:
        emp, name, dept, sal, op, ev, ing = r
        out.append(
            (
                emp,
                name,
                dept,
                None if sal is None else Decimal(str(sal)),
                op,
                None if ev is None else ts(ev),
                None if ing is None else stamp(ing),
            )
        )
    return spark.createDataFrame(out, RAW_EMPLOYEE_SCHEMA)


LOAD = "2024-05-01 00:00:00"

# A six-event HR log: two employees, one deleted and reactivated.
SEED = [
    (101, "Alice Johnson", "Engineering", 75000, "create", "2024-01-10 09:00:00", LOAD),
    (102, "Bob Smith", "Sales", 65000, "create", "2024-01-12 10:00:00", LOAD),
    (101, "Alice Johnson", "Engineering", 85000, "update", "2024-02-15 14:00:00", LOAD),
    (101, "Alice Johnson", "Engineering", 85000, "delete", "2024-03-01 08:00:00", LOAD),
    (101, "Alice Johnson", "Platform", 95000, "update", "2024-03-20 11:00:00", LOAD),
    (102, "Bob Smith", "Marketing", 72000, "update", "2024-04-05 16:00:00", LOAD),
]
