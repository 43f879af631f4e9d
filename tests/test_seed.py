"""Golden answers on the six-event seed log."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import SEED, raw, ts
from tidemark.functions.columns import ntz
from tidemark.operators import scd, staging, temporal


@pytest.fixture(scope="module")
def tables(spark):
    staged = staging.stage_events(raw(spark, SEED))
    return scd.current_state(staged), scd.history(staged)


def _vals(df, cols=("employee_id", "department", "salary")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_history_intervals(tables):
    _, hist = tables
    got = {(r.employee_id, r.valid_from): (r.valid_to, r.is_active) for r in hist.collect()}
    assert got[(101, ts("2024-01-10 09:00:00"))] == (ts("2024-02-15 14:00:00"), True)
    assert got[(102, ts("2024-01-12 10:00:00"))] == (ts("2024-04-05 16:00:00"), True)
    assert got[(101, ts("2024-03-01 08:00:00"))] == (ts("2024-03-20 11:00:00"), False)
    assert got[(101, ts("2024-03-20 11:00:00"))] == (None, True)
    assert len(got) == 6


def test_current_lookup(tables):
    current, _ = tables
    assert _vals(temporal.current_lookup(current, 102)) == [(102, "Marketing", Decimal("72000.00"))]


def test_active_entities(tables):
    current, _ = tables
    assert _vals(temporal.active_entities(current)) == [
        (101, "Platform", Decimal("95000.00")),
        (102, "Marketing", Decimal("72000.00")),
    ]


def test_top_active(tables):
    current, _ = tables
    assert _vals(temporal.top_active(current, "salary")) == [(101, "Platform", Decimal("95000.00"))]


def test_change_trail(spark, tables):
    current, hist = tables
    keys = temporal.keys_with_name(current, spark.createDataFrame([("Alice Johnson",)], "n string"), "n")
    trail = temporal.change_trail(hist, keys).orderBy("valid_from").collect()
    assert [r.previous_salary for r in trail] == [None, Decimal("75000.00"), Decimal("85000.00"), Decimal("85000.00")]


def test_snapshot_and_lookup_as_of(tables):
    _, hist = tables
    snap = temporal.snapshot_as_of(hist, ntz("2024-12-31 23:59:59"))
    assert _vals(snap) == [(101, "Platform", Decimal("95000.00")), (102, "Marketing", Decimal("72000.00"))]
    assert _vals(temporal.lookup_as_of(hist, 102, ntz("2024-01-12 15:00:00"))) == [(102, "Sales", Decimal("65000.00"))]
    # A deleted key: the as-of lookup still answers, the snapshot leaves it out.
    assert _vals(temporal.lookup_as_of(hist, 101, ntz("2024-03-10 00:00:00"))) == [
        (101, "Engineering", Decimal("85000.00"))
    ]
    assert 101 not in [r.employee_id for r in temporal.snapshot_as_of(hist, ntz("2024-03-10 00:00:00")).collect()]


def test_first_version(spark, tables):
    current, hist = tables
    keys = current.where(F.col("full_name") == "Alice Johnson").select("employee_id")
    assert _vals(temporal.first_versions(hist, keys)) == [(101, "Engineering", Decimal("75000.00"))]
