"""Typed parsing of the untyped export: accepted forms, rejected forms and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.sources.legacy import load_legacy_export


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "employee_id string, full_name string, department string, salary string, op string, event_ts string")
    valid, bad = load_legacy_export(df)
    return valid.collect(), {r.employee_id: r.failed_column for r in bad.collect()}


def test_accepted_forms(spark):
    valid, bad = _parse(spark, [
        (" 12 ", "A", "X", " 1.5e3 ", "UPDATE", "2024-01-02 03:04:05"),
        ("-7", None, None, None, "Create", "2024-01-02T03:04:05"),
        ("8", "B", "Y", "10.005", "delete ", "2024-01-02"),
    ])
    assert bad == {}
    got = sorted((r.employee_id, r.salary, r.op, r.event_ts) for r in valid)
    assert got == [
        (-7, None, "create", dt.datetime(2024, 1, 2, 3, 4, 5)),
        (8, Decimal("10.01"), "delete ", dt.datetime(2024, 1, 2)),
        (12, Decimal("1500.00"), "update", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ]


def test_rejected_forms(spark):
    valid, bad = _parse(spark, [
        ("", "A", "X", "1", "update", "2024-01-02 03:04:05"),
        ("12.0", "A", "X", "1", "update", "2024-01-02 03:04:05"),
        ("E13", "A", "X", "1", "update", "2024-01-02 03:04:05"),
        ("99999999999999999999", "A", "X", "1", "update", "2024-01-02 03:04:05"),
        ("14", "A", "X", "1,000", "update", "2024-01-02 03:04:05"),
        ("15", "A", "X", "n/a", "update", "2024-01-02 03:04:05"),
        ("16", "A", "X", "123456789.00", "update", "2024-01-02 03:04:05"),
        ("17", "A", "X", "1", "update", "2024-01-02 03:04:05Z"),
        ("18", "A", "X", "1", "update", "02/01/2024 03:04"),
        ("19", "A", "X", "1", "update", None),
        ("20", "A", "X", "1", "update", "2024-02-30 00:00:00"),
    ])
    assert valid == []
    assert bad == {
        "": "employee_id", "12.0": "employee_id", "E13": "employee_id", "99999999999999999999": "employee_id",
        "14": "salary", "15": "salary", "16": "salary",
        "17": "event_ts", "18": "event_ts", "19": "event_ts", "20": "event_ts",
    }


def test_line_breaks_after_a_value_are_rejected(spark):
    _, bad = _parse(spark, [
        ("12\n", "A", "X", "1", "update", "2024-01-02 03:04:05"),
        ("13", "A", "X", "1\n", "update", "2024-01-02 03:04:05"),
        ("14", "A", "X", "1", "update", "2024-01-02 03:04:05\n"),
        ("15", "A", "X", "1", "update", "2024-01-02\n"),
    ])
    assert bad == {"12\n": "employee_id", "13": "salary", "14": "event_ts", "15": "event_ts"}
