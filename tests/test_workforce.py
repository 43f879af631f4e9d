"""Measures over history on small, hand-worked logs (all people are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.conftest import rows_of
from tests.helpers import raw, ts
from tidemark.functions.columns import ntz
from tidemark.operators import intervals, revisions, scd, staging
from tidemark.operators.timeline import SkewPolicy

L1, L2, L3 = "2024-01-31 10:00:00", "2024-02-10 10:00:00", "2024-03-10 10:00:00"


def hist(spark, rows):
    return scd.history(staging.stage_events(raw(spark, rows)))


def test_runs_merge_across_segment_borders(spark):
    """Forty monthly repeats of one state, a raise in the middle, and a return to the earlier values."""
    def at(i: int) -> str:
        return str(dt.datetime(2020 + i // 12, i % 12 + 1, 1))

    rows = [(1, "A", "X", 10 if i != 25 else 11, "update", at(i), L1) for i in range(40)]
    rows += [(2, "B", None, None, "create", at(3), L1), (2, "B", None, None, "delete", at(4), L1), (2, None, None, None, "delete", at(5), L1)]
    for policy in (SkewPolicy(rows_per_segment=3), None):
        got = intervals.compact_history(hist(spark, rows), policy=policy).orderBy("employee_id", "valid_from").collect()
        assert [(r.employee_id, r.salary and int(r.salary), r.is_active, r.valid_from, r.valid_to, r.versions) for r in got] == [
            (1, 10, True, ts(at(0)), ts(at(25)), 25),
            (1, 11, True, ts(at(25)), ts(at(26)), 1),
            (1, 10, True, ts(at(26)), None, 14),
            (2, None, True, ts(at(3)), ts(at(4)), 1),
            (2, None, False, ts(at(4)), None, 2),
        ]


def test_tenure_drops_fractions_once(spark):
    rows = [
        (1, "A", "X", 1, "create", "2024-01-01 00:00:00.600000", L1),
        (1, None, None, None, "delete", "2024-01-01 00:00:02.400000", L1),
        (1, None, None, None, "update", "2024-01-01 00:00:09.900000", L1),
        (2, "B", "X", 1, "create", "2024-01-05 00:00:00", L1),
        (3, "C", "X", 1, "delete", "2023-01-05 00:00:00", L1),
        (4, "D", "X", 1, None, "2023-01-05 00:00:00", L1),
    ]
    got = intervals.active_seconds(hist(spark, rows), ntz("2024-01-01 00:00:10.100000"))
    assert {tuple(r) for r in got.collect()} == {(1, 2), (2, 0), (3, 0), (4, 0)}


def test_a_whole_year_costs_the_salary(spark):
    rows = [
        (1, "A", " Night  Shift", 366, "create", "2023-12-31 00:00:00", L1),
        (2, "B", "night shift", 100, "create", "2024-02-28 12:00:00", L1),
        (2, "B", "night shift", 100, "update", "2024-02-29 12:00:00", L1),
        (2, None, None, None, "delete", "2024-03-01 00:00:00", L1),
        (3, "C", None, None, "create", "2024-05-01 00:00:00", L1),
        (3, None, "Day", None, "update", "2024-05-01 00:00:01", L1),
    ]
    got = {(r.month.isoformat(), r.department): (r.employees, r.cost) for r in intervals.cost_by_month(hist(spark, rows), ntz("2025-07-01")).collect()}
    assert got["2023-12-01", "night shift"] == (1, 366 / 365)
    assert got["2024-01-01", "night shift"] == (1, 31.0)
    assert got["2024-02-01", "night shift"] == (2, 29 + 100 * 1.5 / 366)
    assert got["2024-03-01", "night shift"] == (1, 31.0)
    assert got["2024-05-01", None] == (1, 0.0) and ("2024-06-01", None) not in got and got["2025-06-01", "day"] == (1, 0.0)
    assert abs(sum(cost for (m, d), (_, cost) in got.items() if d == "night shift" and m.startswith("2024")) - 366 - 150 / 366) < 1e-9
    assert max(m for m, _ in got) == "2025-06-01"


def test_long_versions_are_not_expanded_per_employee(spark):
    """Two centuries of one version each: what is expanded is the group's months, not every employee's."""
    rows = [(k, "A", "X", 12, "create", "1900-01-01 00:00:00", L1) for k in range(50)]
    cost = intervals.cost_by_month(hist(spark, rows), ntz("2099-12-31"))
    generated = cost._jdf.queryExecution().optimizedPlan().toString().splitlines()
    months = next(i for i, line in enumerate(generated) if "explode(sequence(" in line)
    assert any("Aggregate [department" in line for line in generated[months:])
    assert cost.count() == 2400 and {r.employees for r in cost.collect()} == {50}


def test_movement_balances(spark):
    rows = [
        (1, "A", "X", 1, "create", "2024-01-05 00:00:00", L1),
        (1, None, "x ", None, "update", "2024-01-06 00:00:00", L1),
        (1, None, "Y", None, "update", "2024-01-07 00:00:00", L1),
        (1, None, None, None, "delete", "2024-03-01 00:00:00", L1),
        (1, None, "X", None, "update", "2024-03-02 00:00:00", L1),
        (2, "B", "Y", 1, "delete", "2024-01-01 00:00:00", L1),
        (2, None, None, None, "update", "2024-02-01 00:00:00", L1),
        (3, "C", None, 1, "create", "2024-01-01 00:00:00", L1),
        (3, None, None, 1, None, "2024-02-01 00:00:00", L1),
    ]
    got = intervals.group_movement(hist(spark, rows), policy=SkewPolicy(rows_per_segment=2)).collect()
    names = ["joined", "returned", "moved_in", "moved_out", "departed", "closing"]
    assert {(r.month.month, r.department): tuple(r[n] for n in names) for r in got} == {
        (1, "x"): (1, 0, 0, 1, 0, 0),
        (1, "y"): (0, 0, 1, 0, 0, 1),
        (2, "y"): (1, 0, 0, 0, 0, 2),
        (3, "y"): (0, 0, 0, 0, 1, 1),
        (3, "x"): (0, 1, 0, 0, 0, 1),
        (1, None): (1, 0, 0, 0, 0, 1),
        (2, None): (0, 0, 0, 0, 1, 0),
    }


def test_reports_are_revised_by_late_loads(spark):
    rows = [
        (1, "A", "X", 10, "create", "2024-01-05 00:00:00", L1),
        (1, None, None, 20, "update", "2024-01-20 00:00:00", L2),  # late: raises January's payroll
        (1, None, None, None, "update", "2024-01-20 00:00:00", L3),  # corrected: no raise after all
        (2, "B", "X", 5, "create", "2024-02-05 00:00:00", L2),
        (2, None, None, None, "delete", "2024-01-01 00:00:00", L3),
        (3, "C", "X", 7, "create", "2024-01-01 00:00:00", None),
    ]
    reports = spark.createDataFrame(
        [(1, ts("2024-01-31 23:59:59")), (2, ts("2024-02-29 23:59:59")), (3, ts("2024-03-31 23:59:59")), (4, ts("2024-02-29 23:59:59")), (5, ts("2020-01-01 00:00:00"))],
        "report_id long, at timestamp_ntz",
    )
    got = {tuple(r) for r in revisions.report_revisions(raw(spark, rows), reports, "report_id", "at").collect()}
    later = {(2, 15), (4, 15)}
    want = {(1, 1, 1, 10), (1, 2, 1, 20), (1, 4, 1, 20), (1, 3, 1, 10), (3, 3, 2, 15)}
    want |= {(r, v, 2, 25) for r in (2, 4) for v in (2, 4)} | {(r, 3, 2, total) for r, total in later}
    assert got == {(r, v, n, Decimal(total)) for r, v, n, total in want}


def test_empty_log(spark):
    none = hist(spark, [])
    assert intervals.compact_history(none).count() == intervals.cost_by_month(none, ntz("2024-01-01")).count() == 0
    assert intervals.group_movement(none).count() == intervals.active_seconds(none, ntz("2024-01-01")).count() == 0
    reports = spark.createDataFrame([(1, ts("2024-01-31 23:59:59"))], "report_id long, at timestamp_ntz")
    assert revisions.report_revisions(raw(spark, []), reports, "report_id", "at").count() == 0
    assert rows_of(revisions.report_revisions(raw(spark, []), reports.limit(0), "report_id", "at").collect()) == []
