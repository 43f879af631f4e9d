"""Edge cases of the change-log semantics, each on a few hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from tests.conftest import rows_of
from tests.helpers import raw, ts
from tidemark.functions.columns import ntz
from tidemark.operators import scd, staging, temporal

L1, L2, L3 = "2024-06-01 00:00:00", "2024-06-02 00:00:00", "2024-06-03 00:00:00"


def test_latest_delivery_wins_whole(spark):
    # A redelivery with a NULL salary wins whole; the salary then fills from the previous event.
    log = raw(spark, [
        (1, "A", "X", 10, "create", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 20, "update", "2024-01-02 00:00:00", L1),
        (1, "A", "X", None, "update", "2024-01-02 00:00:00", L2),
    ])
    staged = staging.stage_events(log)
    row = staged.where("event_ts = '2024-01-02 00:00:00'").collect()[0]
    assert row.salary is None and row.ingestion_ts == ts(L2)
    cur = scd.current_state(staged).collect()[0]
    assert cur.salary == Decimal("10.00")


def test_ties_have_one_winner_whatever_the_order(spark):
    rows = [
        (1, "A", "X", 10, "update", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 30, "update", "2024-01-01 00:00:00", L1),
        (1, None, "X", 99, "update", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 20, "create", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 10, "update", "2024-01-01 00:00:00", None),
    ]
    results = set()
    for perm in (rows, rows[::-1], rows[2:] + rows[:2]):
        staged = staging.stage_events(raw(spark, perm).repartition(3))
        results.add(tuple(staged.collect()[0]))
    assert len(results) == 1
    # op 'update' beats 'create'; then name 'A' beats NULL; then the higher salary.
    assert list(results)[0][3] == Decimal("30.00")


def test_superseded_plus_kept_is_the_input(spark):
    log = raw(spark, [
        (1, "A", "X", 10, "update", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 10, "update", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 10, "update", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 11, "update", "2024-01-01 00:00:00", L2),
        (None, "A", "X", 11, "update", "2024-01-01 00:00:00", L2),
        (2, "B", "Y", 5, "create", "2024-01-01 00:00:00", L1),
    ])
    kept = staging.stage_events(log)
    lost = staging.superseded_events(log)
    assert lost.count() == 3
    norm = staging.normalize_events(log).where(staging.has_identity())
    assert rows_of(kept.unionByName(lost).collect()) == rows_of(norm.collect())


def test_fill_never_clears_and_crosses_deletes(spark):
    log = raw(spark, [
        (1, None, None, None, "update", "2024-01-01 00:00:00", L1),
        (1, "A", None, 10, "create", "2024-01-02 00:00:00", L1),
        (1, None, "X", None, "delete", "2024-01-03 00:00:00", L1),
        (1, None, None, None, "update", "2024-01-04 00:00:00", L1),
    ])
    hist = scd.history(staging.stage_events(log)).orderBy("valid_from").collect()
    assert [(r.full_name, r.department, r.salary) for r in hist] == [
        (None, None, None),
        ("A", None, Decimal("10.00")),
        ("A", "X", Decimal("10.00")),
        ("A", "X", Decimal("10.00")),
    ]
    assert [r.is_active for r in hist] == [True, True, False, True]


def test_boundary_instant_belongs_to_the_later_version(spark):
    log = raw(spark, [
        (1, "A", "X", 1, "create", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 2, "update", "2024-01-05 00:00:00", L1),
    ])
    hist = scd.history(staging.stage_events(log))
    at = temporal.snapshot_as_of(hist, ntz("2024-01-05 00:00:00")).collect()
    assert [r.salary for r in at] == [Decimal("2.00")]
    assert temporal.snapshot_as_of(hist, ntz("2023-12-31 23:59:59")).count() == 0


def test_null_identity_is_rejected(spark):
    log = raw(spark, [
        (None, "A", "X", 1, "create", "2024-01-01 00:00:00", L1),
        (1, "A", "X", 1, "create", None, L1),
        (2, "B", "X", 1, "create", "2024-01-01 00:00:00", L1),
    ])
    assert staging.stage_events(log).count() == 1
    assert sorted(r.reason for r in staging.rejected_rows(log).collect()) == ["null_employee_id", "null_event_ts"]


def test_results_do_not_depend_on_the_session_zone(spark):
    log = raw(spark, [
        (1, "A", "X", 1, "create", "2024-03-10 02:30:00", "2024-03-10 07:30:00"),
        (1, "A", "X", 2, "update", "2024-11-03 01:30:00", "2024-11-03 06:30:00"),
    ])
    before = rows_of(scd.history(staging.stage_events(log)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows_of(scd.history(staging.stage_events(log)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert scd.history(staging.stage_events(log)).agg({"last_ingestion_ts": "max"}).collect()[0][0] == ts(
        "2024-11-03 06:30:00"
    )


def test_name_lookup_uses_current_names(spark):
    log = raw(spark, [
        (1, "Sam", "X", 1, "create", "2024-01-01 00:00:00", L1),
        (2, "Sam", "X", 1, "create", "2024-01-01 00:00:00", L1),
        (2, None, None, None, "delete", "2024-02-01 00:00:00", L1),
        (3, "Sam", "X", 1, "create", "2024-01-01 00:00:00", L1),
        (3, "Kim", None, None, "update", "2024-02-01 00:00:00", L1),
    ])
    current = scd.current_state(staging.stage_events(log))
    names = spark.createDataFrame([("Sam",), (None,), ("sam",)], "n string")
    matched = sorted(r.employee_id for r in temporal.keys_with_name(current, names, "n").collect())
    assert matched == [1, 2]


def test_top_salary_ties_and_nulls(spark):
    log = raw(spark, [
        (5, "A", "X", 100, "create", "2024-01-01 00:00:00", L1),
        (3, "B", "X", 100, "create", "2024-01-01 00:00:00", L1),
        (1, "C", "X", None, "create", "2024-01-01 00:00:00", L1),
    ])
    current = scd.current_state(staging.stage_events(log))
    ranked = temporal.top_active(current, "salary", 3, rank="rank").collect()
    assert [(r.employee_id, r.rank) for r in ranked] == [(3, 1), (5, 2), (1, 3)]
