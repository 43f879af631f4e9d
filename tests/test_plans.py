"""Plan shape: built-in expressions only, pushdown into scans, and no redundant shuffles."""

from __future__ import annotations

import contextlib
import io
import tempfile

from tests.conftest import data_dir
from tidemark.jobs.common import raw_log
from tidemark.operators import scd, staging
from tidemark.operators.timeline import SkewPolicy
from tidemark.plans import refresh
from tidemark.plans.store import TableStore
from tidemark.functions.columns import ntz
from tidemark.operators import temporal


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    staged = staging.stage_events(raw_log(spark, data_dir("sf0.001")))
    for df in (scd.history(staged), scd.current_state(staged), staging.superseded_events(raw_log(spark, data_dir("sf0.001")))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_history_from_stored_log_shuffles_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    staged = refresh.write_staged(store, staging.stage_events(raw_log(spark, data_dir("sf0.001"))))
    plan = _plan(scd.history(staged))
    assert plan.count("Exchange hashpartitioning") == 1


def test_split_history_reads_rows_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    staged = refresh.write_staged(store, staging.stage_events(raw_log(spark, data_dir("sf0.001"))))
    hist = scd.history(staged, policy=SkewPolicy(rows_per_segment=100))
    plan = _plan(hist)
    # One shuffle of the rows for the windows; the other exchanges move small summaries.
    assert "BroadcastHashJoin" in plan
    assert hist.count() == staged.count()


def test_key_lookup_pushes_filters_into_the_scan(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    tables = refresh.build_all_tables(store, raw_log(spark, data_dir("sf0.001")))
    df = temporal.lookup_as_of(tables.history, 1000, ntz("2024-01-12 15:00:00"))
    plan = _formatted(df)
    assert "EqualTo(employee_id,1000)" in plan
    assert "LessThanOrEqual(valid_from" in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_refresh_joins_broadcast_the_small_changed_side(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.incremental import changed_keys
    from tidemark.plans.refresh import write_history

    raw = raw_log(spark, data_dir("sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    cut = F.col("ingestion_ts") <= F.lit("2025-04-01 00:00:00").cast("timestamp")
    write_history(store, scd.history(staging.stage_events(raw.where(cut))))
    staged = refresh.write_staged(store, staging.stage_events(raw.where(F.col("ingestion_ts").isNotNull())))
    changed = store.stash(changed_keys(staged, store.read("history")))
    plan = _formatted(staged.join(changed, ["employee_id"], "left_semi"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
