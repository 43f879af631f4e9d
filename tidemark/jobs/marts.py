"""Jobs building the two marts -- current state (type 1) and history (type 2) -- and maintaining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import AFTER_SQL, BEFORE_SQL, CUTOFF, TABLES_SQL, current_of, history_of, raw_log, staged_full, stamped, stamped_by
from tidemark.operators import incremental, quality, scd, staging
from tidemark.sources.generate import key_cohort
from tidemark.plans.refresh import STAGED, refresh_current, refresh_history, refresh_staged, write_current, write_history, write_staged
from tidemark.plans.store import TableStore
from tidemark.plans.workspace import new_workspace


def forward_filled_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged log with each attribute carried forward along every employee's timeline."""
    return scd.forward_fill(staged_full(spark, base_dir))


FORWARD_FILLED_LOG_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary, op, event_ts, ingestion_ts FROM filled"""


def current_state_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store current state: one row per employee with the latest filled values and the activity flag."""
    return write_current(TableStore(spark, new_workspace(spark, "current")), current_of(spark, base_dir))


CURRENT_STATE_FULL_SQL = f"WITH {TABLES_SQL} SELECT * FROM current_state"


def history_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store history: one version per staged event with half-open validity intervals."""
    return write_history(TableStore(spark, new_workspace(spark, "history")), history_of(spark, base_dir))


HISTORY_FULL_SQL = f"WITH {TABLES_SQL} SELECT * FROM history"


def key_cohort_sample(spark: SparkSession, base_dir: str, m: int = 100) -> DataFrame:
    """Every history version of employees whose id is divisible by ``m``: whole timelines, deterministic."""
    return key_cohort(history_of(spark, base_dir), "employee_id", m)


KEY_COHORT_SAMPLE_SQL = f"WITH {TABLES_SQL} SELECT * FROM history WHERE employee_id % 100 = 0"


def _before_and_after(spark: SparkSession, base_dir: str, cutoff: str):
    raw = raw_log(spark, base_dir)
    before = staging.stage_events(raw.where(stamped_by(cutoff)))
    after = staging.stage_events(raw.where(stamped()))
    return before, after


def changed_keys(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Employees whose staged rows are newer than a stored history's markers, or that it lacks."""
    before, after = _before_and_after(spark, base_dir, cutoff)
    return incremental.changed_keys(after, scd.history(before))


CHANGED_KEYS_SQL = f"""WITH {BEFORE_SQL}, {AFTER_SQL},
marks AS (SELECT employee_id, max(ingestion_ts) AS m FROM s1_staged GROUP BY employee_id),
seen AS (SELECT employee_id, max(last_ingestion_ts) AS m FROM s0_history GROUP BY employee_id)
SELECT marks.employee_id FROM marks LEFT JOIN seen USING (employee_id)
WHERE seen.employee_id IS NULL OR marks.m > seen.m"""


def current_state_incremental(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Refresh a stored current state (built from loads up to ``cutoff``) against the full staged log."""
    before, after = _before_and_after(spark, base_dir, cutoff)
    store = TableStore(spark, new_workspace(spark, "current-incremental"))
    write_current(store, scd.current_state(before))
    staged = write_staged(store, after)
    return refresh_current(store, staged)


CURRENT_STATE_INCREMENTAL_SQL = f"WITH {AFTER_SQL} SELECT * FROM s1_current_state"


def history_incremental(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Refresh a stored history (built from loads up to ``cutoff``) against the full staged log."""
    before, after = _before_and_after(spark, base_dir, cutoff)
    store = TableStore(spark, new_workspace(spark, "history-incremental"))
    write_history(store, scd.history(before))
    staged = write_staged(store, after)
    return refresh_history(store, staged)


HISTORY_INCREMENTAL_SQL = f"WITH {AFTER_SQL} SELECT * FROM s1_history"


def history_diff(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """History versions inserted or changed by the loads after ``cutoff``, ignoring progress markers."""
    before, after = _before_and_after(spark, base_dir, cutoff)
    return quality.history_diff(scd.history(before), scd.history(after))


HISTORY_DIFF_SQL = f"""WITH {BEFORE_SQL}, {AFTER_SQL}
SELECT a.employee_id, a.valid_from,
  CASE WHEN b.employee_id IS NULL THEN 'inserted' ELSE 'changed' END AS change
FROM s1_history a LEFT JOIN s0_history b USING (employee_id, valid_from)
WHERE b.employee_id IS NULL
   OR a.full_name IS DISTINCT FROM b.full_name OR a.department IS DISTINCT FROM b.department
   OR a.salary IS DISTINCT FROM b.salary OR a.is_active IS DISTINCT FROM b.is_active
   OR a.valid_to IS DISTINCT FROM b.valid_to"""


def views_follow_refresh(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """A view of the forward-filled log, defined before a refresh and read by its name after it.

    Only the staged log is stored; the view fills it whenever it is read.
    """
    raw = raw_log(spark, base_dir)
    store = TableStore(spark, new_workspace(spark, "views"))
    write_staged(store, staging.stage_events(raw.where(stamped_by(cutoff))))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW forward_filled_log AS {scd.forward_fill_sql(store.follow(STAGED))}")
    refresh_staged(store, raw)
    return spark.table("forward_filled_log")


VIEWS_FOLLOW_REFRESH_SQL = f"""WITH {AFTER_SQL}
SELECT employee_id, full_name, department, salary, op, event_ts, ingestion_ts FROM s1_filled"""
