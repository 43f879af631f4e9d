"""Data-quality jobs: each returns the violating rows, so an empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import TABLES_SQL, current_of, history_of, raw_log
from tidemark.operators import quality
from tidemark.operators.quality import Check
from tidemark.plans.refresh import build_all_tables
from tidemark.plans.store import TableStore
from tidemark.plans.workspace import new_workspace
from tidemark.spec import EMPLOYEE_SPEC

# The checks declared on the built tables.
DECLARED = {
    "staged_log": [Check("employee_id", "not_null"), Check("op", "not_null"), Check("op", "accepted_values", EMPLOYEE_SPEC.accepted_ops), Check("event_ts", "not_null")],
    "current_state": [Check("employee_id", "not_null"), Check("employee_id", "unique"), Check("is_active", "not_null"), Check("effective_as_of", "not_null")],
    "history": [Check("employee_id", "not_null"), Check("valid_from", "not_null")],
}


def check_not_null_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows missing an employee_id, op or event_ts: one row per missing column."""
    return quality.check_not_null(raw_log(spark, base_dir), ["employee_id", "op", "event_ts"])


CHECK_NOT_NULL_RAW_SQL = """
SELECT *, 'employee_id' AS failed_column FROM employee_events WHERE employee_id IS NULL
UNION ALL SELECT *, 'op' FROM employee_events WHERE op IS NULL
UNION ALL SELECT *, 'event_ts' FROM employee_events WHERE event_ts IS NULL"""


def check_unique_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event identities (employee_id, event_ts) carried by more than one raw row."""
    return quality.check_unique(raw_log(spark, base_dir), ["employee_id", "event_ts"])


CHECK_UNIQUE_EVENTS_SQL = """
SELECT employee_id, event_ts, count(*) AS n FROM employee_events
WHERE employee_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY employee_id, event_ts HAVING count(*) > 1"""


def check_accepted_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose op, lower-cased but not trimmed, is not create, update or delete."""
    return quality.check_accepted_values(raw_log(spark, base_dir), "op", EMPLOYEE_SPEC.accepted_ops)


CHECK_ACCEPTED_OPS_SQL = """
SELECT * FROM employee_events WHERE op IS NOT NULL AND lower(op) NOT IN ('create', 'update', 'delete')"""


def check_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timeline problems of the history table: duplicates, open versions, gaps, overlaps, empty intervals."""
    return quality.check_history_intervals(history_of(spark, base_dir))


CHECK_HISTORY_INTERVALS_SQL = f"""WITH {TABLES_SQL},
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS next_from FROM history)
SELECT employee_id, 'duplicate_version' AS problem FROM history GROUP BY employee_id, valid_from HAVING count(*) > 1
UNION SELECT employee_id, 'open_versions' FROM history GROUP BY employee_id HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1
UNION SELECT employee_id, 'gap_or_overlap' FROM v WHERE next_from IS NOT NULL AND valid_to IS DISTINCT FROM next_from
UNION SELECT employee_id, 'empty_interval' FROM history WHERE valid_to <= valid_from"""


def check_current_matches_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose current row disagrees with their open history version."""
    return quality.check_current_matches_history(current_of(spark, base_dir), history_of(spark, base_dir))


CHECK_CURRENT_MATCHES_HISTORY_SQL = f"""WITH {TABLES_SQL},
o AS (SELECT * FROM history WHERE valid_to IS NULL)
SELECT coalesce(c.employee_id, o.employee_id) AS employee_id,
  CASE WHEN c.employee_id IS NULL THEN 'missing_current'
       WHEN o.employee_id IS NULL THEN 'missing_open_version' ELSE 'mismatch' END AS problem
FROM current_state c FULL JOIN o ON c.employee_id = o.employee_id
WHERE c.employee_id IS NULL OR o.employee_id IS NULL
   OR c.full_name IS DISTINCT FROM o.full_name OR c.department IS DISTINCT FROM o.department
   OR c.salary IS DISTINCT FROM o.salary OR c.is_active IS DISTINCT FROM o.is_active
   OR c.effective_as_of IS DISTINCT FROM o.valid_from"""


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: rows delivered, rejected, kept, superseded by other deliveries, and late."""
    return quality.load_audit(raw_log(spark, base_dir))


LOAD_AUDIT_SQL = f"""WITH {TABLES_SQL},
r AS (
  SELECT timezone('UTC', ingestion_ts) AS ingestion_ts, count(*) AS raw_rows,
    count(*) FILTER (WHERE employee_id IS NULL OR event_ts IS NULL) AS rejected_rows
  FROM employee_events GROUP BY 1),
k AS (SELECT ingestion_ts, count(*) AS kept_rows FROM staged GROUP BY 1),
loads AS (SELECT employee_id, ingestion_ts, max(event_ts) AS load_max
          FROM staged WHERE ingestion_ts IS NOT NULL GROUP BY ALL),
earlier AS (SELECT employee_id, ingestion_ts,
  max(load_max) OVER (PARTITION BY employee_id ORDER BY ingestion_ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max FROM loads),
l AS (SELECT s.ingestion_ts, count(*) AS late_rows
      FROM staged s JOIN earlier e USING (employee_id, ingestion_ts)
      WHERE s.event_ts < e.earlier_max GROUP BY 1)
SELECT r.ingestion_ts, r.raw_rows, r.rejected_rows, coalesce(k.kept_rows, 0) AS kept_rows,
  r.raw_rows - r.rejected_rows - coalesce(k.kept_rows, 0) AS superseded_rows,
  coalesce(l.late_rows, 0) AS late_rows
FROM r LEFT JOIN k ON r.ingestion_ts IS NOT DISTINCT FROM k.ingestion_ts
LEFT JOIN l ON r.ingestion_ts IS NOT DISTINCT FROM l.ingestion_ts"""


def build_and_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build all three tables, run every check declared on them and report each one's failures.

    Failures don't stop the job; each table is read once for all its checks.
    """
    built = build_all_tables(TableStore(spark, new_workspace(spark, "build-and-test")), raw_log(spark, base_dir))
    reports = [
        quality.count_failures(df, DECLARED[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in (("staged_log", built.staged), ("current_state", built.current), ("history", built.history))
    ]
    return reports[0].union(reports[1]).union(reports[2])


BUILD_AND_TEST_SQL = f"""WITH {TABLES_SQL}
SELECT 'staged_log' AS table_name, 'employee_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE employee_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'staged_log', 'op', 'not_null', count(*) FILTER (WHERE op IS NULL) FROM staged
UNION ALL SELECT 'staged_log', 'op', 'accepted_values', count(*) FILTER (WHERE op NOT IN ('create', 'update', 'delete')) FROM staged
UNION ALL SELECT 'staged_log', 'event_ts', 'not_null', count(*) FILTER (WHERE event_ts IS NULL) FROM staged
UNION ALL SELECT 'current_state', 'employee_id', 'not_null', count(*) FILTER (WHERE employee_id IS NULL) FROM current_state
UNION ALL SELECT 'current_state', 'employee_id', 'unique', count(*) - count(DISTINCT employee_id) FROM current_state
UNION ALL SELECT 'current_state', 'is_active', 'not_null', count(*) FILTER (WHERE is_active IS NULL) FROM current_state
UNION ALL SELECT 'current_state', 'effective_as_of', 'not_null', count(*) FILTER (WHERE effective_as_of IS NULL) FROM current_state
UNION ALL SELECT 'history', 'employee_id', 'not_null', count(*) FILTER (WHERE employee_id IS NULL) FROM history
UNION ALL SELECT 'history', 'valid_from', 'not_null', count(*) FILTER (WHERE valid_from IS NULL) FROM history"""
