"""Shared inputs and parameters of the ready-made jobs, and the SQL that defines the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scd import current_state, history
from tidemark.operators.staging import stage_events
from tidemark.sources.tables import read_table, stamp

RAW = "employee_events"

# Cut-off between the "stored" and the "new" deliveries in the incremental
# jobs: rows stamped at or before it were loaded by earlier runs.
CUTOFF = "2025-04-01 00:00:00"


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW)


def stamped_by(at: str) -> Column:
    """Rows whose load stamp is at or before UTC time ``at``."""
    return F.col("ingestion_ts") <= stamp(at)


def stamped() -> Column:
    return F.col("ingestion_ts").isNotNull()


def staged_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_events(raw_log(spark, base_dir))


def history_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return history(staged_full(spark, base_dir))


def current_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_state(staged_full(spark, base_dir))


def tables_sql(source: str, p: str = "") -> str:
    """DuckDB common table expressions ``<p>staged``, ``<p>history`` and ``<p>current_state``
    defined over the raw relation ``source``.  They state the semantics the
    Spark operators implement: latest delivery wins whole (ties by op, then each
    attribute, descending, NULLs last), attributes forward-filled, one version
    per event, soft deletes.
    """
    return f"""{p}norm AS (
  SELECT employee_id, full_name, department, salary, lower(op) AS op, event_ts,
         timezone('UTC', ingestion_ts) AS ingestion_ts
  FROM {source}
  WHERE employee_id IS NOT NULL AND event_ts IS NOT NULL),
{p}staged AS (
  SELECT employee_id, full_name, department, salary, op, event_ts, ingestion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, event_ts
      ORDER BY ingestion_ts DESC NULLS LAST, op DESC NULLS LAST, full_name DESC NULLS LAST,
               department DESC NULLS LAST, salary DESC NULLS LAST) AS rn
    FROM {p}norm) WHERE rn = 1),
{p}filled AS (
  SELECT employee_id, op, event_ts, ingestion_ts,
    last_value(full_name IGNORE NULLS) OVER w AS full_name,
    last_value(department IGNORE NULLS) OVER w AS department,
    last_value(salary IGNORE NULLS) OVER w AS salary
  FROM {p}staged
  WINDOW w AS (PARTITION BY employee_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
{p}history AS (
  SELECT employee_id, full_name, department, salary, op <> 'delete' AS is_active, event_ts AS valid_from,
    lead(event_ts) OVER (PARTITION BY employee_id ORDER BY event_ts) AS valid_to,
    max(ingestion_ts) OVER (PARTITION BY employee_id) AS last_ingestion_ts
  FROM {p}filled),
{p}current_state AS (
  SELECT employee_id, full_name, department, salary, valid_from AS effective_as_of, is_active, last_ingestion_ts
  FROM {p}history WHERE valid_to IS NULL)"""


TABLES_SQL = tables_sql("employee_events")
CUTOFF_SQL = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
# S0: the tables as stored before the cut-off; S1: every stamped row.
BEFORE_SQL = tables_sql(f"(SELECT * FROM employee_events WHERE ingestion_ts <= {CUTOFF_SQL})", "s0_")
AFTER_SQL = tables_sql("(SELECT * FROM employee_events WHERE ingestion_ts IS NOT NULL)", "s1_")
