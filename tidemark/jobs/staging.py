"""Jobs over the staged log: normalising, deduplicating, auditing and loading deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import AFTER_SQL, BEFORE_SQL, CUTOFF, TABLES_SQL, raw_log, staged_full, stamped_by
from tidemark.operators import incremental, quality, staging
from tidemark.plans.refresh import REJECTED, refresh_staged, write_staged
from tidemark.plans.store import TableStore
from tidemark.plans.workspace import new_workspace


def normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log in staged types: op lower-cased (not trimmed), stamps as zoneless UTC; every row kept."""
    return staging.normalize_events(raw_log(spark, base_dir))


NORMALIZE_EVENTS_SQL = """
SELECT employee_id, full_name, department, salary, lower(op) AS op, event_ts,
       timezone('UTC', ingestion_ts) AS ingestion_ts
FROM employee_events"""


def stage_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the staged log: one row per (employee, event time), latest delivery winning whole.

    Rows without an employee or event time are stored beside it, with the reason.
    """
    store, raw = TableStore(spark, new_workspace(spark, "stage")), raw_log(spark, base_dir)
    store.write(REJECTED, staging.rejected_rows(raw))
    return write_staged(store, staging.stage_events(raw))


STAGE_FULL_SQL = f"WITH {TABLES_SQL} SELECT * FROM staged"


def superseded_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that lost deduplication (redeliveries, repeats, tie losers), with multiplicity."""
    return staging.superseded_events(raw_log(spark, base_dir))


SUPERSEDED_EVENTS_SQL = """
WITH norm AS (
  SELECT employee_id, full_name, department, salary, lower(op) AS op, event_ts,
         timezone('UTC', ingestion_ts) AS ingestion_ts
  FROM employee_events WHERE employee_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT employee_id, full_name, department, salary, op, event_ts, ingestion_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, event_ts
    ORDER BY ingestion_ts DESC NULLS LAST, op DESC NULLS LAST, full_name DESC NULLS LAST,
             department DESC NULLS LAST, salary DESC NULLS LAST) AS rn
  FROM norm) WHERE rn > 1"""


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged log's greatest ingestion stamp (one row; NULL when there is none)."""
    return staging.high_water_mark(staged_full(spark, base_dir))


HIGH_WATER_MARK_SQL = f"WITH {TABLES_SQL} SELECT max(ingestion_ts) AS high_water_mark FROM staged"


def key_high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's greatest ingestion stamp in the staged log: the marts' progress markers."""
    return incremental.key_high_water_marks(staged_full(spark, base_dir))


KEY_HIGH_WATER_MARKS_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, max(ingestion_ts) AS max_ingestion_ts FROM staged GROUP BY employee_id"""


def filter_new_events(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Raw rows loaded after the high-water mark of a staged log built from loads up to ``cutoff``."""
    raw = raw_log(spark, base_dir)
    stored = staging.stage_events(raw.where(stamped_by(cutoff)))
    return staging.filter_new_events(staging.normalize_events(raw), stored)


FILTER_NEW_EVENTS_SQL = f"""WITH {BEFORE_SQL}
SELECT employee_id, full_name, department, salary, lower(op) AS op, event_ts,
       timezone('UTC', ingestion_ts) AS ingestion_ts
FROM employee_events
WHERE timezone('UTC', ingestion_ts) > coalesce((SELECT max(ingestion_ts) FROM s0_staged), TIMESTAMP '0001-01-01')"""


def stage_incremental(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Merge loads after ``cutoff`` into a stored staged log of the loads before it.

    The stored log is written first; the refresh reads it back, stages only the
    newer rows and commits the merged log as a new version.
    """
    raw = raw_log(spark, base_dir)
    store = TableStore(spark, new_workspace(spark, "stage-incremental"))
    write_staged(store, staging.stage_events(raw.where(stamped_by(cutoff))))
    return refresh_staged(store, raw)


STAGE_INCREMENTAL_SQL = f"WITH {AFTER_SQL} SELECT * FROM s1_staged"


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged events loaded after a later event of the same employee had already been loaded."""
    return quality.late_arrivals(staged_full(spark, base_dir))


LATE_ARRIVALS_SQL = f"""WITH {TABLES_SQL},
loads AS (SELECT employee_id, ingestion_ts, max(event_ts) AS load_max
          FROM staged WHERE ingestion_ts IS NOT NULL GROUP BY ALL),
earlier AS (SELECT employee_id, ingestion_ts,
  max(load_max) OVER (PARTITION BY employee_id ORDER BY ingestion_ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max FROM loads)
SELECT s.employee_id, s.event_ts, s.ingestion_ts,
  CAST(trunc((epoch_us(s.ingestion_ts) - epoch_us(s.event_ts)) / 1000000) AS BIGINT) AS lateness_s
FROM staged s JOIN earlier e USING (employee_id, ingestion_ts)
WHERE s.event_ts < e.earlier_max"""
