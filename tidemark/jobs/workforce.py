"""Jobs on how the workforce develops: real changes, tenure, payroll cost, movement and revised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import ntz
from tidemark.jobs.common import TABLES_SQL, history_of, raw_log
from tidemark.operators import intervals, revisions
from tidemark.sources.tables import read_table

UNTIL = "2025-07-01 00:00:00"  # open versions are measured up to here

GROUP_SQL = "lower(trim(regexp_replace(department, ' +', ' ', 'g'), ' '))"


def compact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History condensed to real changes: neighbouring versions with the same values are one."""
    return intervals.compact_history(history_of(spark, base_dir))


COMPACT_HISTORY_SQL = f"""WITH {TABLES_SQL},
marked AS (
  SELECT *, coalesce((lag(valid_from) OVER w) IS NOT NULL
    AND full_name IS NOT DISTINCT FROM lag(full_name) OVER w AND department IS NOT DISTINCT FROM lag(department) OVER w
    AND salary IS NOT DISTINCT FROM lag(salary) OVER w AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w, false) AS same
  FROM history WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)),
runs AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY employee_id ORDER BY valid_from) AS run FROM marked)
SELECT employee_id, any_value(full_name) AS full_name, any_value(department) AS department, any_value(salary) AS salary,
  any_value(is_active) AS is_active, min(valid_from) AS valid_from,
  CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS valid_to, count(*) AS versions
FROM runs GROUP BY employee_id, run"""


def tenure_by_employee(spark: SparkSession, base_dir: str, until: str = UNTIL) -> DataFrame:
    """Whole seconds that each employee has been active before ``until``; deleted spans don't count."""
    return intervals.active_seconds(history_of(spark, base_dir), ntz(until))


TENURE_BY_EMPLOYEE_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, CAST(coalesce(sum(CASE WHEN is_active AND valid_from < TIMESTAMP '{UNTIL}'
  THEN epoch_us(least(coalesce(valid_to, TIMESTAMP '{UNTIL}'), TIMESTAMP '{UNTIL}')) - epoch_us(valid_from) END), 0) // 1000000 AS BIGINT) AS active_s
FROM history GROUP BY employee_id"""


def payroll_cost_by_month(spark: SparkSession, base_dir: str, until: str = UNTIL) -> DataFrame:
    """Salary cost accrued per department and month, to the microsecond, up to ``until``."""
    return intervals.cost_by_month(history_of(spark, base_dir), ntz(until))


PAYROLL_COST_BY_MONTH_SQL = f"""WITH {TABLES_SQL},
active AS (
  SELECT employee_id, {GROUP_SQL} AS department, coalesce(salary, 0) AS salary, valid_from,
    least(coalesce(valid_to, TIMESTAMP '{UNTIL}'), TIMESTAMP '{UNTIL}') AS ends
  FROM history WHERE is_active AND valid_from < TIMESTAMP '{UNTIL}'),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', valid_from)::TIMESTAMP, ends - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS m FROM active),
parts AS (
  SELECT *, epoch_us(least(ends, m + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, m)) AS us,
    epoch_us(date_trunc('year', m)::TIMESTAMP + INTERVAL 1 YEAR) - epoch_us(date_trunc('year', m)::TIMESTAMP) AS year_us FROM months)
SELECT CAST(m AS DATE) AS month, department, count(DISTINCT employee_id) AS employees,
  CAST(sum(CAST(salary AS DECIMAL(20, 2)) * CAST(us AS DECIMAL(18, 0))) AS DOUBLE) / any_value(year_us) AS cost
FROM parts GROUP BY m, department"""


def workforce_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly roll-forward of headcount per department."""
    moves = intervals.group_movement(history_of(spark, base_dir))
    return moves.select("month", "department", "joined", "returned", "moved_in", "moved_out", "departed", "closing")


WORKFORCE_MOVEMENT_SQL = f"""WITH {TABLES_SQL},
seen AS (SELECT employee_id, valid_from, {GROUP_SQL} AS d, coalesce(is_active, false) AS active FROM history),
pairs AS (
  SELECT *, lag(d) OVER w AS old, coalesce(lag(active) OVER w, false) AS was,
    coalesce(bool_or(active) OVER (PARTITION BY employee_id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
  FROM seen WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)),
moves AS (
  SELECT valid_from, d AS department, CASE WHEN ever THEN 'returned' ELSE 'joined' END AS kind, 1 AS net FROM pairs WHERE active AND NOT was
  UNION ALL SELECT valid_from, d, 'moved_in', 1 FROM pairs WHERE active AND was AND d IS DISTINCT FROM old
  UNION ALL SELECT valid_from, old, 'moved_out', -1 FROM pairs WHERE active AND was AND d IS DISTINCT FROM old
  UNION ALL SELECT valid_from, old, 'departed', -1 FROM pairs WHERE NOT active AND was),
monthly AS (
  SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, department,
    count(*) FILTER (WHERE kind = 'joined') AS joined, count(*) FILTER (WHERE kind = 'returned') AS returned,
    count(*) FILTER (WHERE kind = 'moved_in') AS moved_in, count(*) FILTER (WHERE kind = 'moved_out') AS moved_out,
    count(*) FILTER (WHERE kind = 'departed') AS departed, sum(net) AS net
  FROM moves GROUP BY ALL)
SELECT month, department, joined, returned, moved_in, moved_out, departed,
  CAST(sum(net) OVER (PARTITION BY department ORDER BY month) AS BIGINT) AS closing
FROM monthly"""


def report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each report's headcount and payroll were revised as late and corrected events were loaded."""
    return revisions.report_revisions(raw_log(spark, base_dir), read_table(spark, base_dir, "report_dates"), "report_id", "as_of_ts")


# States the answer by building every employee's history anew for each instant of knowledge.
REPORT_REVISIONS_SQL = """
WITH known AS (
  SELECT v.at AS v, e.employee_id, lower(e.op) AS op, e.salary, e.event_ts, row_number() OVER (
    PARTITION BY v.at, e.employee_id, e.event_ts ORDER BY e.ingestion_ts DESC, lower(e.op) DESC NULLS LAST,
      e.full_name DESC NULLS LAST, e.department DESC NULLS LAST, e.salary DESC NULLS LAST) AS rn
  FROM employee_events e JOIN (SELECT DISTINCT as_of_ts AS at FROM report_dates) v ON timezone('UTC', e.ingestion_ts) <= v.at
  WHERE e.employee_id IS NOT NULL AND e.event_ts IS NOT NULL),
versions AS (
  SELECT v, employee_id, op, event_ts AS valid_from,
    last_value(salary IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS salary, lead(event_ts) OVER w AS valid_to
  FROM known WHERE rn = 1 WINDOW w AS (PARTITION BY v, employee_id ORDER BY event_ts))
SELECT r.report_id, k.report_id AS known_at_report_id, count(*) AS headcount, CAST(sum(coalesce(salary, 0)) AS DECIMAL(20, 2)) AS payroll
FROM report_dates r JOIN report_dates k ON k.as_of_ts >= r.as_of_ts
JOIN versions h ON h.v = k.as_of_ts AND h.valid_from <= r.as_of_ts AND (h.valid_to > r.as_of_ts OR h.valid_to IS NULL)
WHERE h.op <> 'delete' GROUP BY ALL"""
