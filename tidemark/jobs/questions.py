"""Questions asked of current state and history: lookups, snapshots, rankings and change trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz
from tidemark.jobs.common import TABLES_SQL, current_of, history_of, staged_full
from tidemark.operators import scd, temporal
from tidemark.plans.workspace import stored_once
from tidemark.sources.tables import read_table

TEST_ACCOUNT = 1000  # the employee most lookups are about
TEST_ACCOUNT_NAME = "Loadtest Account"
YEAR_END = "2024-12-31 23:59:59"
EARLY_2024 = "2024-01-12 15:00:00"

OUT = ["employee_id", "full_name", "department", "salary"]


def current_lookup(spark: SparkSession, base_dir: str, key: int = TEST_ACCOUNT) -> DataFrame:
    """Current values of one employee while active; no row if deleted or unknown."""
    return temporal.current_lookup(current_of(spark, base_dir), key)


CURRENT_LOOKUP_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary FROM current_state WHERE employee_id = 1000 AND is_active"""


def current_lookup_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per key-lookup request whose employee is currently active."""
    requests = read_table(spark, base_dir, "key_lookups").select("lookup_id", "employee_id")
    active = temporal.active_entities(current_of(spark, base_dir))
    return requests.join(active, "employee_id", "inner").select("lookup_id", *OUT)


CURRENT_LOOKUP_BATCH_SQL = f"""WITH {TABLES_SQL}
SELECT k.lookup_id, c.employee_id, c.full_name, c.department, c.salary
FROM key_lookups k JOIN current_state c ON k.employee_id = c.employee_id WHERE c.is_active"""


def active_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active employee with current values."""
    return temporal.active_entities(current_of(spark, base_dir))


ACTIVE_ENTITIES_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary FROM current_state WHERE is_active"""


def deleted_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee whose latest event is a delete, with the values carried on it."""
    return temporal.deleted_entities(current_of(spark, base_dir))


DELETED_ENTITIES_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary, effective_as_of FROM current_state WHERE NOT is_active"""


def top_active_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active employee with the highest current salary (NULLs last, then lowest id)."""
    return temporal.top_active(current_of(spark, base_dir), "salary", 1)


TOP_ACTIVE_SALARY_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary FROM current_state WHERE is_active
ORDER BY salary DESC NULLS LAST, employee_id LIMIT 1"""


def top_k_active_salary(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` best-paid active employees with their rank."""
    return temporal.top_active(current_of(spark, base_dir), "salary", k, rank="rank")


TOP_K_ACTIVE_SALARY_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary,
  CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS rank
FROM current_state WHERE is_active
ORDER BY salary DESC NULLS LAST, employee_id LIMIT 100"""


def _named(spark: SparkSession, base_dir: str, names: DataFrame) -> DataFrame:
    return temporal.keys_with_name(current_of(spark, base_dir), names, "full_name")


def _trails(spark: SparkSession, base_dir: str, keys: DataFrame) -> DataFrame:
    """History of the given employees with each version's previous salary.

    The staged log is restricted to them before anything is ordered, and stored:
    the scan reads its rows more than once, and the whole log is deduplicated only once.
    """
    events = staged_full(spark, base_dir).join(keys.select("employee_id").distinct(), "employee_id", "left_semi")
    trail = temporal.with_previous(stored_once(events, "trails"), "salary")
    return trail.select(*OUT, "valid_from", "valid_to", "previous_salary")


def change_trail_by_name(spark: SparkSession, base_dir: str, name: str = TEST_ACCOUNT_NAME) -> DataFrame:
    """Every version of the employees currently named ``name``, with each version's previous salary."""
    names = spark.createDataFrame([(name,)], "full_name string")
    keys = _named(spark, base_dir, names)
    trail = _trails(spark, base_dir, keys)
    return trail.orderBy("valid_from", "employee_id")


_TRAIL_SQL = """
trail AS (
  SELECT employee_id, full_name, department, salary, valid_from, valid_to,
    lag(salary) OVER (PARTITION BY employee_id ORDER BY valid_from) AS previous_salary
  FROM history)"""

CHANGE_TRAIL_BY_NAME_SQL = f"""WITH {TABLES_SQL}, {_TRAIL_SQL}
SELECT * FROM trail WHERE employee_id IN (SELECT employee_id FROM current_state WHERE full_name = 'Loadtest Account')
ORDER BY valid_from, employee_id"""


def change_trail_by_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change trails for every distinct name in the name-lookup requests."""
    keys = _named(spark, base_dir, read_table(spark, base_dir, "name_lookups"))
    trail = _trails(spark, base_dir, keys)
    return keys.join(trail, "employee_id", "inner").select("requested_name", *trail.columns)


CHANGE_TRAIL_BY_NAMES_SQL = f"""WITH {TABLES_SQL}, {_TRAIL_SQL},
req AS (SELECT DISTINCT full_name AS requested_name FROM name_lookups WHERE full_name IS NOT NULL)
SELECT req.requested_name, trail.* FROM req
JOIN current_state c ON c.full_name = req.requested_name
JOIN trail ON trail.employee_id = c.employee_id"""


def change_trail_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change trails for every employee named in the key-lookup requests."""
    keys = read_table(spark, base_dir, "key_lookups").where(F.col("employee_id").isNotNull())
    return _trails(spark, base_dir, keys)


CHANGE_TRAIL_BY_KEY_SQL = f"""WITH {TABLES_SQL}, {_TRAIL_SQL}
SELECT * FROM trail WHERE employee_id IN (SELECT employee_id FROM key_lookups WHERE employee_id IS NOT NULL)"""


def salary_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version whose salary differs (NULL-safely) from the employee's previous version."""
    return temporal.value_changes(history_of(spark, base_dir), "salary")


SALARY_CHANGES_SQL = f"""WITH {TABLES_SQL},
v AS (SELECT employee_id, valid_from, salary,
  lag(salary) OVER (PARTITION BY employee_id ORDER BY valid_from) AS previous_salary,
  row_number() OVER (PARTITION BY employee_id ORDER BY valid_from) AS n FROM history)
SELECT employee_id, valid_from, previous_salary, salary FROM v
WHERE n > 1 AND salary IS DISTINCT FROM previous_salary"""


def _state_at(spark: SparkSession, base_dir: str, at: str, key: int | None = None) -> DataFrame:
    """Current state as of ``at``: events up to then decide it, so no history is built."""
    known = staged_full(spark, base_dir).where(F.col("event_ts") <= ntz(at))
    return scd.current_state(known if key is None else known.where(F.col("employee_id") == key))


def snapshot_as_of(spark: SparkSession, base_dir: str, at: str = YEAR_END) -> DataFrame:
    """Who was active at instant ``at``, and with what values then."""
    return _state_at(spark, base_dir, at).where("is_active").select(*OUT)


SNAPSHOT_AS_OF_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary FROM history
WHERE valid_from <= TIMESTAMP '2024-12-31 23:59:59'
  AND (valid_to > TIMESTAMP '2024-12-31 23:59:59' OR valid_to IS NULL) AND is_active"""


def state_as_of_all_keys(spark: SparkSession, base_dir: str, at: str = YEAR_END) -> DataFrame:
    """Every employee's version at ``at``, deleted ones included, with the activity flag."""
    return _state_at(spark, base_dir, at).select(*OUT, "is_active")


STATE_AS_OF_ALL_KEYS_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary, is_active FROM history
WHERE valid_from <= TIMESTAMP '2024-12-31 23:59:59'
  AND (valid_to > TIMESTAMP '2024-12-31 23:59:59' OR valid_to IS NULL)"""


def snapshot_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active employees and their values at every reporting instant."""
    reports = read_table(spark, base_dir, "report_dates")
    snaps = temporal.snapshots_at(history_of(spark, base_dir), reports, "as_of_ts", ["report_id"])
    return snaps.where(F.col("is_active")).select("report_id", *OUT)


SNAPSHOT_SERIES_SQL = f"""WITH {TABLES_SQL}
SELECT r.report_id, h.employee_id, h.full_name, h.department, h.salary
FROM report_dates r JOIN history h
  ON h.valid_from <= r.as_of_ts AND (h.valid_to > r.as_of_ts OR h.valid_to IS NULL)
WHERE h.is_active"""


def first_version_by_name(spark: SparkSession, base_dir: str, name: str = TEST_ACCOUNT_NAME) -> DataFrame:
    """The first recorded values of each employee currently named ``name``."""
    names = spark.createDataFrame([(name,)], "full_name string")
    return temporal.first_versions(staged_full(spark, base_dir), _named(spark, base_dir, names), order="event_ts")


_FIRST_SQL = """
first AS (SELECT employee_id, full_name, department, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY valid_from) AS n FROM history) WHERE n = 1)"""

FIRST_VERSION_BY_NAME_SQL = f"""WITH {TABLES_SQL}, {_FIRST_SQL}
SELECT * FROM first WHERE employee_id IN (SELECT employee_id FROM current_state WHERE full_name = 'Loadtest Account')"""


def first_version_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First recorded values for each name-lookup request, one row per matching employee."""
    requests = read_table(spark, base_dir, "name_lookups").where(F.col("full_name").isNotNull())
    current = current_of(spark, base_dir)
    matched = requests.select("lookup_id", F.col("full_name").alias("_req")).join(
        current.select("employee_id", "full_name"), F.col("_req") == F.col("full_name"), "inner"
    ).select("lookup_id", "employee_id")
    first = temporal.first_versions(staged_full(spark, base_dir), matched, order="event_ts")
    return matched.join(first, "employee_id", "inner").select("lookup_id", *OUT)


FIRST_VERSION_BATCH_SQL = f"""WITH {TABLES_SQL}, {_FIRST_SQL}
SELECT n.lookup_id, f.employee_id, f.full_name, f.department, f.salary
FROM name_lookups n JOIN current_state c ON c.full_name = n.full_name
JOIN first f ON f.employee_id = c.employee_id"""


def lookup_as_of(spark: SparkSession, base_dir: str, key: int = TEST_ACCOUNT, at: str = EARLY_2024) -> DataFrame:
    """One employee's values at ``at``, even if deleted then."""
    return _state_at(spark, base_dir, at, key).select(*OUT)


LOOKUP_AS_OF_SQL = f"""WITH {TABLES_SQL}
SELECT employee_id, full_name, department, salary FROM history
WHERE employee_id = 1000 AND valid_from <= TIMESTAMP '2024-01-12 15:00:00'
  AND (valid_to > TIMESTAMP '2024-01-12 15:00:00' OR valid_to IS NULL)"""


def lookup_as_of_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key-lookup request's employee version at the request's instant, deleted or not."""
    requests = read_table(spark, base_dir, "key_lookups")
    joined = temporal.as_of_join(history_of(spark, base_dir), requests, "as_of_ts", ["lookup_id"])
    return joined.select("lookup_id", "employee_id", "as_of_ts", "full_name", "department", "salary", "is_active")


LOOKUP_AS_OF_BATCH_SQL = f"""WITH {TABLES_SQL}
SELECT k.lookup_id, k.employee_id, k.as_of_ts, h.full_name, h.department, h.salary, h.is_active
FROM key_lookups k JOIN history h ON h.employee_id = k.employee_id
  AND h.valid_from <= k.as_of_ts AND (h.valid_to > k.as_of_ts OR h.valid_to IS NULL)"""


def department_headcount_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active headcount and payroll per department at every reporting instant.

    Event rows spell departments with stray case and spacing; they are matched
    to the canonical department list by a normalised name key, and the list's
    division is attached.  Spellings matching no listed department are kept
    under their own name with a NULL division.
    """
    reports = read_table(spark, base_dir, "report_dates")
    snaps = temporal.snapshots_at(history_of(spark, base_dir), reports, "as_of_ts", ["report_id"])
    departments = read_table(spark, base_dir, "departments")
    return temporal.headcount_by_group(snaps, departments, ["report_id"], "salary", "department", ["division"])


DEPARTMENT_HEADCOUNT_SERIES_SQL = f"""WITH {TABLES_SQL},
snap AS (
  SELECT r.report_id, h.department, h.salary FROM report_dates r JOIN history h
    ON h.valid_from <= r.as_of_ts AND (h.valid_to > r.as_of_ts OR h.valid_to IS NULL)
  WHERE h.is_active),
g AS (
  SELECT report_id, lower(regexp_replace(regexp_replace(department, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS k,
    min(department) AS spelling, count(*) AS headcount, sum(salary) AS payroll
  FROM snap GROUP BY ALL),
d AS (
  SELECT lower(regexp_replace(regexp_replace(department, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS k, department, division
  FROM departments)
SELECT g.report_id, coalesce(d.department, g.spelling) AS department, d.division, g.headcount, g.payroll
FROM g LEFT JOIN d ON g.k = d.k"""


def department_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version whose department differs (NULL-safely) from the employee's previous version: the moves."""
    return temporal.value_changes(history_of(spark, base_dir), "department")


DEPARTMENT_CHANGES_SQL = f"""WITH {TABLES_SQL},
v AS (SELECT employee_id, valid_from, department,
  lag(department) OVER (PARTITION BY employee_id ORDER BY valid_from) AS previous_department,
  row_number() OVER (PARTITION BY employee_id ORDER BY valid_from) AS n FROM history)
SELECT employee_id, valid_from, previous_department, department FROM v
WHERE n > 1 AND department IS DISTINCT FROM previous_department"""
