"""Loading jobs: typed parsing of text exports, appends to the raw log, and schema changes at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs.common import TABLES_SQL, raw_log, tables_sql
from tidemark.operators import scd, staging
from tidemark.operators.merge import sync_schema, upsert
from tidemark.sources.legacy import load_legacy_export as parse_export
from tidemark.sources.tables import append_events, create_raw_table, read_table, stamp
from tidemark.plans import buckets
from tidemark.plans.refresh import HISTORY, build_all_tables, write_current, write_history, write_staged
from tidemark.plans.store import TableSets, TableStore
from tidemark.plans.workspace import new_workspace
from tidemark.spec import EMPLOYEE_SPEC

EXPORT_STAMP = "2025-07-15 00:00:00"  # load stamp given to the legacy export (UTC)

# The source's later schema: full_name dropped, salary widened, work_location added.
V2_SPEC = EMPLOYEE_SPEC.with_attributes(["department", "salary", "work_location"])
V2_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(12, 2)),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("ingestion_ts", T.TimestampNTZType()),
        T.StructField("work_location", T.StringType()),
    ]
)


def load_legacy_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid rows of the untyped legacy export, parsed to declared types.

    Invalid rows are stored as the ``quarantine`` table, each with its failing column.
    """
    valid, invalid = parse_export(read_table(spark, base_dir, "legacy_export"))
    TableStore(spark, new_workspace(spark, "legacy-export")).write("quarantine", invalid)
    return valid


LOAD_LEGACY_EXPORT_SQL = """
WITH p AS (
  SELECT
    CASE WHEN regexp_full_match(trim(employee_id), '-?[0-9]+') THEN TRY_CAST(trim(employee_id) AS BIGINT) END AS employee_id,
    full_name, department, salary AS salary_text,
    CASE WHEN regexp_full_match(trim(salary), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(trim(salary) AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) END AS salary,
    lower(op) AS op,
    CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(replace(event_ts, 'T', ' ') AS TIMESTAMP) END AS event_ts
  FROM legacy_export)
SELECT employee_id, full_name, department, salary, op, event_ts FROM p
WHERE employee_id IS NOT NULL AND event_ts IS NOT NULL AND (salary_text IS NULL OR salary IS NOT NULL)"""


def append_raw_batch(spark: SparkSession, base_dir: str, at: str = EXPORT_STAMP) -> DataFrame:
    """Append the valid legacy rows to a raw log holding employee_events, as one delivery stamped ``at``.

    The raw log lives in a fresh workspace: it is created, seeded with the
    existing log as it stands, and then only ever appended to.
    """
    path = f"{new_workspace(spark, 'raw-log')}/employee_events"
    append_events(spark, path, raw_log(spark, base_dir), F.col("ingestion_ts"))
    valid, _ = parse_export(read_table(spark, base_dir, "legacy_export"))
    return append_events(spark, path, valid, stamp(at))


APPEND_RAW_BATCH_SQL = f"""
SELECT * FROM employee_events
UNION ALL
SELECT employee_id, full_name, department, salary, op, event_ts, TIMESTAMPTZ '2025-07-15 00:00:00+00' AS ingestion_ts
FROM ({LOAD_LEGACY_EXPORT_SQL})"""


def _v2_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged log after merging the later-schema deliveries, in the later schema."""
    staged = staging.stage_events(raw_log(spark, base_dir))
    aligned = sync_schema(staged, V2_STAGED_SCHEMA)
    v2 = staging.normalize_events(read_table(spark, base_dir, "employee_events_v2"), V2_SPEC)
    new = staging.filter_new_events(v2, staged).where(staging.has_identity(V2_SPEC))
    return upsert(aligned, staging.dedup_events(new, V2_SPEC).select(*V2_STAGED_SCHEMA.fieldNames()), V2_SPEC.identity)


def sync_schema_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the later-schema deliveries into the staged log, following the new column set, and store it."""
    return write_staged(TableStore(spark, new_workspace(spark, "schema-sync")), _v2_staged(spark, base_dir), V2_SPEC).select(*V2_STAGED_SCHEMA.fieldNames())


SYNC_SCHEMA_BATCH_SQL = f"""WITH {TABLES_SQL},
v2 AS (
  SELECT employee_id, department, salary, lower(op) AS op, event_ts, timezone('UTC', ingestion_ts) AS ingestion_ts, work_location
  FROM employee_events_v2
  WHERE employee_id IS NOT NULL AND event_ts IS NOT NULL
    AND timezone('UTC', ingestion_ts) > coalesce((SELECT max(ingestion_ts) FROM staged), TIMESTAMP '0001-01-01')),
v2_staged AS (
  SELECT employee_id, department, salary, op, event_ts, ingestion_ts, work_location FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, event_ts
      ORDER BY ingestion_ts DESC NULLS LAST, op DESC NULLS LAST, department DESC NULLS LAST,
               salary DESC NULLS LAST, work_location DESC NULLS LAST) AS rn FROM v2) WHERE rn = 1)
SELECT employee_id, department, CAST(salary AS DECIMAL(12, 2)) AS salary, op, event_ts, ingestion_ts,
       CAST(NULL AS VARCHAR) AS work_location
FROM staged s WHERE NOT EXISTS (
  SELECT 1 FROM v2_staged v WHERE v.employee_id = s.employee_id AND v.event_ts = s.event_ts)
UNION ALL SELECT * FROM v2_staged"""


def marts_after_schema_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both marts rebuilt and stored on the staged log after the source dropped full_name and added work_location.

    Attributes now are department, salary (widened) and work_location; each is
    forward-filled along the timeline exactly as before, so the old log's
    department and salary carry into the new deliveries until they change.
    Returns history.
    """
    store = TableStore(spark, new_workspace(spark, "schema-change"))
    staged = write_staged(store, _v2_staged(spark, base_dir), V2_SPEC)
    write_current(store, scd.current_state(staged, V2_SPEC), V2_SPEC)
    return write_history(store, scd.history(staged, V2_SPEC), V2_SPEC)


def refresh_across_schema_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh stored tables with loads in the later schema; returns current state in the new columns.

    Only buckets with new rows are rewritten, and in them only employees with new
    rows are recomputed.  All others keep their stored values, read in the new schema.
    """
    store = buckets.BucketStore(spark, new_workspace(spark, "schema-refresh"))
    buckets.build_all(store, raw_log(spark, base_dir))
    return buckets.refresh_all(store, read_table(spark, base_dir, "employee_events_v2"), V2_SPEC).current


REFRESH_ACROSS_SCHEMA_CHANGE_SQL = f"""WITH merged AS ({SYNC_SCHEMA_BATCH_SQL}),
latest AS (
  SELECT *, max(ingestion_ts) OVER (PARTITION BY employee_id) AS last_ingestion_ts,
    last_value(department IGNORE NULLS) OVER w AS d, last_value(salary IGNORE NULLS) OVER w AS s, last_value(work_location IGNORE NULLS) OVER w AS l,
    lead(event_ts) OVER (PARTITION BY employee_id ORDER BY event_ts) AS later
  FROM merged WINDOW w AS (PARTITION BY employee_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT employee_id, d AS department, s AS salary, l AS work_location, event_ts AS effective_as_of, op <> 'delete' AS is_active, last_ingestion_ts
FROM latest WHERE later IS NULL"""


def reload_from_export(spark: SparkSession, base_dir: str, at: str = EXPORT_STAMP) -> DataFrame:
    """Reset the raw log, load the legacy export into it as its only delivery, and rebuild every table; returns history.

    The new log and tables are written beside the old ones and replace them all at
    once, so a run that stops part way leaves the old ones in force, and a second
    run gives the same tables.  Invalid rows are stored with their failing column.
    """
    sets = TableSets(spark, new_workspace(spark, "reload"))

    def build(store: TableStore, rows: DataFrame, stamps: F.Column) -> None:
        log = f"{store.root}/employee_events"
        create_raw_table(spark, log)
        build_all_tables(store, append_events(spark, log, rows, stamps))

    def reload(store: TableStore) -> None:
        valid, invalid = parse_export(read_table(spark, base_dir, "legacy_export"))
        store.write("quarantine", invalid)
        build(store, valid, stamp(at))

    sets.replace(lambda store: build(store, raw_log(spark, base_dir), F.col("ingestion_ts")))
    sets.replace(reload)
    return sets.current().read(HISTORY)


RELOAD_FROM_EXPORT_SQL = f"""WITH {tables_sql(f"(SELECT *, TIMESTAMPTZ '2025-07-15 00:00:00+00' AS ingestion_ts FROM ({LOAD_LEGACY_EXPORT_SQL}))")}
SELECT * FROM history"""
