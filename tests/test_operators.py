"""Operators not covered elsewhere: snapshots against a range join, column upserts, CSV loading."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tidemark.jobs.common import raw_log
from tidemark.functions.columns import valid_at
from tidemark.operators import  scd, staging, temporal
from tidemark.sources.tables import read_table
from tidemark.spec import RAW_EMPLOYEE_SCHEMA
from tidemark.sources.tables import load_csv


def test_snapshots_equal_a_range_join(spark):
    base = data_dir("sf0.001")
    hist = scd.history(staging.stage_events(raw_log(spark, base)))
    reports = read_table(spark, base, "report_dates")
    got = temporal.snapshots_at(hist, reports, "as_of_ts", ["report_id"])
    compared = hist.join(reports.select("report_id", "as_of_ts"), valid_at(F.col("as_of_ts")))
    assert got.count() > 0
    assert rows_of(got.collect()) == rows_of(compared.select(*got.columns).collect())
    assert temporal.snapshots_at(hist, reports.limit(0), "as_of_ts", ["report_id"]).count() == 0


def test_load_csv_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # A made-up two-row delivery.
    with open(f"{folder}/log.csv", "w") as f:
        f.write("employee_id,full_name,department,salary,op,event_ts,ingestion_ts\n")
        f.write("101,Pat Doe,Engineering,75000.50,create,2024-01-10 09:00:00,2024-02-01T00:00:00Z\n")
        f.write("102,,Sales,,update,2024-01-12 10:00:00,\n")
    df = load_csv(spark, f"{folder}/log.csv", RAW_EMPLOYEE_SCHEMA)
    rows = sorted(df.collect(), key=lambda r: r.employee_id)
    assert rows[0].salary == Decimal("75000.50") and rows[0].event_ts == dt.datetime(2024, 1, 10, 9)
    assert rows[1].full_name is None and rows[1].salary is None and rows[1].ingestion_ts is None
    staged = staging.stage_events(df)
    assert staged.where(F.col("ingestion_ts").isNotNull()).first().ingestion_ts == dt.datetime(2024, 2, 1)


def test_stored_tables_as_sql_views(spark):
    from tidemark.plans import refresh
    from tidemark.plans.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="views-"))
    refresh.build_all_tables(store, raw_log(spark, data_dir("sf0.001")))
    names = store.register_views(prefix="hr_")
    assert {"hr_staged", "hr_current_state", "hr_history"} <= set(names)
    active = spark.sql("SELECT count(*) FROM hr_current_state WHERE is_active").first()[0]
    assert active == temporal.active_entities(store.read("current_state")).count()


def test_current_state_equals_open_history_versions(spark):
    staged = staging.stage_events(raw_log(spark, data_dir("odd")))
    hist = scd.history(staged)
    assert rows_of(scd.current_from_history(hist).collect()) == rows_of(scd.current_state(staged).collect())
