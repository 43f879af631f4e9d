"""The generated change log, its anomalies, a large generated load and the late-batch repair."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import scd, staging
from tidemark.plans import refresh
from tidemark.plans.store import TableStore
from tidemark.sources.generate import generate_change_log, inject_anomalies
from tidemark.sources.tables import append_events, read_table, stamp


@pytest.fixture(scope="module")
def departments(spark):
    return read_table(spark, data_dir("sf0.001"), "departments")


def test_change_log_shape(spark, departments):
    log = generate_change_log(spark, departments, 1000)
    assert log.count() == 8000
    one = log.where("employee_id = 1001").orderBy("event_ts").collect()
    names = sorted(r.department for r in departments.collect())
    assert one[0].op == "create" and one[0].full_name == "Employee_1001 Name"
    assert one[0].department == names[1001 % len(names)]
    assert one[0].salary == Decimal(50000 + (7 * 1001) % 50000)
    assert one[0].event_ts == dt.datetime(2024, 1, 1) + dt.timedelta(seconds=37 * 1001)
    assert [r.salary - one[0].salary for r in one] == [Decimal(2000 * i) for i in range(8)]


def test_anomalies(spark, departments):
    log = inject_anomalies(spark, departments, 1000)
    assert log.count() == 8297
    staged = staging.stage_events(log.withColumn("ingestion_ts", stamp("2025-01-01 00:00:00")))
    assert staged.count() == 8197
    hist = scd.history(staged)
    assert hist.where("valid_to IS NULL").count() == 1000
    assert hist.where("NOT is_active").count() == 40
    for k in (1200, 1500, 1800):
        assert log.where(F.col("employee_id") == k).count() == 13
        assert hist.where(F.col("employee_id") == k).count() == 12
    top = scd.current_state(staged).orderBy(F.desc("salary")).first()
    assert (top.employee_id, top.salary) == (1999, Decimal("77993.00"))


def test_month_arithmetic_clamps(spark):
    row = spark.range(1).select(
        F.timestamp_add("MONTH", F.lit(1), F.timestamp_add("MONTH", F.lit(10), F.lit("2024-01-31 10:00:00").cast("timestamp_ntz")))
    ).collect()[0][0]
    assert row == dt.datetime(2024, 12, 30, 10, 0)


def test_generated_load_build(spark, departments):
    path = f"{tempfile.mkdtemp(prefix='gen-')}/raw"
    raw = append_events(spark, path, inject_anomalies(spark, departments, 5000), stamp("2025-01-01 00:00:00"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="gen-tables-"))
    tables = refresh.build_all_tables(store, raw)
    cur = tables.current
    assert cur.count() == 5000
    assert cur.where("is_active").count() == 5000
    assert cur.agg(F.min("employee_id"), F.max("employee_id")).first() == (1001, 6000)
    assert cur.select("last_ingestion_ts").distinct().collect()[0][0] == dt.datetime(2025, 1, 1)
