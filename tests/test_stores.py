"""Stored tables: buckets rewritten only where touched, mixed schemas, views that follow, and whole sets replaced at once."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import rows_of
from tests.helpers import raw
from tidemark.operators import scd, staging
from tidemark.plans.store import TableSets, TableStore
from tidemark.spec import EMPLOYEE_SPEC

TABLES = ("staged", "current_state", "history")


def event(key, day, load, salary=10, name="A"):
    return (key, name, "X", salary, "update", f"2024-01-{day:02d} 00:00:00", f"2024-02-{load:02d} 00:00:00")


def folder(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"{label}-")


def test_views_show_what_was_written_after_them(spark):
    store = TableStore(spark, folder("views"))
    with pytest.raises(LookupError):
        store.follow("staged")
    store.write("staged", staging.stage_events(raw(spark, [event(1, 1, 1)])))
    assert store.register_views(prefix="seen_") == ["seen_staged"]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW seen_filled AS {scd.forward_fill_sql(store.follow('staged'))}")
    log = raw(spark, [event(1, 1, 1), event(1, 9, 2, None, None), event(2, 3, 2, None), (1, None, None, 5, "update", "2023-02-01 00:00:00", None), (1, None, None, None, "delete", "2024-03-01 00:00:00", None)])
    store.write("staged", staging.stage_events(log))
    assert spark.table("seen_staged").count() == 5
    filled = spark.table("seen_filled")
    assert filled.columns == EMPLOYEE_SPEC.staged_columns
    assert rows_of(filled.collect()) == rows_of(scd.forward_fill(staging.stage_events(log)).collect())


def test_a_set_of_tables_is_replaced_at_once(spark):
    sets = TableSets(spark, folder("sets"))
    assert sets.current() is None
    sets.replace(lambda store: store.write("numbers", spark.range(3)))

    def stops(store):
        store.write("numbers", spark.range(5))
        raise RuntimeError("stopped part way")

    with pytest.raises(RuntimeError):
        sets.replace(stops)
    assert sets.current().read("numbers").count() == 3
    sets.replace(lambda store: store.write("others", spark.range(7)))
    assert sets.current().read("numbers") is None and TableSets(spark, sets.root).current().read("others").count() == 7
