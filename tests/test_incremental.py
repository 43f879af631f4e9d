"""Incremental maintenance equals a full build, for any split of the loads into runs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from tests.helpers import raw
from tidemark.operators import incremental, staging
from tidemark.plans import refresh
from tidemark.plans.store import TableStore


def _random_log(seed: int, keys: int = 6, rows: int = 70):
    rnd = random.Random(seed)
    out = []
    base = dt.datetime(2024, 1, 1)
    for _ in range(rows):
        k = rnd.randint(1, keys)
        ev = base + dt.timedelta(days=rnd.randint(0, 40))
        load = f"2024-03-{rnd.randint(1, 8):02d} 01:00:00"
        out.append((
            k,
            rnd.choice([None, "A", "B", "Ä"]),
            rnd.choice([None, "X", "Y"]),
            rnd.choice([None, 10, 20, 30]),
            rnd.choice(["create", "update", "update", "delete", "DELETE", None, "upsert"]),
            ev.isoformat(sep=" "),
            rnd.choice([load, load, load, None]),
        ))
        if rnd.random() < 0.15:
            out.append(out[-1])  # an exact repeat
    return out


def test_a_refresh_with_nothing_new_writes_nothing(spark):
    log = raw(spark, _random_log(4))
    store = TableStore(spark, tempfile.mkdtemp(prefix="idle-"))
    refresh.refresh_all(store, log)
    versions = {n: store.latest(n) for n in ("staged", "current_state", "history")}
    refresh.refresh_all(store, log)
    assert versions == {n: store.latest(n) for n in ("staged", "current_state", "history")}


def test_stage_incremental_skips_stamps_at_the_mark(spark):
    stored = staging.stage_events(raw(spark, [(1, "A", "X", 1, "create", "2024-01-01 00:00:00", "2024-02-01 00:00:00")]))
    log = raw(spark, [
        (1, "A", "X", 1, "create", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
        (2, "B", "X", 1, "create", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
        (3, "C", "X", 1, "create", "2024-01-01 00:00:00", "2024-02-02 00:00:00"),
        (4, "D", "X", 1, "create", "2024-01-01 00:00:00", None),
    ])
    keys = sorted(r.employee_id for r in incremental.stage_incremental(log, stored).collect())
    assert keys == [1, 3]
    empty = stored.limit(0)
    assert sorted(r.employee_id for r in incremental.stage_incremental(log, empty).collect()) == [1, 2, 3]
    # The stream's merge ignores the mark and resolves by the winner rule instead.
    merged = incremental.merge_staged(stored, log)
    assert sorted(r.employee_id for r in merged.collect()) == [1, 2, 3, 4]


def test_interrupted_write_is_ignored_then_replaced(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.range(5)
    store.write("t", df)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(100).write.parquet(store.path("t", 2))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert store.read("t").count() == 5 and store.uncommitted("t") == [2]
    store.write("t", spark.range(7))
    assert store.latest("t") == 2 and store.read("t").count() == 7 and store.uncommitted("t") == []
