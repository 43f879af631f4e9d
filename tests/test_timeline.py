"""The segmented timeline scan equals a plain per-key window, however hot keys are split."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.operators.timeline import SkewPolicy, assign_segments, scan_timeline

TINY = SkewPolicy(rows_per_segment=5)
ADAPTIVE = SkewPolicy(rows_per_segment=10)


def _timeline(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    # key 1 is hot (60 rows), 2 and 3 are warm, 4 has a single row, 5 only NULL values.
    for key, n in [(1, 60), (2, 12), (3, 7), (4, 1), (5, 6)]:
        for i in range(n):
            v = None if key == 5 or rnd.random() < 0.4 else rnd.randint(0, 9)
            s = None if key == 5 or rnd.random() < 0.5 else rnd.choice("abc")
            rows.append((key, t0 + dt.timedelta(hours=i * 7 + rnd.randint(0, 3)), v, s, rnd.randint(0, 100)))
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v int, s string, m int")
    return df.withColumn("n", F.when(F.col("m") % 3 > 0, F.col("m")))


def _brute(df):
    w = Window.partitionBy("k").orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("v", F.last("v", True).over(run))
        .withColumn("s", F.last("s", True).over(run))
        .withColumn("previous_v", F.lag("v").over(w))
        .withColumn("previous_m", F.lag("m").over(w))
        .withColumn("following_n", F.lead("n").over(w))
        .withColumn("total", F.sum("m").over(run))
        .withColumn("nxt", F.lead("t").over(w))
        .withColumn("mx", F.max("m").over(Window.partitionBy("k")))
    )


def test_split_scan_equals_plain_window(spark):
    df = _timeline(spark)
    kwargs = dict(fill=["v", "s"], previous=["v", "m"], following=["n"], next_order="nxt", running=[("m", "total")], key_max=[("m", "mx")])
    cols = ["k", "t", "v", "s", "m", "previous_v", "previous_m", "following_n", "nxt", "total", "mx"]
    want = rows_of(_brute(df).select(*cols).collect())
    for policy in (TINY, ADAPTIVE, None, SkewPolicy(rows_per_segment=1), SkewPolicy(rows_per_segment=2, broadcast_keys=5)):
        got = scan_timeline(df, ["k"], "t", policy=policy, **kwargs).select(*cols)
        assert rows_of(got.collect()) == want


def test_hot_keys_are_split(spark):
    seg, split = assign_segments(_timeline(spark), ["k"], "t", TINY)
    assert split
    per_key = {r["k"]: r["n"] for r in seg.groupBy("k").agg(F.countDistinct("_seg").alias("n")).collect()}
    assert per_key[1] > 1  # the hot key spans several segments
    assert per_key[4] == 1


def test_every_hot_key_is_split(spark):
    """Thousands of keys over the threshold, one of them with all its rows within a day."""
    many = spark.range(3000 * 12).selectExpr("id % 3000 AS k", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id div 3000 * IF(id % 3000 = 7, 0, 30), id div 3000) AS t", "id AS v")
    seg, _ = assign_segments(many, ["k"], "t", SkewPolicy(rows_per_segment=3))
    per_key = seg.groupBy("k").agg(F.countDistinct("_seg").alias("n"), F.min("_hot").alias("hot"))
    assert per_key.where("hot AND n > 1").count() == 3000
    scanned = scan_timeline(many, ["k"], "t", running=[("v", "total")], policy=SkewPolicy(rows_per_segment=3))
    assert scanned.groupBy("k").agg(F.max("total").alias("total")).where("total = 12 * k + 3000 * 66").count() == 3000


def test_a_split_scan_computes_its_rows_once(spark, tmp_path):
    _timeline(spark).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    scanned = scan_timeline(log, ["k"], "t", fill=["v"], next_order="u", policy=TINY)
    # What the result still reads are stored rows and carries, not the log they came from.
    assert scanned.count() == log.count()
    assert scanned.inputFiles() and not set(scanned.inputFiles()) & set(log.inputFiles())
