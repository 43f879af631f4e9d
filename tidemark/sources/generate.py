"""Deterministic synthetic change logs, generated in parallel.

Rows come from ``spark.range`` and column arithmetic, so a log of any size
is produced by the executors without a driver-side loop.  The department
list is a small dimension table numbered by name and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import ntz

FIRST_ID = 1001  # employee ids run from FIRST_ID to FIRST_ID + n - 1
START = "2024-01-01 00:00:00"  # t0 of employee 0; each id adds 37 seconds
RAISES = 7  # yearly-ish raises after the create, 30 days apart, 2000 each

GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
    ]
)


def number_rows(dim: DataFrame, order: str, name: str = "idx") -> DataFrame:
    """Global 0-based numbering of a small dimension (one partition; keep it small)."""
    return dim.withColumn(name, F.row_number().over(Window.orderBy(order)) - 1)


def key_cohort(df: DataFrame, key: str, m: int) -> DataFrame:
    """Deterministic sample of whole timelines: rows whose key is divisible by ``m``."""
    return df.where(F.pmod(F.col(key), F.lit(m)) == 0)


def _base_salary(emp: Column) -> Column:
    return F.lit(50000) + F.pmod(F.lit(7) * emp, F.lit(50000))


def _t0(emp: Column) -> Column:
    return F.timestamp_add("SECOND", F.lit(37) * emp, ntz(START))


def _salary(x: Column) -> Column:
    return x.cast(T.DecimalType(10, 2))


def creates(spark: SparkSession, departments: DataFrame, n: int = 1000) -> DataFrame:
    """One create per employee: name, department (id mod D of the name-ordered list), base salary, t0."""
    depts = number_rows(departments.select("department"), "department")
    d = departments.agg(F.count(F.lit(1))).scalar()
    emp = spark.range(FIRST_ID, FIRST_ID + n).withColumnRenamed("id", "employee_id")
    joined = emp.join(F.broadcast(depts), F.pmod(F.col("employee_id"), d) == F.col("idx"), "inner")
    e = F.col("employee_id")
    return joined.select(
        e,
        F.concat(F.lit("Employee_"), e.cast("string"), F.lit(" Name")).alias("full_name"),
        F.col("department"),
        _salary(_base_salary(e)).alias("salary"),
        F.lit("create").alias("op"),
        _t0(e).alias("event_ts"),
    )


def generate_change_log(spark: SparkSession, departments: DataFrame, n: int = 1000) -> DataFrame:
    """A create and ``RAISES`` raises per employee: ``8 * n`` rows."""
    c = creates(spark, departments, n)
    i = F.col("_i")
    raises = c.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(RAISES)))).select(
        "employee_id",
        "full_name",
        "department",
        _salary(_base_salary(F.col("employee_id")) + F.lit(2000) * i).alias("salary"),
        F.lit("update").alias("op"),
        F.timestamp_add("DAY", F.lit(30) * i, F.col("event_ts")).alias("event_ts"),
    )
    return c.unionByName(raises)


def inject_anomalies(spark: SparkSession, departments: DataFrame, n: int = 1000) -> DataFrame:
    """The generated log plus five anomaly row sets chosen by key cohort.

    - ids divisible by 10: a second copy of raise 1 (a duplicate delivery);
    - by 15: an update 15 days after the create carrying the base salary (out of order);
    - by 20: an update 8 months in with NULL name and department (a partial update);
    - by 25: a delete 10 months in with the create's values, and an update one
      month after that delete with the same values (a reactivation).

    Month arithmetic keeps the time of day and clamps to the month's end.
    """
    log = generate_change_log(spark, departments, n)
    c = creates(spark, departments, n)
    base = _base_salary(F.col("employee_id"))
    t0 = F.col("event_ts")
    dup = key_cohort(c, "employee_id", 10).select(
        "employee_id", "full_name", "department", _salary(base + F.lit(2000)).alias("salary"),
        F.lit("update").alias("op"), F.timestamp_add("DAY", F.lit(30), t0).alias("event_ts"),
    )
    out_of_order = key_cohort(c, "employee_id", 15).select(
        "employee_id", "full_name", "department", "salary",
        F.lit("update").alias("op"), F.timestamp_add("DAY", F.lit(15), t0).alias("event_ts"),
    )
    partial = key_cohort(c, "employee_id", 20).select(
        "employee_id", F.lit(None).cast("string").alias("full_name"), F.lit(None).cast("string").alias("department"),
        _salary(base + F.lit(5000)).alias("salary"),
        F.lit("update").alias("op"), F.timestamp_add("MONTH", F.lit(8), t0).alias("event_ts"),
    )
    deleted_at = F.timestamp_add("MONTH", F.lit(10), t0)
    deletes = key_cohort(c, "employee_id", 25).select(
        "employee_id", "full_name", "department", "salary", F.lit("delete").alias("op"), deleted_at.alias("event_ts"),
    )
    reactivations = key_cohort(c, "employee_id", 25).select(
        "employee_id", "full_name", "department", "salary", F.lit("update").alias("op"),
        F.timestamp_add("MONTH", F.lit(1), deleted_at).alias("event_ts"),
    )
    out = log
    for part in (dup, out_of_order, partial, deletes, reactivations):
        out = out.unionByName(part)
    return out
