"""Typed loading of an untyped text export of the change log.

Every column arrives as text.  Each field is parsed with built-in
expressions against a declared format; a row with any unparseable field is
quarantined together with the name of the first failing column, and only
fully valid rows reach the typed output.  Parsing never raises, whatever the
session's ANSI setting, because every conversion is a ``try_`` function or
guarded by a pattern match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text forms, to the very end: \z, unlike $, does not overlook a trailing line break.
ID_PATTERN = r"^-?[0-9]+\z"  # optional minus sign and ASCII digits
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"  # plain or exponent
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

LEGACY_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
    ]
)


def parse_long(text: Column) -> Column:
    """Integer text (surrounding spaces ignored) that fits in 64 bits, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(ID_PATTERN), t.try_cast(T.LongType()))


def parse_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain or exponent-form decimal text, rounded half up to ``scale`` and fitting, else NULL."""
    t = F.trim(text)
    rounded = F.round(t.try_cast(T.DecimalType(38, 18)), scale)
    return F.when(t.rlike(DECIMAL_PATTERN), rounded.try_cast(T.DecimalType(precision, scale)))


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, the same with ``T``, or a bare date (midnight), else NULL.

    The form is checked by pattern first; the zone-free cast then rejects
    impossible dates and times.
    """
    ok = text.rlike(TIMESTAMP_PATTERN) | text.rlike(DATE_PATTERN)
    return F.when(ok, text.try_cast(T.TimestampNTZType()))


def parse_legacy_export(export: DataFrame) -> DataFrame:
    """Parse every row; adds typed columns and ``failed_column`` (NULL when valid)."""
    typed = export.select(
        F.col("employee_id").alias("_id_text"),
        F.col("salary").alias("_salary_text"),
        F.col("event_ts").alias("_ts_text"),
        parse_long(F.col("employee_id")).alias("employee_id"),
        F.col("full_name"),
        F.col("department"),
        parse_decimal(F.col("salary")).alias("salary"),
        F.col("op").alias("_op_text"),
        F.lower(F.col("op")).alias("op"),
        parse_timestamp(F.col("event_ts")).alias("event_ts"),
    )
    failed = (
        F.when(F.col("employee_id").isNull(), F.lit("employee_id"))
        .when(F.col("_salary_text").isNotNull() & F.col("salary").isNull(), F.lit("salary"))
        .when(F.col("event_ts").isNull(), F.lit("event_ts"))
    )
    return typed.withColumn("failed_column", failed)


def load_legacy_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an untyped export into (valid typed rows, quarantined raw rows with the failing column)."""
    parsed = parse_legacy_export(export)
    valid = parsed.where(F.col("failed_column").isNull()).select(*LEGACY_TYPED_SCHEMA.fieldNames())
    quarantined = parsed.where(F.col("failed_column").isNotNull()).select(
        F.col("_id_text").alias("employee_id"),
        "full_name",
        "department",
        F.col("_salary_text").alias("salary"),
        F.col("_op_text").alias("op"),
        F.col("_ts_text").alias("event_ts"),
        "failed_column",
    )
    return valid, quarantined
