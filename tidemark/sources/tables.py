"""Reading the input tables and keeping the raw change log.

Input tables are Parquet files named ``<name>.parquet`` under a base folder.
The raw log is an append-only Parquet folder: deliveries are only ever
appended, never rewritten, so a failed append leaves the earlier deliveries
untouched (a partial append is never committed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import ntz, ntz_to_ltz
from tidemark.spec import RAW_EMPLOYEE_SCHEMA


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a headed CSV change log with a declared schema (never inferred)."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_raw_table(spark: SparkSession, path: str, schema: T.StructType = RAW_EMPLOYEE_SCHEMA) -> DataFrame:
    """Create the typed, empty raw log at ``path`` unless it already exists; return it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stamp(at: str | dt.datetime) -> Column:
    """A load stamp given as UTC wall-clock time, as a zoned instant."""
    return ntz_to_ltz(ntz(at))


def append_events(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    ingestion_ts: Column | None = None,
    schema: T.StructType = RAW_EMPLOYEE_SCHEMA,
    stamp_col: str = "ingestion_ts",
) -> DataFrame:
    """Append one delivery to the raw log, stamping every row with one ingestion time.

    ``ingestion_ts`` defaults to the current time (one value for the whole
    delivery).  Missing columns are added as NULL, so a delivery may be any
    typed projection of the log.  Existing files are never rewritten; the log
    is created first if it is missing.  Returns the raw log after the append.
    """
    create_raw_table(spark, path, schema)
    when = ingestion_ts if ingestion_ts is not None else F.current_timestamp()
    cols = []
    for field in schema.fields:
        if field.name == stamp_col:
            cols.append(when.cast(field.dataType).alias(field.name))
        elif field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    batch.select(*cols).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
