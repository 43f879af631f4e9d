"""Staging: from the raw delivery log to one clean row per event.

The staged log is keyed on (key, event time).  Among several deliveries of
one event the latest ingestion stamp wins as a whole row, NULL attributes
included, so two partial deliveries never combine.

Deduplication is written as a ``groupBy`` with ``max(struct(...))`` rather
than a ``row_number`` window: the aggregate combines map-side, so a group of
millions of exact copies is collapsed inside each input task before anything
is shuffled, and no single task ever has to buffer a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import ntz, to_utc_ntz
from tidemark.spec import EMPLOYEE_SPEC, ChangeLogSpec

# Stand-in for "no high-water mark yet": earlier than any real stamp.
_BEFORE_ANY_STAMP = "0001-01-01 00:00:00"


def _ingestion_as_ntz(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return to_utc_ntz(name)
    return F.col(name).cast(T.TimestampNTZType())


def normalize_events(raw: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Project a raw log to the staged types.

    The operation is lower-cased but not trimmed, zoned ingestion stamps become
    zoneless UTC, and every other value passes through unchanged.  No row is
    dropped: NULL keys and repeats are kept (staging removes them later).
    """
    return raw.select(
        *[F.col(k) for k in spec.keys],
        *[F.col(a) for a in spec.attributes],
        F.lower(F.col(spec.op)).alias(spec.op),
        F.col(spec.event_ts).cast(T.TimestampNTZType()).alias(spec.event_ts),
        _ingestion_as_ntz(raw, spec.ingestion_ts).alias(spec.ingestion_ts),
    )


def has_identity(spec: ChangeLogSpec = EMPLOYEE_SPEC) -> Column:
    """True for rows whose key columns and event time are all present."""
    cond = F.col(spec.event_ts).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def rejected_rows(raw: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Raw rows that staging leaves out because a key column or the event time is NULL.

    Adds ``reason``: the first missing identity column.
    """
    reason = F.lit(None).cast("string")
    for c in reversed(spec.identity):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return raw.where(~has_identity(spec)).withColumn("reason", reason)


def _winner_struct(spec: ChangeLogSpec) -> Column:
    # Struct comparison orders fields left to right with NULL lowest, so the max
    # is: latest stamp (NULL below any), then op, then each attribute, all
    # descending with NULLs last.  The struct carries the whole payload, so the
    # winner is one complete delivery and exact repeats collapse.
    return F.struct(
        F.col(spec.ingestion_ts).alias("i"),
        F.col(spec.op).alias("o"),
        *[F.col(a).alias(f"a{n}") for n, a in enumerate(spec.attributes)],
    )


def _unpack_winner(df: DataFrame, spec: ChangeLogSpec, name: str) -> list[Column]:
    return [
        *[F.col(k) for k in spec.keys],
        *[F.col(f"{name}.a{n}").alias(a) for n, a in enumerate(spec.attributes)],
        F.col(f"{name}.o").alias(spec.op),
        F.col(spec.event_ts),
        F.col(f"{name}.i").alias(spec.ingestion_ts),
    ]


def dedup_events(events: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC, any_of: Sequence[str] = ()) -> DataFrame:
    """One row per (key, event time): the latest delivery wins whole.

    Ties on the stamp are broken by op, then each attribute, descending with
    NULLs last, so the result does not depend on input order or partitioning.
    Expects normalised rows with a non-NULL identity.  The boolean columns ``any_of``
    are kept too: true where any delivery of the event has them true.
    """
    won = events.groupBy(*spec.identity).agg(F.max(_winner_struct(spec)).alias("_w"), *[F.max(c).alias(c) for c in any_of])
    return won.select(*_unpack_winner(won, spec, "_w"), *any_of)


def stage_events(raw: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Full build of the staged log from a raw log."""
    return dedup_events(normalize_events(raw, spec).where(has_identity(spec)), spec)


def superseded_events(raw: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Deliveries that lost deduplication, counted with multiplicity.

    For each (key, event time) every normalised row except the one the staged
    log keeps: redeliveries, exact repeats and tie losers.  Identical rows are
    first counted with a map-side-combining aggregate, then re-expanded in
    bounded chunks so a huge group of copies is spread over many tasks.
    """
    norm = normalize_events(raw, spec).where(has_identity(spec))
    cols = spec.staged_columns
    counted = norm.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    # Winners come from the already collapsed distinct rows: one pass over the log.
    winners = counted.groupBy(*spec.identity).agg(F.max(_winner_struct(spec)).alias("_w"))
    joined = counted.join(winners, spec.identity, "inner")
    is_winner = F.col("_w") == _winner_struct(spec)
    losers = joined.select(
        *cols,
        (F.col("_n") - F.when(is_winner, F.lit(1)).otherwise(F.lit(0))).alias("_copies"),
    ).where(F.col("_copies") > 0)
    return expand_copies(losers, "_copies").select(*cols)


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over many tasks.

    Rows with at most ``chunk`` copies are expanded where they are.  Larger
    counts are first cut into chunks of at most ``chunk`` copies, the chunks are
    redistributed round-robin, and only then expanded, so no task produces
    more than its share of a huge group.
    """
    n = F.col(count_col)

    def repeat(frame: DataFrame, times) -> DataFrame:
        copies = F.explode(F.array_repeat(F.lit(1), times.cast("int")))
        return frame.withColumn("_rep", copies).drop("_rep")

    small = repeat(df.where(n <= chunk), n)
    chunks = (
        df.where(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long"))))
        .withColumn("_k", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    )
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    large = repeat(chunks.repartition(parts), F.col("_k")).drop("_chunk", "_k")
    return small.unionByName(large).drop(count_col)


def high_water_mark(staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """One row: the greatest ingestion stamp in the staged log (NULL when empty)."""
    return staged.agg(F.max(spec.ingestion_ts).alias("high_water_mark"))


def filter_new_events(
    normalized: DataFrame, staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC
) -> DataFrame:
    """Rows loaded strictly after the staged log's ingestion high-water mark.

    The mark is a scalar subquery, so the filter reaches the raw scan.  A row
    whose stamp equals the mark, or is NULL, never passes; with no mark yet
    (empty staged log) every stamped row passes.  Keys are not checked here.
    """
    mark = staged.agg(F.max(spec.ingestion_ts)).scalar()
    return normalized.where(F.col(spec.ingestion_ts) > F.coalesce(mark, ntz(_BEFORE_ANY_STAMP)))
