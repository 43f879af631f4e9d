"""Ordered scans along each entity's timeline, with hot entities split.

Forward fill, the next event time and the previous value are window
functions over ``partitionBy(key).orderBy(time)``.  Spark evaluates one
window partition in one task, so an entity holding a large share of all rows
(an automated test account, a bot, a default key) would serialise the job.

This module runs those scans as a *segmented scan*:

1. Row counts per key (a map-side-combined aggregate) tell whether any key has
   more rows than one task should sort.  If none has, the scan is a plain window.
2. Every such key, however many there are, gets a slice width from its row
   counts per day: as many days as fit a segment, or a fraction of a day where
   one day alone is too large.  The slice an event falls in is its segment.
3. The windows run over ``partitionBy(key, segment)``, so a hot key is spread
   over as many tasks as it has segments.
4. A summary of each hot segment (last value, first time, maximum) is scanned
   per key and joined back on (key, segment) to carry values across segment
   borders.  The windowed rows already lie in that partitioning.

Steps 2 to 4 read the rows several times.  They are stored once before, so that
what they come from (deduplication, an earlier scan) is not computed each time.

For ordinary keys this is exactly one shuffle and one sort, as a plain
window would be.  Passing ``policy=None`` skips the split entirely.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import epoch_ntz
from tidemark.plans.workspace import stored_once

SEG = "_seg"
HOT = "_hot"
WIDTH = "_width"

DAY = 86_400_000_000  # microseconds


@dataclass(frozen=True)
class SkewPolicy:
    """When an entity's timeline is split across tasks."""

    # A key with more rows than this is split into segments of about as many rows.
    rows_per_segment: int = 1_000_000
    # Segments grow with the table, so that at most this many keys can exceed one:
    # the table of keys to split, which is broadcast, has this many rows at most.
    broadcast_keys: int = 1_000_000


DEFAULT_POLICY = SkewPolicy()


def ticks(df: DataFrame, order: str) -> Column:
    """The order column as a whole number; microseconds for times."""
    kind = df.schema[order].dataType
    if isinstance(kind, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col(order))
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(F.col(order))
    return F.col(order).cast("long")


def segment_rows(df: DataFrame, keys: Sequence[str], policy: SkewPolicy) -> int | None:
    """How many rows a segment should have, or None when no key has more.

    Only two numbers reach the driver: the row count and the largest key's share
    of it.  Keys with a NULL part are never split.
    """
    keys = list(keys)
    counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    rows, largest = counts.agg(F.sum("_n"), F.max("_n")).first()
    segment = max(policy.rows_per_segment, (rows or 0) // policy.broadcast_keys)
    return segment if (largest or 0) > segment else None


def slice_widths(df: DataFrame, keys: Sequence[str], order: str, segment: int) -> DataFrame:
    """Every key with more rows than ``segment``, with the width of its slices (``_width``)."""
    keys = list(keys)
    counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") > segment).select(*keys))
    per_day = df.join(hot, keys, "left_semi").groupBy(*keys, F.floor(ticks(df, order) / DAY).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    busiest = F.max("_n")
    width = F.when(busiest > segment, F.floor(F.lit(DAY) / F.ceil(busiest / segment))).otherwise(F.floor(F.lit(segment) / busiest) * DAY)
    return stored_once(per_day.groupBy(*keys).agg(width.cast("long").alias(WIDTH)), "segments")


def hot_keys(df: DataFrame, keys: Sequence[str], order: str, policy: SkewPolicy) -> DataFrame | None:
    """The keys to split with the width of their slices (``_width``), or None when no key is hot."""
    segment = segment_rows(df, keys, policy)
    return None if segment is None else slice_widths(df, keys, order, segment)


def assign_segments(
    df: DataFrame, keys: Sequence[str], order: str, policy: SkewPolicy | None = DEFAULT_POLICY
) -> tuple[DataFrame, bool]:
    """Add ``_seg`` (segment number within the key, ascending in time) and ``_hot`` (key was split).

    Returns the frame and whether any key was split.  A split scan reads its rows
    several times, so they are computed once and stored first.
    """
    keys = list(keys)
    rows = segment_rows(df, keys, policy) if policy is not None else None
    if rows is None:
        return df.withColumn(SEG, F.lit(0).cast("long")).withColumn(HOT, F.lit(False)), False
    df = stored_once(df, "timeline")
    hot = slice_widths(df, keys, order, rows)
    segment = F.floor(ticks(df, order) / F.col(WIDTH)).cast("long")
    seg = (
        df.join(F.broadcast(hot), keys, "left")
        .withColumn(HOT, F.col(WIDTH).isNotNull())
        .withColumn(SEG, F.when(F.col(HOT), segment).otherwise(F.lit(0)))
        .drop(WIDTH)
    )
    return seg, True


def scan_timeline(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    fill: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    next_order: str | None = None,
    running: Sequence[tuple[str, str]] = (),
    key_max: Sequence[tuple[str, str]] = (),
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Ordered per-key scans over a timeline whose (key, order) pairs are unique.

    - ``fill``: each column is replaced by its last non-NULL value at or before
      the row (leading NULLs stay NULL).
    - ``previous``: adds ``previous_<c>``, the value of ``c`` on the preceding
      row (after filling, if ``c`` is also filled); NULL on the first row.
    - ``following``: adds ``following_<c>``, the value of ``c`` on the next row as
      it is in ``df``; NULL on the last row.
    - ``next_order``: adds this column holding the next row's order value.
    - ``running``: pairs ``(column, alias)``; adds the sum of a whole-number
      column over the key's rows up to and including this one.
    - ``key_max``: pairs ``(column, alias)``; adds the maximum of the column
      over the whole key on every row.
    """
    keys = list(keys)
    seg, split = assign_segments(df, keys, order, policy)
    part = [*keys, SEG]
    w = Window.partitionBy(*part).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)

    out = seg
    for c in following:
        out = out.withColumn(f"following_{c}", F.lead(c).over(w))
    for c in fill:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(upto))
    for c in previous:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(w))
    if next_order:
        out = out.withColumn(next_order, F.lead(order).over(w))
    for c, alias in running:
        out = out.withColumn(alias, F.sum(c).over(upto))
    for c, alias in key_max:
        out = out.withColumn(alias, F.max(c).over(whole))
    if not split:
        return out.drop(SEG, HOT)
    out = out.withColumn("_begins", F.lag(order).over(w).isNull()).withColumn("_ends", F.lead(order).over(w).isNull())

    # One row per segment of a hot key, aggregated from the rows before the windows.
    # Values that may be NULL are kept in structs, so that they still count as values.
    aggs = [F.min(order).alias("_first_order")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in fill]
    aggs += [F.max_by(F.struct(c), F.col(order))[c].alias(f"_last_{c}") for c in previous if c not in fill]
    aggs += [F.min_by(F.struct(c), F.col(order))[c].alias(f"_first_{c}") for c in following]
    aggs += [F.sum(c).alias(f"_sum_{alias}") for c, alias in running]
    aggs += [F.max(c).alias(f"_max_{alias}") for c, alias in key_max]
    summary = seg.where(F.col(HOT)).groupBy(*part).agg(*aggs)
    sw = Window.partitionBy(*keys).orderBy(SEG)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *part,
        F.lead("_first_order").over(sw).alias("_next_order"),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in fill],
        *[F.lag(f"_last_{c}").over(sw).alias(f"_carry_{c}") for c in previous if c not in fill],
        *[F.lead(f"_first_{c}").over(sw).alias(f"_next_{c}") for c in following],
        *[F.sum(f"_sum_{alias}").over(before).alias(f"_before_{alias}") for _, alias in running],
        *[F.max(f"_max_{alias}").over(Window.partitionBy(*keys)).alias(f"_all_{alias}") for _, alias in key_max],
    )

    # Stored, the few carries have a known size, and later scans of the result don't compute them again.
    out = out.join(stored_once(carries, "carries"), part, "left")
    fixed = {c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in fill}
    for c in previous:
        # The preceding row's fill may still lack what an earlier segment carries in.
        inside = F.coalesce(F.col(f"previous_{c}"), F.col(f"_carry_{c}")) if c in fill else F.col(f"previous_{c}")
        fixed[f"previous_{c}"] = F.when(F.col("_begins"), F.col(f"_carry_{c}")).otherwise(inside)
    for c in following:
        fixed[f"following_{c}"] = F.when(F.col("_ends"), F.col(f"_next_{c}")).otherwise(F.col(f"following_{c}"))
    if next_order:
        fixed[next_order] = F.coalesce(F.col(next_order), F.col("_next_order"))
    for _, alias in running:
        fixed[alias] = F.col(alias) + F.coalesce(F.col(f"_before_{alias}"), F.lit(0))
    for _, alias in key_max:
        fixed[alias] = F.when(F.col(HOT), F.col(f"_all_{alias}")).otherwise(F.col(alias))
    added = [c for c in fixed if c not in df.columns]
    return out.withColumns(fixed).select(*df.columns, *added)
