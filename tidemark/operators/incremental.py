"""Incremental maintenance of the staged log and both marts.

A refresh touches only what changed:

- the staged log loads raw rows stamped after its own high-water mark and
  upserts them on (key, event time);
- each mart compares the staged log's per-key maximum stamp with its own
  per-key progress marker (``last_ingestion_ts``) and recomputes the *whole
  timeline* of every key that is new or newer -- a late event can shorten
  its predecessor and change filled values further on -- then upserts.

The semi join restricting the staged log to changed keys runs *before* the
windows, so the ordered scans see only the changed slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert
from tidemark.operators.scd import current_state, history
from tidemark.operators.staging import (
    dedup_events,
    filter_new_events,
    has_identity,
    normalize_events,
    stage_events,
)
from tidemark.operators.timeline import DEFAULT_POLICY, SkewPolicy
from tidemark.spec import EMPLOYEE_SPEC, LAST_INGESTION_TS, VALID_FROM, ChangeLogSpec


def key_high_water_marks(staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Greatest non-NULL ingestion stamp per key (NULL if the key has none)."""
    return staged.groupBy(*spec.keys).agg(F.max(spec.ingestion_ts).alias("max_ingestion_ts"))


def changed_keys(
    staged: DataFrame,
    mart: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    marker: str = LAST_INGESTION_TS,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Keys whose staged rows are newer than the mart's marker, or that the mart lacks.

    The mart is reduced to one marker per key first (history repeats it on every
    version), then left-joined: both sides are small per-key aggregates.
    ``marks`` may pass the staged log's :func:`key_high_water_marks` when
    several marts are refreshed from one staged log.
    """
    keys = list(spec.keys)
    marks = key_high_water_marks(staged, spec) if marks is None else marks
    seen = mart.groupBy(*keys).agg(F.max(marker).alias("_marker"), F.lit(True).alias("_seen"))
    j = marks.join(seen, keys, "left")
    newer = F.col("_seen").isNull() | (F.col("max_ingestion_ts") > F.col("_marker"))
    return j.where(F.coalesce(newer, F.lit(False))).select(*keys)


def stage_incremental(
    raw: DataFrame, staged: DataFrame | None, spec: ChangeLogSpec = EMPLOYEE_SPEC
) -> DataFrame:
    """The staged log after loading raw rows stamped after its high-water mark.

    New rows are deduplicated among themselves as a full build would, then
    upserted on (key, event time): a redelivered event replaces the stored row
    whole.  With no stored table, or an empty one, this is a full build of the
    stamped rows.  Rows with a NULL stamp are never loaded.
    """
    if staged is None:
        return stage_events(raw.where(F.col(spec.ingestion_ts).isNotNull()), spec)
    # An empty stored log has no mark, so every stamped row is new: a full build.
    new = filter_new_events(normalize_events(raw, spec), staged, spec).where(has_identity(spec))
    return upsert(staged, dedup_events(new, spec), spec.identity)


def merge_staged(
    staged: DataFrame | None, batch: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC
) -> DataFrame:
    """Resolve a batch of raw rows against the stored staged log by the winner rule.

    Unlike :func:`stage_incremental` this ignores the high-water mark: stored
    and new deliveries of the same event compete exactly as in a full build, so
    batches may arrive out of stamp order or be replayed.
    """
    new = normalize_events(batch, spec).where(has_identity(spec))
    if staged is None:
        return dedup_events(new, spec)
    touched = new.select(*spec.identity).distinct()
    competing = staged.join(touched, spec.identity, "left_semi").select(*spec.staged_columns)
    resolved = dedup_events(competing.unionByName(new.select(*spec.staged_columns)), spec)
    return upsert(staged, resolved, spec.identity)


def current_state_incremental(
    staged: DataFrame,
    target: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Current state after recomputing changed keys and upserting them on the key.

    ``keys`` overrides change detection (a stream passes the keys of its batch).
    """
    changed = changed_keys(staged, target, spec) if keys is None else keys
    fresh = current_state(staged.join(changed, list(spec.keys), "left_semi"), spec)
    return upsert(target, fresh, spec.keys)


def history_incremental(
    staged: DataFrame,
    target: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    keys: DataFrame | None = None,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """History after recomputing whole timelines of changed keys.

    Recomputed versions replace stored ones with the same (key, valid_from) and
    new versions are inserted; nothing is deleted.
    """
    changed = changed_keys(staged, target, spec) if keys is None else keys
    fresh = history(staged.join(changed, list(spec.keys), "left_semi"), spec, policy)
    return upsert(target, fresh, [*spec.keys, VALID_FROM])
