"""Building and refreshing the three stored tables.

The staged log, current state and history live in a :class:`TableStore`.
Each step reads the latest committed versions, computes lazily, and commits
a new version, which also cuts the lineage between runs: the next run plans
against Parquet files, not against a growing chain of upserts.

- :func:`build_all_tables` rebuilds everything from the whole raw log.
- :func:`refresh_all` brings each table up to date, in full when it is
  missing, else incrementally (against an empty table the incremental path
  recomputes every key, which is a full build).  A run with nothing new writes
  nothing, so repeating it is a cheap no-op.
- :func:`apply_batch` carries one delivery through the three tables.

The two marts depend only on the staged log, never on each other; a mart
that missed runs catches up through its own progress markers.

Within a refresh, the changed keys and the recomputed slice are each
computed once into a scratch folder of the store: the emptiness test, the
range sampling of the clustered write and the write itself then read that
instead of re-aggregating the staged log and the stored mart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.incremental import changed_keys, key_high_water_marks
from tidemark.operators.merge import upsert
from tidemark.operators.scd import current_state, history
from tidemark.operators.staging import (
    dedup_events,
    filter_new_events,
    has_identity,
    normalize_events,
    rejected_rows,
    stage_events,
)
from tidemark.operators.timeline import DEFAULT_POLICY, SkewPolicy
from tidemark.plans.store import TableStore
from tidemark.spec import EMPLOYEE_SPEC, VALID_FROM, ChangeLogSpec

STAGED = "staged"
CURRENT = "current_state"
HISTORY = "history"
REJECTED = "rejected"


@dataclass
class Tables:
    """The stored tables after a run (each read back from its committed version)."""

    staged: DataFrame | None
    current: DataFrame | None
    history: DataFrame | None
    # Versions an earlier, interrupted run left uncommitted; this run's writes replaced them.
    interrupted: dict[str, list[int]] = field(default_factory=dict)


def write_staged(store: TableStore, df: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Store the staged log keyed on (key, event time), each file sorted by it."""
    return store.write(STAGED, df.select(*spec.staged_columns), sort_by=spec.identity)


def write_current(store: TableStore, df: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Store current state clustered by key, so key lookups skip most files."""
    return store.write(CURRENT, df, cluster_by=list(spec.keys))


def write_history(store: TableStore, df: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Store history clustered by (key, valid_from)."""
    return store.write(HISTORY, df, cluster_by=[*spec.keys, VALID_FROM])


def build_all_tables(
    store: TableStore,
    raw: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> Tables:
    """Full refresh from the whole raw log, replacing any stored versions.

    Rows left out of staging (NULL key or event time) are stored as the
    ``rejected`` table for inspection.
    """
    store.write(REJECTED, rejected_rows(raw, spec))
    staged = write_staged(store, stage_events(raw, spec), spec)
    current = write_current(store, current_state(staged, spec), spec)
    hist = write_history(store, history(staged, spec, policy), spec)
    return Tables(staged, current, hist)


def refresh_staged(store: TableStore, raw: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Stage rows loaded after the stored high-water mark (full build when missing or empty)."""
    staged = store.read(STAGED)
    if staged is None:
        return write_staged(store, stage_events(raw.where(F.col(spec.ingestion_ts).isNotNull()), spec), spec)
    # An empty stored log has no mark, so every stamped row is new: a full build.
    new = filter_new_events(normalize_events(raw, spec), staged, spec).where(has_identity(spec))
    fresh = store.stash(dedup_events(new, spec))
    if fresh.isEmpty():
        return staged
    return write_staged(store, upsert(staged, fresh, spec.identity), spec)


def refresh_current(
    store: TableStore,
    staged: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    keys: DataFrame | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Recompute changed keys of current state and upsert them (full build when missing or empty)."""
    target = store.read(CURRENT)
    if target is None:
        return write_current(store, current_state(staged, spec), spec)
    found = changed_keys(staged, target, spec, marks=marks) if keys is None else keys
    changed = store.stash(found)
    if changed.isEmpty():
        return target
    slice_ = staged.join(changed, list(spec.keys), "left_semi")
    fresh = store.stash(current_state(slice_, spec))
    return write_current(store, upsert(target, fresh, spec.keys), spec)


def refresh_history(
    store: TableStore,
    staged: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
    keys: DataFrame | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Recompute whole timelines of changed keys and upsert them (full build when missing or empty)."""
    target = store.read(HISTORY)
    if target is None:
        return write_history(store, history(staged, spec, policy), spec)
    found = changed_keys(staged, target, spec, marks=marks) if keys is None else keys
    changed = store.stash(found)
    if changed.isEmpty():
        return target
    slice_ = staged.join(changed, list(spec.keys), "left_semi")
    fresh = store.stash(history(slice_, spec, policy))
    return write_history(store, upsert(target, fresh, [*spec.keys, VALID_FROM]), spec)


def refresh_all(
    store: TableStore,
    raw: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> Tables:
    """Bring all three tables up to date with the raw log, full or incremental per table.

    Work left by a stopped run needs no special handling: each table catches
    up through its own markers, and a version folder the stopped run did not
    commit is overwritten by this run's next write of that table.  Such
    folders are reported in ``Tables.interrupted``.
    """
    interrupted = {n: store.uncommitted(n) for n in (STAGED, CURRENT, HISTORY) if store.uncommitted(n)}
    staged = refresh_staged(store, raw, spec)
    # Per-key high-water marks of the staged log, shared by both marts.
    marks = store.stash(key_high_water_marks(staged, spec))
    current = refresh_current(store, staged, spec, marks=marks)
    hist = refresh_history(store, staged, spec, policy, marks=marks)
    store.clear_stash()
    return Tables(staged, current, hist, interrupted)


def apply_batch(
    store: TableStore,
    raw: DataFrame,
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> Tables:
    """Carry the newest delivery of ``raw`` through the staged log and both marts.

    ``raw`` is the raw log as it stands after the delivery was appended.
    Applying the same delivery again changes nothing.
    """
    return refresh_all(store, raw, spec, policy)
