"""Point-in-time and change-trail questions over current state and history.

Single lookups are filters that Catalyst pushes into the Parquet scan of a
stored table.  Batched lookups (many requests at once) are joins: equi-joins
on the key followed by the interval predicate, so the request table is never
looped over on the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ntz, instant_index, name_key, valid_at
from tidemark.operators.scd import history
from tidemark.operators.timeline import DEFAULT_POLICY, SkewPolicy, scan_timeline
from tidemark.spec import EMPLOYEE_SPEC, IS_ACTIVE, VALID_FROM, VALID_TO, ChangeLogSpec


def _key_filter(spec: ChangeLogSpec, key) -> Column:
    values = key if isinstance(key, (tuple, list)) else (key,)
    cond = F.lit(True)
    for k, v in zip(spec.keys, values):
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def current_lookup(current: DataFrame, key, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """The current row of one key while it is active; empty if deleted or unknown."""
    return current.where(_key_filter(spec, key) & F.col(IS_ACTIVE)).select(*spec.keys, *spec.attributes)


def active_entities(current: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Every active key with its current values (a NULL flag is not active)."""
    return current.where(F.col(IS_ACTIVE)).select(*spec.keys, *spec.attributes)


def deleted_entities(current: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Every key whose latest event is a delete, with the values carried on it."""
    return current.where(~F.col(IS_ACTIVE)).select(*spec.keys, *spec.attributes, "effective_as_of")


def top_active(
    current: DataFrame, col: str, k: int = 1, spec: ChangeLogSpec = EMPLOYEE_SPEC, rank: str | None = None
) -> DataFrame:
    """The ``k`` active keys with the highest ``col``: NULLs last, then key ascending.

    Planned as a global top-k (each task keeps its own k best, then one merge),
    so no full sort of the table happens.  ``rank`` adds the 1-based position.
    """
    ordering = [F.col(col).desc_nulls_last(), *[F.col(c).asc() for c in spec.keys]]
    top = active_entities(current, spec).orderBy(*ordering).limit(k)
    if rank:
        # At most k rows remain, so ranking them in one partition is bounded.
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(*ordering)))
    return top


def keys_with_name(current: DataFrame, names: DataFrame, name_col: str, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """(requested name, key) pairs whose *current* name equals a requested name exactly.

    Deleted keys match; a former name matches nothing; NULL names never match.
    """
    requested = names.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias("_req")).distinct()
    return current.join(requested, F.col("full_name") == F.col("_req"), "inner").select(
        F.col("_req").alias("requested_name"), *spec.keys
    )


def with_previous(
    hist: DataFrame, col: str, spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Adds ``previous_<col>``: the value on the key's preceding version, NULL on the first.

    Of a staged log, this gives the history with that column: both in one ordered scan.
    """
    if spec.event_ts in hist.columns:
        return history(hist, spec, policy, previous=[col])
    return scan_timeline(hist, spec.keys, VALID_FROM, previous=[col], policy=policy)


def change_trail(
    hist: DataFrame,
    keys: DataFrame,
    col: str = "salary",
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Every version of the given keys, inactive ones included, with the previous value of ``col``.

    ``keys`` is restricted with a semi join before the ordered scan, so only the
    requested timelines are sorted.
    """
    versions = hist.join(keys.select(*spec.keys).distinct(), list(spec.keys), "left_semi")
    trail = with_previous(versions, col, spec, policy)
    return trail.select(*spec.keys, *spec.attributes, VALID_FROM, VALID_TO, f"previous_{col}")


def value_changes(
    hist: DataFrame, col: str = "salary", spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Versions whose ``col`` differs, NULL-safely, from the key's preceding version.

    First versions never appear.  Returns key, ``valid_from``, ``previous_<col>`` and ``col``.
    """
    trail = scan_timeline(hist, spec.keys, VALID_FROM, previous=[col, VALID_FROM], policy=policy)
    changed = F.col(f"previous_{VALID_FROM}").isNotNull() & ~F.col(col).eqNullSafe(F.col(f"previous_{col}"))
    return trail.where(changed).select(*spec.keys, VALID_FROM, f"previous_{col}", col)


def snapshot_as_of(hist: DataFrame, t: Column, active_only: bool = True, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Each key's version valid at instant ``t``; only active ones unless ``active_only`` is false."""
    snap = hist.where(valid_at(t))
    if active_only:
        snap = snap.where(F.col(IS_ACTIVE))
    return snap


def lookup_as_of(hist: DataFrame, key, t: Column, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """One key's version at ``t``, whether or not it was deleted then."""
    return hist.where(_key_filter(spec, key) & valid_at(t)).select(*spec.keys, *spec.attributes)


def first_versions(hist: DataFrame, keys: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC, order: str = VALID_FROM) -> DataFrame:
    """Each given key's earliest version (smallest ``order``), as an aggregate.

    Nothing precedes a first version, so its values are those of the first event:
    the staged log, ordered by event time, serves as well as history.
    """
    versions = hist.join(keys.select(*spec.keys).distinct(), list(spec.keys), "left_semi")
    first = versions.groupBy(*spec.keys).agg(
        F.min_by(F.struct(*[F.col(a) for a in spec.attributes]), F.col(order)).alias("_first")
    )
    return first.select(*spec.keys, *[F.col(f"_first.{a}").alias(a) for a in spec.attributes])


def as_of_join(
    hist: DataFrame,
    requests: DataFrame,
    t_col: str,
    request_cols: Sequence[str],
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Per-key as-of join: each request's key version valid at its instant ``t_col``.

    Requests and versions are merged into one timeline per key, ordered by
    time with a version sorting before a request at the same instant, and the
    latest version is carried forward onto each request by the segmented
    scan.  No (request, version) pairs are ever formed, so a key with many
    versions and many requests costs a sort, not a product.  Requests with a
    NULL key or instant, an unknown key, or an instant before the key's first
    version get no row; repeated requests each get one.
    """
    keys = list(spec.keys)
    payload = [*spec.attributes, IS_ACTIVE, VALID_FROM]

    def order(t: Column, kind: int) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch_ntz(), t) * F.lit(2) + F.lit(kind)

    versions = hist.select(
        *keys,
        order(F.col(VALID_FROM), 0).alias("_order"),
        F.struct(*[F.col(c) for c in payload]).alias("_v"),
        *[F.lit(None).cast(requests.schema[c].dataType).alias(c) for c in request_cols],
        F.lit(None).cast(requests.schema[t_col].dataType).alias(t_col),
        F.lit(False).alias("_req"),
    )
    cond = F.col(t_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    asks = requests.where(cond).select(
        *keys,
        order(F.col(t_col), 1).alias("_order"),
        F.lit(None).cast(versions.schema["_v"].dataType).alias("_v"),
        *[F.col(c) for c in request_cols],
        F.col(t_col),
        F.lit(True).alias("_req"),
    )
    merged = scan_timeline(versions.unionByName(asks), keys, "_order", fill=["_v"], policy=policy)
    return merged.where(F.col("_req") & F.col("_v").isNotNull()).select(
        *request_cols, *keys, F.col(t_col), *[F.col(f"_v.{c}").alias(c) for c in payload]
    )


def snapshots_at(hist: DataFrame, instants: DataFrame, t_col: str, instant_cols: Sequence[str]) -> DataFrame:
    """Every version valid at each instant of a table of instants, such as reporting dates.

    The distinct instants are numbered; a version is repeated for the numbers it
    covers, and an equi-join on the number adds the instants' columns.  No version
    is compared with an instant outside its interval.  The list of distinct
    instants is held on the driver: the result has a whole snapshot for each.
    """
    asked = instants.where(F.col(t_col).isNotNull())
    at = [r[0] for r in asked.select(t_col).distinct().orderBy(t_col).collect()]
    first, after = instant_index(VALID_FROM, at), F.when(F.col(VALID_TO).isNull(), len(at)).otherwise(instant_index(VALID_TO, at))
    covering = hist.withColumns({"_first": first, "_after": after}).where("_first < _after")
    repeated = covering.withColumn("_instant", F.explode(F.sequence("_first", F.col("_after") - 1))).drop("_first", "_after")
    numbered = asked.select(*instant_cols, t_col, instant_index(t_col, at).alias("_instant"))
    return repeated.join(numbered, "_instant").drop("_instant")


def headcount_by_group(
    snapshots: DataFrame,
    groups: DataFrame,
    snapshot_cols: Sequence[str],
    value_col: str,
    group_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Active headcount and value total per snapshot and group, groups matched by name key.

    Snapshot rows are aggregated first (map-side combined), so only one row
    per (snapshot, group spelling) reaches the join with the group list.  A
    spelling that matches no group keeps its own first spelling and NULL extra columns.
    """
    key = name_key(F.col(group_col))
    counted = (
        snapshots.where(F.col(IS_ACTIVE))
        .groupBy(*snapshot_cols, key.alias("_k"))
        .agg(
            F.min(group_col).alias("_spelling"),
            F.count(F.lit(1)).alias("headcount"),
            F.sum(value_col).alias("payroll"),
        )
    )
    dim = groups.select(key.alias("_k"), F.col(group_col).alias("_canonical"), *extra_cols)
    j = counted.join(dim, "_k", "left")
    return j.select(
        *snapshot_cols,
        F.coalesce(F.col("_canonical"), F.col("_spelling")).alias(group_col),
        *extra_cols,
        "headcount",
        "payroll",
    )
