"""Slowly changing dimensions over a staged change log.

- :func:`forward_fill` carries each attribute's last known value along the
  entity's timeline (NULL means "unchanged"; a value is never cleared).
- :func:`history` (type 2) makes every staged event a version valid from its
  event time until the entity's next event.
- :func:`current_state` (type 1) keeps each entity's latest filled values.

Current state needs no ordered scan at all: the filled value of the latest
row is the value of the latest row that has one, which ``max_by`` computes as
an ordinary aggregate that combines map-side.  History and the filled log use
the segmented timeline scan, which splits hot entities over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_active
from tidemark.operators.timeline import DEFAULT_POLICY, SkewPolicy, scan_timeline
from tidemark.spec import (
    EFFECTIVE_AS_OF,
    EMPLOYEE_SPEC,
    IS_ACTIVE,
    LAST_INGESTION_TS,
    VALID_FROM,
    VALID_TO,
    ChangeLogSpec,
)


def forward_fill(
    staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """One row per staged row with every attribute forward-filled along its key's timeline."""
    filled = scan_timeline(
        staged.select(*spec.staged_columns), spec.keys, spec.event_ts, fill=spec.attributes, policy=policy
    )
    return filled.select(*spec.staged_columns)


def forward_fill_sql(table: str, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> str:
    """The text of a view that shows :func:`forward_fill` of a staged log in the catalogue.

    A view can't count rows before it chooses a plan, so every timeline is cut into
    months: values are filled within a month, and each month's last ones are
    carried into the later months.  A hot key is thus spread over its months.
    """
    keys, t = ", ".join(spec.keys), spec.event_ts
    last = ", ".join(f"max_by({a}, {t}) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in spec.attributes)
    earlier = ", ".join(f"last_value({a}) IGNORE NULLS OVER earlier AS {a}" for a in spec.attributes)
    filled = {a: f"coalesce(last_value(s.{a}) IGNORE NULLS OVER so_far, c.{a}) AS {a}" for a in spec.attributes}
    columns = ", ".join(filled.get(c, f"s.{c}") for c in spec.staged_columns)
    same = " AND ".join(f"s.{k} = c.{k}" for k in spec.keys)
    return f"""WITH months AS (
  SELECT {keys}, trunc({t}, 'month') AS month, {last} FROM {table} GROUP BY {keys}, trunc({t}, 'month')),
carried AS (
  SELECT {keys}, month, {earlier} FROM months
  WINDOW earlier AS (PARTITION BY {keys} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {columns} FROM {table} s JOIN carried c ON {same} AND trunc(s.{t}, 'month') = c.month
WINDOW so_far AS (PARTITION BY {", ".join(f"s.{k}" for k in spec.keys)}, c.month ORDER BY s.{t} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def history(
    staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY, previous: Sequence[str] = ()
) -> DataFrame:
    """Type-2 history: one version per staged event, never merged.

    ``valid_from`` is the event time and ``valid_to`` the key's next event time
    (NULL for the latest), so intervals are contiguous and half-open.
    ``is_active`` is false only for deletes.  ``last_ingestion_ts`` -- the
    key's greatest ingestion stamp, repeated on each version -- is the progress
    marker incremental refreshes compare against.  Each attribute in ``previous``
    adds ``previous_<attribute>``, its value on the key's preceding version.
    """
    scanned = scan_timeline(
        staged.select(*spec.staged_columns),
        spec.keys,
        spec.event_ts,
        fill=spec.attributes,
        previous=previous,
        next_order=VALID_TO,
        key_max=[(spec.ingestion_ts, LAST_INGESTION_TS)],
        policy=policy,
    )
    return scanned.select(
        *spec.keys,
        *spec.attributes,
        is_active(spec.op, spec.delete_op).alias(IS_ACTIVE),
        F.col(spec.event_ts).alias(VALID_FROM),
        F.col(VALID_TO),
        F.col(LAST_INGESTION_TS),
        *[f"previous_{c}" for c in previous],
    )


def current_state(staged: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Type-1 current state: one row per key, deleted keys included.

    Values are those of the latest event after forward filling,
    ``effective_as_of`` is that event's time and ``last_ingestion_ts`` the
    key's greatest stamp, so a late event can advance the marker without
    moving ``effective_as_of``.
    """
    t = F.col(spec.event_ts)
    aggs = [F.max_by(a, F.when(F.col(a).isNotNull(), t)).alias(a) for a in spec.attributes]
    aggs += [
        F.max(t).alias(EFFECTIVE_AS_OF),
        # Wrapped in a struct so a NULL op on the latest event stays NULL.
        F.max_by(F.struct(F.col(spec.op).alias("op")), t).alias("_latest"),
        F.max(spec.ingestion_ts).alias(LAST_INGESTION_TS),
    ]
    agg = staged.groupBy(*spec.keys).agg(*aggs)
    return agg.select(
        *spec.keys,
        *spec.attributes,
        F.col(EFFECTIVE_AS_OF),
        is_active(F.col("_latest.op"), spec.delete_op).alias(IS_ACTIVE),
        F.col(LAST_INGESTION_TS),
    )


def current_from_history(hist: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Current state read off a history table: each key's open version."""
    return hist.where(F.col(VALID_TO).isNull()).select(
        *spec.keys,
        *spec.attributes,
        F.col(VALID_FROM).alias(EFFECTIVE_AS_OF),
        F.col(IS_ACTIVE),
        F.col(LAST_INGESTION_TS),
    )
