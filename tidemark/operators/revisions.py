"""How reported figures change as late and corrected events are loaded.

A change log has two clocks: when something happened and when it was loaded.
The figure of a report at instant t, as known at a later instant v, rests on the
events up to t among the loads up to v.  Rebuilding history for each pair of
instants would repeat nearly all work.  Instead, each key's state is worked out
only for the loads that touch it; a state holds until the key's next such load,
so it enters a grid of (report, load) as a difference and leaves it as another.
The grid's running sums in both directions are the figures.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import instant_index, is_active
from tidemark.operators.staging import dedup_events, has_identity, normalize_events
from tidemark.spec import EMPLOYEE_SPEC, ChangeLogSpec


def _known_states(raw: DataFrame, instants: list, value: str, spec: ChangeLogSpec) -> DataFrame:
    """Each key's latest operation and value per report slot, for the loads that changed the slot.

    ``_slot`` and ``_load`` are the first report that an event, and a delivery, can
    affect.  A row holds from ``_load`` until just before ``_until``.
    """
    keys, t, beyond = list(spec.keys), spec.event_ts, F.lit(len(instants))
    norm = normalize_events(raw, spec).where(has_identity(spec) & F.col(spec.ingestion_ts).isNotNull())
    placed = norm.withColumns({"_slot": instant_index(t, instants), "_load": instant_index(spec.ingestion_ts, instants)})
    placed = placed.where((F.col("_slot") < beyond) & (F.col("_load") < beyond))
    # Within one load interval the usual winner rule holds; a later delivery replaces an earlier one whole.
    won = dedup_events(placed, replace(spec, keys=(*keys, "_slot", "_load"))).select(*keys, "_slot", "_load", t, spec.op, value)
    until = F.coalesce(F.lead("_load").over(Window.partitionBy(*keys, t).orderBy("_load")), beyond)
    won = won.withColumn("_until", until)
    loads = won.groupBy(*keys, "_slot").agg(F.sort_array(F.collect_set("_load")).alias("_loads"))
    latest = _while_valid(won.join(loads, [*keys, "_slot"])).groupBy(*keys, "_slot", "_at").agg(
        F.max_by(F.struct(spec.op), F.col(t)).alias("_op"),
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(t))).alias("_value"),
    )
    after = F.lead("_at").over(Window.partitionBy(*keys, "_slot").orderBy("_at"))
    return latest.select(*keys, "_slot", F.col("_at").alias("_load"), F.coalesce(after, beyond).alias("_until"), "_op", "_value")


def _while_valid(df: DataFrame) -> DataFrame:
    """Repeat a row for each of the ``_loads`` at which it holds, as ``_at``."""
    during = F.filter("_loads", lambda x: (x >= F.col("_load")) & (x < F.col("_until")))
    return df.withColumn("_at", F.explode(during))


def report_revisions(
    raw: DataFrame, reports: DataFrame, id_col: str, t_col: str, value: str = "salary", spec: ChangeLogSpec = EMPLOYEE_SPEC
) -> DataFrame:
    """Each report's active headcount and total of ``value``, as known at every report from its own on.

    ``reports`` lists ids and zoneless UTC instants; its distinct instants are held
    on the driver, as the result has a row for each pair of them.  Known at an
    instant are the rows loaded at or before it; rows without a load stamp never
    are.  Pairs with nobody active have no row.
    """
    keys, op = list(spec.keys), spec.op
    reports = reports.where(F.col(t_col).isNotNull())
    instants = [r[0] for r in reports.select(t_col).distinct().orderBy(t_col).collect()]
    states = _known_states(raw, instants, value, spec)
    loads = states.groupBy(*keys).agg(F.sort_array(F.collect_set("_load")).alias("_loads"))
    # A key has at most one row for each report and load here, however many events it has.
    timeline = Window.partitionBy(*keys, "_at").orderBy("_slot")
    active = F.coalesce(is_active(F.col("_op")[op], spec.delete_op), F.lit(False))
    known = _while_valid(states.join(loads, keys)).withColumn("_value", F.last("_value", ignorenulls=True).over(timeline))
    known = known.withColumns({
        "_heads": F.when(active, 1).otherwise(0).cast("long"),
        "_total": F.when(active, F.coalesce(F.col("_value"), F.lit(0))).otherwise(F.lit(0)),
        "_next": F.array_min(F.filter("_loads", lambda x: x > F.col("_at"))),
    })

    def change(c: str) -> Column:
        return F.col(c) - F.coalesce(F.lag(c).over(timeline), F.lit(0))

    steps = known.select("_slot", "_at", "_next", change("_heads").alias("heads"), change("_total").alias("total")).where("heads != 0 OR total != 0")
    enters = F.struct(F.col("_at").alias("load"), F.col("heads"), F.col("total"))
    leaves = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("load"), (-F.col("heads")).alias("heads"), (-F.col("total")).alias("total")))
    changes = steps.select("_slot", F.inline(F.array_compact(F.array(enters, leaves)))).groupBy("_slot", "load").agg(F.sum("heads").alias("heads"), F.sum("total").alias("total"))

    n = len(instants)
    grid = raw.sparkSession.range(n).select(F.col("id").cast("int").alias("_slot"), F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("load"))
    grid = grid.join(changes, ["_slot", "load"], "left")
    for part, order in (("_slot", "load"), ("load", "_slot")):
        upto = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        grid = grid.withColumns({c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in ("heads", "total")})
    placed = reports.select(F.col(id_col), instant_index(t_col, instants).alias("at"))
    known_at = placed.select(F.col(id_col).alias(f"known_at_{id_col}"), F.col("at").alias("load"))
    pairs = grid.where("heads > 0 AND load >= _slot").join(placed.withColumnRenamed("at", "_slot"), "_slot").join(known_at, "load")
    return pairs.select(id_col, f"known_at_{id_col}", F.col("heads").alias("headcount"), F.col("total").cast("decimal(20,2)").alias("payroll"))
