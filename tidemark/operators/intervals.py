"""Measures over history's validity intervals: real changes, tenure, cost and headcount movement.

Time is never expanded into days, and no interval into the months it covers: an
interval contributes where it begins and where it ends, and running sums carry
its effect over the months between.  A version valid for two centuries costs
as much as one valid for a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ntz, group_key
from tidemark.operators.timeline import DEFAULT_POLICY, SkewPolicy, scan_timeline
from tidemark.spec import EMPLOYEE_SPEC, IS_ACTIVE, VALID_FROM, VALID_TO, ChangeLogSpec


def _micros(t: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), t)


def _month(t: Column) -> Column:
    return F.trunc(t.cast("date"), "month")


def compact_history(
    hist: DataFrame, spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Merge neighbouring versions with the same attributes and activity flag.

    One row per unbroken run: the shared values, the first version's
    ``valid_from``, the last one's ``valid_to`` and the number of ``versions``
    merged.  NULL equals NULL and text compares exactly.
    """
    keys, values = list(spec.keys), [*spec.attributes, IS_ACTIVE]
    numbered = hist.select(*keys, *values, VALID_FROM, VALID_TO, F.lit(1).cast("long").alias("_one"))
    seen = scan_timeline(
        numbered, keys, VALID_FROM, previous=[*values, VALID_FROM], following=[*values, VALID_FROM],
        running=[("_one", "_number")], policy=policy,
    )

    def same_as(side: str) -> Column:
        same = F.col(f"{side}_{VALID_FROM}").isNotNull()
        for c in values:
            same = same & F.col(c).eqNullSafe(F.col(f"{side}_{c}"))
        return same

    edges = seen.select(*keys, *values, VALID_FROM, VALID_TO, "_number", (~same_as("previous")).alias("_starts"), (~same_as("following")).alias("_stops"))
    # Only the first and the last version of a run are left, so a run's end follows its start.
    edges = edges.where("_starts OR _stops")
    paired = scan_timeline(edges, keys, VALID_FROM, following=[VALID_TO, "_number"], policy=policy).where("_starts")
    last = F.when(F.col("_stops"), F.col("_number")).otherwise(F.col("following__number"))
    end = F.when(F.col("_stops"), F.col(VALID_TO)).otherwise(F.col(f"following_{VALID_TO}"))
    return paired.select(*keys, *values, VALID_FROM, end.alias(VALID_TO), (last - F.col("_number") + 1).alias("versions"))


def active_seconds(hist: DataFrame, until: Column, spec: ChangeLogSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Each key's total active time before ``until`` as ``active_s``, in whole seconds.

    The fraction of a second is dropped once, from the total.  Keys never active get 0.
    """
    end = F.least(F.coalesce(F.col(VALID_TO), until), until)
    length = F.when(F.col(IS_ACTIVE) & (F.col(VALID_FROM) < until), _micros(end) - _micros(F.col(VALID_FROM))).otherwise(F.lit(0))
    return hist.groupBy(*spec.keys).agg(F.sum(length.cast("long")).alias("_us")).select(*spec.keys, F.expr("_us div 1000000").alias("active_s"))


def cost_by_month(
    hist: DataFrame,
    until: Column,
    rate: str = "salary",
    group: str = "department",
    spec: ChangeLogSpec = EMPLOYEE_SPEC,
    policy: SkewPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """What active versions cost per calendar month and group when ``rate`` is a yearly amount.

    A version costs its rate for the share of the calendar year that it is valid, up
    to ``until``.  Returns ``month`` (its first day), the group (spelled in lower case
    with single spaces), the distinct ``employees`` active there in the month, and
    ``cost``.  Sums are exact decimals up to the last division.
    """
    keys = list(spec.keys)
    end = F.least(F.coalesce(F.col(VALID_TO), until), until)
    active = hist.where(F.col(IS_ACTIVE) & (F.col(VALID_FROM) < until)).select(
        *keys,
        group_key(group).alias(group),
        F.coalesce(F.concat(F.lit("="), group_key(group)), F.lit("")).alias("_group"),  # NULL is a group like any other
        F.coalesce(F.col(rate), F.lit(0)).cast("decimal(12,2)").alias("_rate"),
        F.col(VALID_FROM),
        end.alias("_end"),
        _month(F.col(VALID_FROM)).alias("_first"),
        _month(F.timestamp_add("MICROSECOND", F.lit(-1), end)).alias("_last"),
    )
    # An employee counts once a month: a version adds only months after the ones that the previous one reached.
    active = scan_timeline(active, [*keys, "_group"], VALID_FROM, previous=["_last"], policy=policy)
    counted_from = F.greatest(F.col("_first"), F.add_months(F.coalesce(F.col("previous__last"), F.lit("0001-01-01").cast("date")), 1))
    next_month = F.add_months(F.col("_first"), 1)

    def micros(day: Column) -> Column:
        return _micros(day.cast("timestamp_ntz"))

    nothing = F.lit(0).cast("decimal(12,2)")
    one_month = F.col("_first") == F.col("_last")
    start_us = F.when(one_month, _micros(F.col("_end"))).otherwise(micros(next_month)) - _micros(F.col(VALID_FROM))
    end_us = _micros(F.col("_end")) - micros(F.col("_last"))

    def step(month: Column, employees: int | Column, rate_change: Column, part: Column) -> Column:
        """A month in which the group's employees or full monthly rate change, or part of the month is paid."""
        people = F.lit(employees).cast("long") if isinstance(employees, int) else employees
        return F.struct(month.alias("month"), people.alias("people"), rate_change.alias("rate"), part.cast("decimal(38,2)").alias("part"))

    rate_ = F.col("_rate")
    new_months = counted_from <= F.col("_last")
    whole = ~one_month
    steps = F.array(
        step(F.col("_first"), 0, nothing, rate_ * start_us.cast("decimal(20,0)")),
        F.when(whole, step(F.col("_last"), 0, -rate_, rate_ * end_us.cast("decimal(20,0)"))),
        F.when(whole, step(next_month, 0, rate_, nothing)),
        F.when(new_months, step(counted_from, 1, nothing, nothing)),
        F.when(new_months, step(F.add_months(F.col("_last"), 1), -1, nothing, nothing)),
    )
    changes = active.select(group, F.explode(F.array_compact(steps)).alias("s")).groupBy(group, "s.month").agg(
        F.sum("s.people").alias("people"), F.sum("s.rate").alias("rate"), F.sum("s.part").alias("part")
    )
    # From here on there is one row per group and month at most.
    w = Window.partitionBy(group).orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.add_months(F.coalesce(F.lead("month").over(w), F.add_months(F.col("month"), 1)), -1)
    running = changes.select(
        group, "month", F.sum("people").over(upto).alias("employees"), F.sum("rate").over(upto).alias("rate"), "part", last.alias("_last")
    )
    months = running.where("employees > 0").withColumn("m", F.explode(F.expr("sequence(month, _last, interval 1 month)")))
    month_us = (micros(F.add_months(F.col("m"), 1)) - micros(F.col("m"))).cast("decimal(13,0)")
    year_us = micros(F.add_months(F.trunc("m", "year"), 12)) - micros(F.trunc("m", "year"))
    paid = F.when(F.col("m") == F.col("month"), F.col("part")).otherwise(F.lit(0)) + F.col("rate").cast("decimal(24,2)") * month_us
    return months.select(F.col("m").alias("month"), group, "employees", (paid.cast("double") / year_us).alias("cost"))


def group_movement(
    hist: DataFrame, group: str = "department", spec: ChangeLogSpec = EMPLOYEE_SPEC, policy: SkewPolicy | None = DEFAULT_POLICY
) -> DataFrame:
    """Monthly roll-forward of active headcount per group.

    Compares each version with the key's preceding one.  Becoming active is
    ``joined`` the first time and ``returned`` later; becoming inactive is
    ``departed`` from the old group; a change of group while active is
    ``moved_out`` and ``moved_in``.  One row per ``month`` (its first day) and group
    with any movement; ``closing`` is the headcount at the month's end, which is
    the previous closing plus what came in and minus what went out.
    """
    keys = list(spec.keys)
    counted = hist.select(*keys, VALID_FROM, group_key(group).alias("_group"), F.coalesce(F.col(IS_ACTIVE), F.lit(False)).cast("long").alias("_on"))
    seen = scan_timeline(counted, keys, VALID_FROM, previous=["_group", "_on"], running=[("_on", "_times")], policy=policy)
    on, was = F.col("_on") == 1, F.coalesce(F.col("previous__on"), F.lit(0)) == 1
    here, there = F.col("_group"), F.col("previous__group")
    moved = on & was & ~here.eqNullSafe(there)

    def move(kind: str, where: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), where.alias("where"))

    moves = F.array_compact(F.array(
        F.when(on & ~was, F.when(F.col("_times") == 1, move("joined", here)).otherwise(move("returned", here))),
        F.when(moved, move("moved_in", here)),
        F.when(moved, move("moved_out", there)),
        F.when(~on & was, move("departed", there)),
    ))
    kinds = ["joined", "returned", "moved_in", "moved_out", "departed"]
    per_month = seen.select(_month(F.col(VALID_FROM)).alias("month"), F.explode(moves).alias("m")).groupBy("month", F.col("m.where").alias(group)).agg(
        *[F.count_if(F.col("m.kind") == kind).alias(kind) for kind in kinds]
    )
    # One row per group and month at most is left for the running balance.
    upto = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.expr("joined + returned + moved_in - moved_out - departed")).over(upto)
    return per_month.withColumn("closing", balance)
