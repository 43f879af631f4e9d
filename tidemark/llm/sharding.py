"""Balanced shards that keep linked documents together, by label propagation.

Documents with the same text are linked.  Groups that take up a good part of a
shard are few; they are given whole shards and the remaining places first.  Each
other document starts in a shard given by its id.  In each round Spark joins
move documents towards the shard that most of their links lead to, as far as
documents without links and those that leave make room there.  That ends when a
round brings no more documents together.  At last the shards are made exactly
even: groups that are still apart, and what is over a shard's size, fill the
free places one group after another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.workspace import shared_root

#: Rows that are numbered together at most, on average.
NUMBERED = 2000

#: Groups of more than this part of a shard are placed first.
LARGE = 1 / 8


def _spread(values: list[int]) -> F.Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents into `shards` shards whose numbers of documents differ by one at most.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Returns per
    document `doc_id`, `size` (UTF-8 bytes of the text plus 16), `text_crc32`,
    `shard`, `slot` (its place in the shard, without gaps from 0) and `linked`
    (number of documents with the same text, itself included).  Null texts count
    as empty.  Rows with a null or repeated doc_id are dealt out like others.
    Links are cut only where quotas ask for it: in groups larger than the places
    left in a shard, and in a group or two at the end of each shard.
    """
    shared_root(docs.sparkSession)  # sets the checkpoint folder
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text)).alias("twin"))
    base = base.withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, text_crc32), {shards}L)")).checkpoint()
    twins = base.groupBy("twin").agg(F.count("*").alias("linked")).where("linked > 1")
    base = base.join(twins, "twin", "left").withColumn("linked", F.coalesce("linked", F.lit(1))).checkpoint()
    total = base.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    large = max(1, int(total / shards * LARGE))
    groups = [(r.twin, r.linked) for r in twins.where(F.col("linked") > large).collect()]  # shards / LARGE at most
    ranges, room = _place_large(groups, quota)
    cells = max(1, total // (shards * NUMBERED))
    cut = F.when(F.col("linked") > NUMBERED, F.expr(f"pmod(xxhash64(doc_id, 98), ceil(linked / {NUMBERED}))")).otherwise(0)
    first = base.where(F.col("linked") > large).withColumns({"cell": F.lit(-1).cast("long"), "cut": cut})
    ranges = docs.sparkSession.createDataFrame(ranges, "twin long, start long, end long, target long")
    first = _number(first, "twin").join(F.broadcast(ranges), "twin").where("slot >= start and slot < end")
    first = first.withColumn("shard", F.col("target")).drop("slot", "start", "end", "target")

    others = base.where(F.col("linked").between(2, large))
    others = _gather(others, room, shards).withColumns({"cell": F.expr(f"pmod(twin, {cells}L)"), "cut": cut})
    single = base.where("linked = 1").withColumns({"cell": F.expr(f"{cells} + pmod(xxhash64(doc_id, 99), {cells}L)"), "cut": F.lit(0)})
    placed = _number(first.unionByName(others).unionByName(single), "shard").checkpoint()

    # Groups that are still apart wait in further shards without any places of their own.
    sizes, quota = _sizes(placed, 2 * shards), quota + [0] * shards
    over = [max(0, n - q) for n, q in zip(sizes, quota, strict=True)]
    free = [max(0, q - n) for n, q in zip(sizes, quota, strict=True)]
    over_before, free_until = [sum(over[:s]) for s in range(2 * shards)], [sum(free[: s + 1]) for s in range(shards)]
    own = (F.col("shard") + 1).cast("int")
    spare = F.col("slot") - F.element_at(_spread(quota), own)  # 0 or more: has to leave
    placed = placed.withColumn("turn", F.when(spare >= 0, F.element_at(_spread(over_before), own) + spare))
    target = F.size(F.filter(_spread(free_until), lambda until: until <= F.col("turn")))
    placed = placed.withColumn("target", F.when(F.col("turn").isNotNull(), target))
    last = F.element_at(_spread([quota[s] - free_until[s] for s in range(shards)]), F.col("target") + 1)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce("target", F.col("shard").cast("int")).alias("shard"),
        F.coalesce(last + F.col("turn"), "slot").alias("slot"),
        "linked",
    )


def _place_large(groups: list[tuple[int, int]], quota: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Ranges of each group's documents with their shard, and the places left: as few shards a group as there can be."""
    ranges, room = [], list(quota)
    for twin, linked in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < linked:
            fits = [s for s, r in enumerate(room) if r >= linked - start]
            shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            end = min(linked, start + room[shard])
            ranges.append((twin, start, end, shard))
            room[shard] -= end - start
            start = end
    return ranges, room


def _gather(docs: DataFrame, room: list[int], shards: int) -> DataFrame:
    """Bring linked documents together, round by round; groups still apart at the end get a shard from `shards` on."""
    before, turn = None, 0
    while True:
        votes = docs.groupBy("twin", "shard").agg(F.count("*").alias("votes"))
        most = F.max_by("shard", F.struct("votes", F.xxhash64("twin", "shard", F.lit(turn)))).alias("target")
        apart = votes.groupBy("twin").agg(most, F.count("*").alias("parts")).where("parts > 1").drop("parts")
        docs = docs.join(apart, "twin", "left")
        inside, asked = np.zeros(shards), np.zeros((shards, shards))
        for r in docs.groupBy("shard", "target").count().collect():
            inside[r.shard] += r["count"]
            if r.target is not None and r.target != r.shard:
                asked[r.shard, r.target] = r["count"]
        if not asked.any() or (before is not None and asked.sum() >= before):
            waiting = F.expr(f"{shards} + pmod(twin, {shards}L)")
            return docs.withColumn("shard", F.when(F.col("target").isNotNull(), waiting).otherwise(F.col("shard"))).drop("target")
        share = F.element_at(F.array(*map(F.lit, _shares(asked, np.array(room) - inside))), (F.col("target") + 1).cast("int"))
        goes = F.col("target").isNotNull() & (F.expr(f"pmod(xxhash64(doc_id, {turn}), 1000000) / 1000000") < share)
        docs = docs.withColumn("shard", F.when(goes, F.col("target")).otherwise(F.col("shard"))).drop("target").checkpoint()
        before, turn = asked.sum(), turn + 1


def _shares(asked: np.ndarray, room: np.ndarray) -> list[float]:
    """Share of the documents asking for each shard that can go there; those that leave it make room."""
    share = np.ones(len(room))
    while True:
        less = np.minimum(share, np.maximum(room + asked @ share, 0) / np.maximum(asked.sum(0), 1))
        if (share - less).max() < 1e-4:
            return less.tolist()
        share = less


def _number(docs: DataFrame, by: str) -> DataFrame:
    """Number the documents of each `by` in `slot`: running totals over small cells, then places within each cell."""
    cell = [by, "cell", "cut"]
    counts = docs.groupBy(*cell).agg(F.count("*").alias("n"))
    earlier = counts.withColumn("earlier", F.sum("n").over(Window.partitionBy(by).orderBy("cell", "cut")) - F.col("n")).drop("n")
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("twin", "doc_id", "text_crc32")) - 1
    return docs.withColumn("within", within).join(earlier, cell).withColumn("slot", F.col("earlier") + F.col("within")).drop("earlier", "within")


def _sizes(base: DataFrame, shards: int) -> list[int]:
    """Number of documents in each shard."""
    found = {r.shard: r["count"] for r in base.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]
