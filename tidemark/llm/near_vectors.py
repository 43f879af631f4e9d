"""Near-duplicate embeddings, found by sorted projection passes.

In each pass every vector gets a key of random hashes, one bit per random
direction: the side of it on which the vector lies.  Vectors of a label are
sorted by that key, so similar ones tend to stand close together, and each is
compared with a bounded number of those after it, block by block as matrix
products.  Each pass draws other directions and so gives a pair another chance.
The more vectors a label has, and the closer together they all are, the more of
them stand between two similar ones, so the window is wide and larger labels
get more passes.  The pairs that reach the threshold are united across passes.

Equal vectors are represented by one of them.  Every link of a vector lies
within its group, so in the end each group is compared in full, in pieces of
bounded size; that counts the links of groups larger than the window, too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, forest
from tidemark.plans.workspace import shared_root

#: Vectors that one task compares with each other at most.
PIECE = 2000

#: Bits of a sort key.
BITS = 60

#: Share of pairs at the threshold that all passes together may miss, in labels as crowded as `CROWDED`.
MISSED = 0.001

#: Cosine that any two vectors of a label are expected to have; 0 would mean that they are spread evenly.
CROWDED = 0.5


def unit(vectors: pa.Array, dim: int) -> np.ndarray:
    """Vectors of one dimension as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # else squares of extreme values leave the range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def passes_needed(vectors: Column, threshold: float, window: int) -> Column:
    """Passes after which at most `MISSED` of the pairs at the threshold are not found, for a label's number of vectors.

    A pass finds a pair if the two agree in so many bits that no more than
    `window` vectors share them.  Each bit splits off those on the other side.
    """
    agree, others = (1 - math.acos(min(cosine, 1.0)) / math.pi for cosine in (threshold, CROWDED))
    found = F.pow(F.greatest(vectors / window, F.lit(1.0)), F.lit(-math.log(agree) / math.log(others)))
    return F.coalesce(F.ceil(math.log(MISSED) / F.log(1 - found)), F.lit(1))  # null if every pass finds all


def sort_keys(seed: int):
    """A row for each vector and each of its `passes` with the vector's key in that pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                vectors = unit(rows.column("embedding"), int(dim))
                passes = rows.column("passes").to_numpy()
                rows = rows.drop_columns(["passes"])
                for k in range(passes.max()):
                    if (passes <= k).any():
                        more = passes > k
                        rows, vectors, passes = rows.filter(pa.array(more)), vectors[more], passes[more]
                    directions = np.random.default_rng([seed, k, int(dim)]).normal(size=(int(dim), BITS))
                    bits = (vectors @ directions > 0).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(bits), k)), pa.array(bits @ (1 << np.arange(BITS)[::-1])), *rows.columns], ["pass", "key", *rows.schema.names]
                    )

    return run


def compare_neighbours(window: int, threshold: float):
    """Links between vectors of a pass and label that are at most `window` places apart in the sorted rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            before = table.slice(max(0, len(table) - window)).combine_chunks().to_batches()[0] if len(table) else None
            ids = table["vec_id"].to_numpy()
            group = np.stack([table[c].to_numpy() for c in ("pass", "dim", "label")])
            starts = np.flatnonzero(np.append(True, (np.diff(group) != 0).any(0)))
            for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                if end - start < 2:
                    continue
                vectors = unit(table["embedding"].slice(start, end - start).combine_chunks(), int(group[1, start]))
                for i in range(0, end - start, window):
                    near = vectors[i : i + window] @ vectors[i : i + 2 * window].T >= threshold
                    np.fill_diagonal(near, False)
                    a, b = np.nonzero(near)
                    if len(a):
                        x, y = forest(ids[start + i + a], ids[start + i + b])
                        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    return run


def count_links(threshold: float):
    """For the vectors of a piece, the number of others in the same group, or the other piece, that they are linked with."""

    def run(table: pa.Table) -> pa.Table:
        side, ids, copies = (table[c].to_numpy() for c in ("side", "vec_id", "copies"))
        group, dims = table["component"].to_numpy(), table["dim"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        for dim in np.unique(dims):
            one, two = (np.flatnonzero((dims == dim) & (side == s)) for s in (0, 1))
            vectors = {i: unit(table["embedding"].take(pa.array(x)).combine_chunks(), int(dim)) for i, x in enumerate((one, two)) if len(x)}
            alone = not (side == 1).any()
            for i in range(0, len(one), 500) if alone or len(two) else ():
                rows, others = one[i : i + 500], one if alone else two
                linked = (vectors[0][i : i + 500] @ vectors[0 if alone else 1].T >= threshold) & (group[rows][:, None] == group[others])
                linked &= ids[rows][:, None] != ids[others]
                links[rows] += linked @ copies[others]
                if not alone:
                    links[others] += copies[rows] @ linked
        return pa.table({"first": ids, "links": links})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, passes: int = 16, window: int = 1000, seed: int = 11) -> DataFrame:
    """Links between embeddings of the same label with a cosine of at least `threshold`.

    `vectors` needs `vec_id` (unique), `embedding` (array of numbers) and
    `label` (integer); other columns are ignored.  Returns per vector `vec_id`,
    `n_links` (other vectors linked with it), `component_id` (smallest vec_id
    that links lead to, itself included) and `kept` (whether that is itself).
    A vector is linked with nothing if it or its label is null, if it is empty or
    zero, or holds a null or non-finite number; vectors of different length are
    never linked.  A row without vec_id gets no links and a null component.
    A label gets `passes` passes, or more if its size asks for them.
    """
    spark = vectors.sparkSession
    shared_root(spark)  # sets the checkpoint folder
    usable = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    known = rows.where(usable).withColumn("dim", F.size("embedding").cast("long"))
    same = ["label", "dim", "hash_a", "hash_b"]
    known = known.withColumns({"hash_a": F.xxhash64("embedding"), "hash_b": F.xxhash64(F.lit(1), "embedding")})
    firsts = known.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    members = known.select("vec_id", *same).join(firsts, same).select("vec_id", "first", "copies")
    distinct = known.join(firsts.select(F.col("first").alias("vec_id"), "copies"), "vec_id").select("vec_id", "label", "dim", "copies", "embedding")

    kind = known.schema["embedding"].dataType.simpleString()
    needed = F.greatest(F.lit(passes), passes_needed(F.count("*"), threshold, window)).cast("long")
    needed = firsts.groupBy("label", "dim").agg(needed.alias("passes"))
    keyed = distinct.drop("copies").join(needed, ["label", "dim"]).select("vec_id", "label", "dim", "embedding", "passes")
    keyed = keyed.mapInArrow(sort_keys(seed), f"pass long, key long, vec_id long, label long, dim long, embedding {kind}")
    # Labels stand elsewhere in each pass, so that the same one isn't always cut by the end of a partition.
    order = ["pass", F.xxhash64("pass", "label"), "dim", "label", "key", "vec_id"]
    keyed = keyed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    groups = components(keyed.mapInArrow(compare_neighbours(window, threshold), "a long, b long"))
    groups = groups.union(groups.select("component", "component").distinct())

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    shared = max(1, groups.count() // PIECE)
    placed = (
        groups.join(sizes, "component")
        .withColumn("pieces", F.ceil(F.col("n") / PIECE))
        .withColumn("own", F.expr("pmod(xxhash64(node), pieces)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, pieces - 1)")))
        .select(
            F.col("node").alias("vec_id"),
            "component",
            F.when(F.col("pieces") > 1, F.col("component")).otherwise(F.expr(f"-1 - pmod(xxhash64(component), {shared})")).alias("block"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        )
    )
    links = distinct.join(placed, "vec_id").groupBy("block", "low", "high").applyInArrow(count_links(threshold), "first long, links long")
    links = links.groupBy("first").agg(F.sum("links").alias("links"))
    found = members.join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    found = found.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
