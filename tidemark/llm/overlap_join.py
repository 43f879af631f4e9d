"""Exact similarity join of documents on their word shingles, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their sets of distinct
n-word shingles is at least a given percentage.

1. *Meeting.*  All shingles are put in one order, rare ones first.  Of a set of
   s shingles a linked set lacks at most d, so two linked sets have a shingle in
   common among the first d + 1 of each.  Documents that meet in one of these
   form candidate groups.  Common shingles, such as those of a passage that many
   documents quote, are hardly ever among the first, so they bring no unrelated
   documents together.  Blocks of documents ask how often their shingles occur
   in the whole corpus; a shingle that no other set has is no meeting point.
2. *Search.*  Each group is searched with DivideSkip: an inverted list per
   shingle holds the documents that have it.  For each document the longest of
   its lists are set aside, the short ones are heap-merged, and a document that
   occurs often enough in them is looked up in the long ones by binary search.
   It is linked if it reaches the required overlap.

A large group is cut into pieces of bounded size and each pair of pieces is
searched by a task of its own, so no task holds a whole group.  Tasks return
the links that connect their documents, never all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks
from tidemark.llm.components import components
from tidemark.llm.textbytes import U, mix, shares, shingle_sets
from tidemark.plans.workspace import new_workspace, shared_root

#: Shingles that one search holds at most per piece of a large group.
PIECE_SHINGLES = 500_000

#: Binary searches made at once.
PROBES = 1 << 16

#: Weighs a binary search against a merge step when lists are divided; merging is by far the slower one here.
MERGE_COST = 0.001


def set_mark(shingles: np.ndarray) -> int:
    """Names a shingle set in candidate groups, where equal sets count as one."""
    return int(mix(shingles).sum(dtype=U)) >> 1


def _describe(n: int):
    """Of each document the size and a fingerprint of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_mark(s), int(mix(s ^ U(0x5851F42D4C957F2D)).sum(dtype=U)) >> 1) for s in shingle_sets(batch.column("text"), n)]
            size, a, b = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], [])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, a, b], ["doc_id", "n_shingles", "set_a", "set_b"])

    return run


def rarest(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Places of a set's rarest shingles: as many as a linked set can lack, and one more."""
    lacks = len(shingles) - -(-percent * len(shingles) // 100)
    return np.lexsort((shingles, common))[: lacks + 1]


def _block_sets(block: pa.Table, n: int) -> dict[int, np.ndarray]:
    """The distinct shingle sets of a block of documents, empty ones left out."""
    return {set_mark(s): s for s in shingle_sets(block["text"], n) if len(s)}


def _ask(n: int, shares: int):
    """How many sets of a block hold each of its shingles, to be added up over all blocks."""

    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        known, times = np.unique(np.concatenate([np.zeros(0, U), *_block_sets(block, n).values()]), return_counts=True)
        return blocks.questions(key[0].as_py(), known, times.astype(np.uint32), shares, (known >> U(32)).astype(np.uint32))

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """How common each shingle is: 0 if one set has it, else the number of sets on a scale of 16 steps for each doubling up to 2**16."""
    keys, cuts = blocks.unpacked(asked["keys"], np.uint32)
    times, _ = blocks.unpacked(asked["notes"], np.uint32)
    _, word = np.unique(keys, return_inverse=True)
    total = np.bincount(word, times)
    return blocks.replies(asked, np.minimum(16 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)[word], cuts)


def _meeting_points(n: int, percent: int, shares: int):
    """The rarest shingles of each set of a block, but for those that no other set has."""

    def run(_: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _block_sets(block, n)
        known = np.unique(np.concatenate([np.zeros(0, U), *sets.values()]))
        common = blocks.answered(known, answers, shares, np.uint8)
        points, marks = [np.zeros(0, U)], [np.zeros(0, np.int64)]
        for mark, shingles in sets.items():
            seen = common[np.searchsorted(known, shingles)]
            first = rarest(shingles, percent, seen)
            first = first[seen[first] > 0]
            points.append(shingles[first])
            marks.append(np.full(len(first), mark))
        return pa.table({"point": np.concatenate(points).view(np.int64), "mark": np.concatenate(marks)})

    return run


def meetings(known: DataFrame, n: int, percent: int, count: int) -> DataFrame:
    """Links that connect the shingle sets, named by their marks, that have a meeting point in common."""
    spark = known.sparkSession
    by_block = blocks.in_blocks(known, count).groupBy("block")
    answers = by_block.applyInArrow(_ask(n, count), blocks.QUESTIONS).groupBy("share").applyInArrow(_answer, blocks.ANSWERS)
    path = new_workspace(spark, "meeting-points")
    by_block.cogroup(answers.groupBy("block")).applyInArrow(_meeting_points(n, percent, count), "point long, mark long").write.parquet(path)
    points = spark.read.parquet(path)
    shared = points.groupBy("point").agg(F.min("mark").alias("b"), F.max("mark").alias("last")).where("b < last")
    return points.join(shared, "point").where("mark > b").select(F.col("mark").alias("a"), "b")


class InvertedLists:
    """Inverted lists over shingle sets, searched for the documents that share enough shingles with a given one."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets)
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((docs, tokens))
        self.docs = docs[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        #: List and document in one ascending number, so one binary search finds a document in a given list.
        self.places = np.repeat(np.arange(len(self.tokens)), self.ends - self.starts) * len(sets) + self.docs

    def lists_of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the lists of those shingles that have one, longest first."""
        at = np.minimum(np.searchsorted(self.tokens, shingles), len(self.tokens) - 1)
        at = at[self.tokens[at] == shingles]
        at = at[np.argsort(self.starts[at] - self.ends[at], kind="stable")]
        return self.starts[at], self.ends[at]

    def probe(self, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """In how many of the lists that begin at `starts` each document is, by a binary search in each."""
        sought = (self.places[starts] - self.docs[starts]) + docs[:, None]
        at = np.minimum(np.searchsorted(self.places, sought), len(self.places) - 1)
        return (self.places[at] == sought).sum(axis=1)

    def search(self, shingles: np.ndarray, percent: int, wanted: np.ndarray | None = None) -> Iterator[int]:
        """Documents whose set has at least `percent` per cent of Jaccard similarity with `shingles`.

        `wanted` marks the documents to look for, all by default; the caller may clear marks while it reads the results.
        """
        wanted = np.ones(len(self.sizes), bool) if wanted is None else wanted
        size = len(shingles)
        least = -(-percent * size // 100)  # the overlap with any similar set
        starts, ends = self.lists_of(shingles)
        if len(starts) < least:
            return
        longest = int(ends[0] - starts[0])
        aside = min(least - 1, int(least / (MERGE_COST * np.log2(longest + 1) + 1)))
        short = [self.docs[a:b] for a, b in zip(starts[aside:], ends[aside:], strict=True)]
        short = [docs[wanted[docs]].tolist() for docs in short]
        merged = [(doc, sum(1 for _ in times)) for doc, times in groupby(heapq.merge(*short))]
        docs, seen = np.array(merged, np.int64).reshape(-1, 2).T
        need = -(-percent * (size + self.sizes[docs]) // (100 + percent))
        near = seen + aside >= need
        docs, seen, need = docs[near], seen[near], need[near]
        while len(docs):
            now = slice(0, 1 + PROBES // (aside + 1))
            yield from (doc for doc in docs[now][seen[now] + self.probe(docs[now], starts[:aside]) >= need[now]].tolist() if wanted[doc])
            left = now.stop + np.flatnonzero(wanted[docs[now.stop :]])
            docs, seen, need = docs[left], seen[left], need[left]


def _search(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links that connect the similar documents of a group, or of two pieces of a large one."""
        table = table.sort_by("side")
        ids, listed = table["doc_id"].to_numpy(), int((table["side"].to_numpy() == 0).sum())
        if not listed:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets = list(shingle_sets(table["text"], n))
        lists = InvertedLists(sets[:listed])
        group = np.arange(len(ids))
        found: list[tuple[int, int]] = []
        for i in range(listed if listed < len(ids) else 0, len(ids)):
            # What is connected with a document already need not be found again.
            wanted = group[:listed] != group[i]
            if not wanted.any():
                continue
            for k in lists.search(sets[i], percent, wanted):
                found.append((int(ids[i]), int(ids[k])))
                joined = group == group[k]
                group[joined] = group[i]
                wanted[joined[:listed]] = False
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links of at least `percent` per cent Jaccard similarity.

    `docs` needs `doc_id` (unique) and `text`; other columns are ignored.
    Returns `doc_id`, `n_shingles` (size of its shingle set) and `component_id`,
    the smallest doc_id that links lead to, itself included.  A null or blank
    text has an empty set and no links; a text of fewer than n words has its
    whole word sequence as its only shingle.  A row without doc_id is returned
    with its set's size and no component.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null")
    count = shares(docs.sparkSession, texts)
    sets = texts.mapInArrow(_describe(n), "doc_id long, n_shingles long, set_a long, set_b long")
    # One document stands for all with the same set; the others follow it.
    shared_root(docs.sparkSession)  # sets the checkpoint folder
    sets = sets.checkpoint()
    equal = sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    sets = sets.join(equal, ["set_a", "set_b", "n_shingles"], "left")

    groups = components(meetings(known, n, percent, count))
    members = groups.union(groups.select("component", "component").distinct()).select(F.col("node").alias("set_a"), "component")
    members = members.join(sets.where("doc_id = first").select("set_a", "doc_id", "n_shingles"), "set_a").drop("set_a").checkpoint()

    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("n")).where("n > 1")
    small = max(1, -(-(weights.agg(F.sum("weight")).first()[0] or 0) // PIECE_SHINGLES))
    cut = F.ceil(F.col("weight") / PIECE_SHINGLES)
    placed = (
        members.join(weights, "component")
        .withColumn("pieces", cut)
        .withColumn("own", F.expr("pmod(xxhash64(doc_id), pieces)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, pieces - 1)")))
        .select(
            "doc_id",
            F.when(F.col("pieces") > 1, F.expr("xxhash64(component) & 9223372036854775807")).otherwise(F.expr(f"-1 - pmod(xxhash64(component), {small})")).alias("block"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        )
    )
    links = known.join(placed, "doc_id").groupBy("block", "low", "high").applyInArrow(_search(n, percent), "a long, b long")
    similar = components(links)
    return sets.join(similar.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )
