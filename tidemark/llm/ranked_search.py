"""Ranked full-text search over an inverted index that Spark builds and searches in shards.

A shard is an inverted index of a few thousand documents.  A term's list is cut into
blocks of compressed postings, each stored with the greatest impact in it.  The search
(Block-Max MaxScore) orders the lists of an item's terms by the most that each can add.
The lists that cannot lift a document over the current threshold by themselves are
non-essential: candidates come from the other lists only, and a candidate that the block
maxima show to stay below the threshold is rejected before a non-essential block is
decompressed.  Each shard returns its best documents, and Spark merges these.

Scores are whole numbers.  With N documents that have terms, L terms in all of them, n in
one document, df documents that hold a term and tf of its occurrences in the document:

    weight   = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    length   = 50 + 50 n N div L
    impact   = 1000000000 tf div (1000 tf + 20 length)
    score    = sum of weight * impact over the distinct terms of the item
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.textbytes import PIECE, flat, words
from tidemark.plans.workspace import new_workspace

#: Bytes other than digits, letters and those of characters beyond ASCII separate terms.
SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of text to a shard, postings to a block, distinct terms searched for at once.
SHARD, BLOCK, TERMS = 32 << 20, 128, 200_000
#: Documents that the search looks at before it sets its first threshold; each further step doubles.
STEP = 512
#: Groups in which the results of shards are merged before they meet.
MERGES = 256

LISTS = "shard long, term long, n long, blocks binary, postings binary"
#: A block's first document, its greatest impact, where its postings end, and how many there are of how many bytes.
HEAD = np.dtype([("first", np.int32), ("impact", np.int32), ("end", np.int32), ("n", np.int16), ("width", np.int16)])


def terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and 64-bit hash of each term, in order, for pieces of about `PIECE` bytes cut between terms."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + PIECE, end)
        while stop < end and not SEPARATES[data[stop]]:  # look for the end of the term in growing steps
            gap = np.flatnonzero(SEPARATES[data[stop : stop + 4096]])
            stop = stop + int(gap[0]) if len(gap) else min(stop + 4096, end)
        row = int(np.searchsorted(offsets, at, "right")) - 1
        last = int(np.searchsorted(offsets, stop, "left"))
        inner = np.concatenate([[0], offsets[row + 1 : last] - at, [stop - at]])
        _, _, hashes, rows = words(data[at:stop], inner, SEPARATES)
        yield np.repeat(np.arange(row, row + len(inner) - 1), np.diff(rows)), hashes
        at = stop


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs = total = 0
    for batch in batches:
        data, offsets = flat(batch["text"])
        counts = np.zeros(batch.num_rows, np.int64)
        for rows, _ in terms(data, offsets):
            counts += np.bincount(rows, minlength=batch.num_rows)
        docs, total = docs + int((counts > 0).sum()), total + int(counts.sum())
    yield pa.record_batch([pa.array([docs], pa.int64()), pa.array([total], pa.int64())], ["docs", "terms"])


def impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * length)


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values that lie one after another in `data`."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def pack_shard(shard: int, doc_ids: np.ndarray, rows: np.ndarray, hashes: np.ndarray, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The inverted index of one shard: a row for each term, and one with term 0 that lists the documents."""
    length = 50 + 50 * np.bincount(rows, minlength=len(doc_ids)).astype(np.int64) * n_docs // n_terms
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))
    tf = np.diff(np.append(new, len(rows)))
    rows, hashes = rows[new], hashes[new]
    lists = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(lists, len(rows)))
    # Blocks begin at every BLOCK-th posting of a list.
    within = np.arange(len(rows)) - np.repeat(lists, sizes)
    blocks = np.flatnonzero(within % BLOCK == 0)
    counts = np.diff(np.append(blocks, len(rows)))
    gaps = np.diff(rows, prepend=0)
    gaps[blocks] = 0
    most = np.maximum.reduceat(np.maximum(gaps, tf), blocks)
    width = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
    ends = np.cumsum(2 * width * counts)
    # Each block holds its gaps, then its frequencies, in numbers of `width` bytes.
    packed = np.zeros(int(ends[-1]), np.uint8)
    wide, start = np.repeat(width, counts), np.repeat(ends - 2 * width * counts, counts)
    at = start + (np.arange(len(rows)) - np.repeat(blocks, counts)) * wide
    for byte in range(4):
        some = wide > byte
        for values, shift in ((gaps, 0), (tf, np.repeat(counts, counts) * wide)):
            packed[(at + shift + byte)[some]] = (values[some] >> (8 * byte)) & 255
    head = np.zeros(len(blocks), HEAD)
    first = np.searchsorted(blocks, lists)
    per_list = np.diff(np.append(first, len(blocks)))
    list_start = np.append(0, ends)[first]
    head["first"], head["n"], head["width"] = rows[blocks], counts, width
    head["end"] = ends - np.repeat(list_start, per_list)
    head["impact"] = np.maximum.reduceat(impacts(tf, length[rows]), blocks)
    ids = np.concatenate([doc_ids, length]).astype(np.int64).view(np.uint8)
    head_cuts = np.append(first, len(blocks)) * HEAD.itemsize
    heads = pa.concat_arrays([_binary(head.view(np.uint8), head_cuts), pa.array([b""], pa.binary())])
    postings = pa.concat_arrays([_binary(packed, np.append(list_start, len(packed))), pa.array([ids.tobytes()], pa.binary())])
    names = np.append(hashes[lists].view(np.int64), 0)
    columns = [pa.array(np.full(len(names), shard)), pa.array(names), pa.array(np.append(sizes, 0)), heads, postings]
    return pa.record_batch(columns, ["shard", "term", "n", "blocks", "postings"])


def _build(n_docs: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, docs, rows, hashes = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            data, offsets = flat(batch["text"])
            ids = batch["doc_id"].to_numpy()
            row = 0
            while row < len(ids):  # as many rows as the shard has room for, one at least
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SHARD - size, "right")) - 1)
                before = sum(map(len, docs))
                for r, h in terms(data, offsets[row : end + 1]):
                    rows.append(r + before)
                    hashes.append(h)
                docs.append(ids[row:end])
                size, row = size + int(offsets[min(end, len(ids))] - offsets[row]), end
                if size >= SHARD or row < len(ids):
                    if sum(map(len, hashes)):
                        yield pack_shard(shard, np.concatenate(docs), np.concatenate(rows), np.concatenate(hashes), n_docs, n_terms)
                    shard, size, docs, rows, hashes = shard + 1, 0, [], [], []
        if sum(map(len, hashes)):
            yield pack_shard(shard, np.concatenate(docs), np.concatenate(rows), np.concatenate(hashes), n_docs, n_terms)

    return run


def write_index(docs: DataFrame, path: str) -> int:
    """Index every term of every document (`doc_id`, `text`) under `path`; returns how many documents have terms.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased.  Null texts have none.  Rows are documents of their own, even if
    they share a `doc_id`; those without one are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = texts.mapInArrow(_count_terms, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = sizes[0] or 0, sizes[1] or 1
    texts.mapInArrow(_build(n_docs, n_terms), LISTS).write.parquet(path)
    return n_docs


class PostingList:
    """One term's list in a shard; blocks are decompressed when they are first needed."""

    def __init__(self, blocks: bytes, postings: bytes, length: np.ndarray):
        self.head, self.postings, self.length = np.frombuffer(blocks, HEAD), postings, length
        self.first, self.impact = self.head["first"], self.head["impact"].astype(np.int64)
        self.most = int(self.impact.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the term's impact in each."""
        if i not in self.open:
            _, _, end, n, width = self.head[i].item()
            gaps, tf = np.frombuffer(self.postings, f"<u{width}", 2 * n, end - 2 * n * width).reshape(2, n)
            rows = self.first[i] + np.cumsum(gaps, dtype=np.int64)
            self.open[i] = rows, impacts(tf, self.length[rows])
        return self.open[i]

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Postings of the documents from `low` to `high`, the latter excluded."""
        a = max(int(np.searchsorted(self.first, low, "right")) - 1, 0)
        b = int(np.searchsorted(self.first, high, "left"))
        parts = [self.block(i) for i in range(a, b)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        inside = slice(*np.searchsorted(rows, [low, high]))
        return rows[inside], value[inside]

    def holders(self, rows: np.ndarray) -> np.ndarray:
        """The block in which each of the given documents would be."""
        return np.maximum(np.searchsorted(self.first, rows, "right") - 1, 0)


def best_documents(lists: list[tuple[int, PostingList]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a shard's `k` best documents for (weight, list) pairs, equal scores by ascending id."""
    lists = sorted(((w, x) for w, x in lists if w > 0), key=lambda pair: pair[0] * pair[1].most)
    reach = np.cumsum([0, *(w * x.most for w, x in lists)])
    ids, scores, threshold = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    low, step = 0, STEP
    while low < len(doc_ids):
        high = min(low + step, len(doc_ids))
        # Documents found in the lists before this one alone stay below the threshold.
        essential = int(np.searchsorted(reach[1:], threshold, "left"))
        total = np.zeros(high - low, np.int64)
        for w, x in lists[essential:]:
            rows, value = x.between(low, high)
            total[rows - low] += w * value
        found = np.flatnonzero(total)
        total = total[found]
        for at in range(essential - 1, -1, -1):
            w, x = lists[at]
            block = x.holders(found + low)
            hopeful = total + w * x.impact[block] + reach[at] >= threshold
            found, total, block = found[hopeful], total[hopeful], block[hopeful]
            for b in np.unique(block):
                rows, value = x.block(int(b))
                mine = slice(*np.searchsorted(block, [b, b + 1]))
                place = np.minimum(np.searchsorted(rows, found[mine] + low), len(rows) - 1)
                total[mine] += np.where(rows[place] == found[mine] + low, w * value[place], 0)
        good = total >= threshold
        ids, scores = np.append(ids, doc_ids[found[good] + low]), np.append(scores, total[good])
        order = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[order], scores[order]
        if len(ids) == k:
            threshold = max(int(scores[-1]), 1)
        low, step = high, 2 * step
    return ids, scores


def _search(asked, k: int):
    def run(shard: pa.Table) -> pa.Table:
        at = dict(zip(shard["term"].to_pylist(), range(len(shard)), strict=True))
        doc_ids, length = np.frombuffer(shard["postings"][at.pop(0)].as_py(), np.int64).reshape(2, -1)
        lists = {t: PostingList(shard["blocks"][i].as_py(), shard["postings"][i].as_py(), length) for t, i in at.items()}
        items, weights = asked.value
        out = [(item, *best_documents([(weights[t], lists[t]) for t in wanted if t in lists], doc_ids, k)) for item, wanted in items]
        number = np.repeat([x[0] for x in out], [len(x[1]) for x in out]).astype(np.int64)
        return pa.table({"item": number, "shard": np.full(len(number), shard["shard"][0].as_py()), "doc_id": np.concatenate([x[1] for x in out]), "score": np.concatenate([x[2] for x in out])})

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat(batch["text"])
        for rows, hashes in terms(data, offsets):
            yield pa.record_batch([batch["item_id"].take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _rounds(items: DataFrame) -> Iterator[list]:
    """Items with their distinct terms, as many at a time as have about `TERMS` terms together."""
    several, size = [], 0
    for row in items.toLocalIterator():
        several.append(row)
        size += len(row.terms)
        if size >= TERMS:
            yield several
            several, size = [], 0
    if several:
        yield several


def search(spark: SparkSession, index: str, n_docs: int, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` best documents in an index for each item (`item_id`, `text`), out of all that score above 0.

    Returns `item_id`, `rank` from 1, `doc_id` and `score`, the highest score first
    and equal ones by ascending `doc_id`.  Rows that share an `item_id` are one item
    with the terms of all their texts.  Items without terms get no rows.

    The items are searched for in rounds of about `TERMS` terms, which is what a task
    holds of them; each round reads the lists of its own terms in all shards.
    """
    lists = spark.read.schema(LISTS).parquet(index)
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", F.col("text").cast("string")).mapInArrow(_item_terms, f"item_id {kind}, term long")
    results = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for several in _rounds(asked.groupBy("item_id").agg(F.collect_set("term").alias("terms"))):
        wanted = spark.createDataFrame([(t,) for t in {t for row in several for t in row.terms}], "term long")
        mine = lists.join(F.broadcast(wanted), "term")
        held = {t: df for t, df in mine.groupBy("term").agg(F.sum("n")).collect()}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
        packed = spark.sparkContext.broadcast(([(i, row.terms) for i, row in enumerate(several)], weights))
        both = mine.select(*lists.columns).union(lists.where("term = 0"))
        found = both.groupBy("shard").applyInArrow(_search(packed, k), "item long, shard long, doc_id long, score long")
        order = [F.desc("score"), F.asc("doc_id")]
        group = F.pmod(F.xxhash64("shard"), F.lit(MERGES)).alias("merge")
        near = found.select("*", group).withColumn("rank", F.row_number().over(Window.partitionBy("item", "merge").orderBy(*order))).where(F.col("rank") <= k)
        best = near.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(several)], f"item long, item_id {kind}")
        results = results.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Index the documents in a scratch folder and find the `k` best of them for each item."""
    index = new_workspace(docs.sparkSession, "search-index")
    return search(docs.sparkSession, index, write_index(docs, index), items, k)
