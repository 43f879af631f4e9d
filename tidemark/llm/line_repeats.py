"""Lines that several documents share, kept only in the first of them.

Every line becomes a 128-bit hash of its trimmed, lower-cased form.  The hashes
are range-partitioned together with document and position, so the copies of a
line follow each other in document order, and a line that a third of all
documents hold is spread over as many tasks as it needs.  One pass over the
sorted hashes tells first occurrences from later ones.  What comes back is a
compressed bitmap of the lines that stay, for each document that loses some:
no text is shuffled to find them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import new_workspace

SPACE = b" \t\n\v\f\r"
#: Lines that a task hands on at once.
LINES = 1 << 16

HASHED = "high long, low long, doc_id long, part long, line long, n_lines long"
#: What a sorted row turned out to be: a later copy; one that is a later copy if an earlier
#: task saw the line; or the note of a task on the first holder of its last line.
LATER, OPEN, NOTE = 0, 1, 2
ORDER = ["high", "low", "doc_id", "part", "line"]


def text_part() -> Column:
    """Tells apart rows that share a `doc_id` but not the text."""
    return F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("part")


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The form in which lines are compared, or None if it is shorter than `min_chars` code points."""
    key = line.strip(SPACE).lower()
    short = len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars)
    return None if short else key


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    digests, places = [], []

    def packed() -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [*halves.T, *np.array(places, np.int64).reshape(-1, 4).T]
        digests.clear()
        places.clear()
        return pa.record_batch([np.ascontiguousarray(c) for c in columns], ["high", "low", "doc_id", "part", "line", "n_lines"])

    for batch in batches:
        for doc, part, text in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["text"], strict=True):
            lines = (text.as_py() or "").encode("utf-8", "replace").split(b"\n")
            for at, line in enumerate(lines):
                key = line_key(line, min_chars)
                if key is not None:
                    digests.append(blake2b(key, digest_size=16).digest())
                    places.append((doc, part, at, len(lines)))
                    if len(places) == LINES:
                        yield packed()
    yield packed()


def _find_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies among sorted rows; the line that a task starts with may have begun in an earlier task."""
    line, first, opening = None, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc_id"))
        new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        new[0] = (high[0], low[0]) != line
        begins = np.flatnonzero(new)
        # The first holder of each row's line; rows before the first beginning belong to the line carried over.
        holder = np.append(first, doc[begins])[np.cumsum(new)]
        if opening is None:
            opening = high[0], low[0]
        kind = np.where(doc != holder, LATER, np.where((high == opening[0]) & (low == opening[1]), OPEN, -1))
        line, first = (high[-1], low[-1]), holder[-1]
        found = pa.array(kind >= 0)
        yield batch.append_column("kind", pa.array(kind.astype(np.int64))).filter(found)
    if line is not None:
        note = dict(zip(["high", "low", "doc_id", "part", "line", "n_lines", "kind"], [*line, first, 0, TaskContext.get().partitionId(), 0, NOTE], strict=True))
        yield pa.RecordBatch.from_pylist([{k: int(v) for k, v in note.items()}])


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"], strict=True):
            keep = np.ones(n, bool)
            keep[dropped.values.to_numpy()] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield batch.drop_columns(["dropped"]).append_column("keep", pa.array(bitmaps, pa.binary()))


def line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines stay when each line is kept only in the document with the smallest `doc_id` that holds it.

    Returns a row for each document that loses lines: `doc_id`, `part`, `n_lines`,
    `n_dropped` and `keep`, the zlib-compressed bits of its lines (1: stays).

    Lines are compared without white space at their ends and with A-Z lower-cased;
    those of fewer than `min_chars` characters always stay.  A line repeated within
    the first document that holds it stays there each time.  Null texts count as
    empty.  Rows that share a `doc_id` never take lines from each other; `part`
    tells them apart.  Rows without a `doc_id` lose nothing and take nothing.
    """
    scratch = new_workspace(docs.sparkSession, "lines")
    read = docs.sparkSession.read
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text_part(), F.col("text").cast("string"))
    texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), HASHED).write.parquet(f"{scratch}/hashed")
    hashed = read.schema(HASHED).parquet(f"{scratch}/hashed")
    found = f"{HASHED}, kind long"
    hashed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_find_later, found).write.parquet(f"{scratch}/later")
    later = read.schema(found).parquet(f"{scratch}/later")
    # One row for each task of the sorted pass at most.
    firsts = later.where(F.col("kind") == NOTE).groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    resolved = later.where(F.col("kind") == OPEN).join(F.broadcast(firsts), ["high", "low"]).where("doc_id > first").drop("first")
    dropped = later.where(F.col("kind") == LATER).unionByName(resolved).groupBy("doc_id", "part", "n_lines").agg(F.collect_set("line").alias("dropped"))
    sized = dropped.select("doc_id", "part", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "dropped")
    return sized.mapInArrow(_pack_bitmaps, "doc_id long, part long, n_lines long, n_dropped long, keep binary")


def _keep_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, bits in zip(batch["text"], batch["keep"], strict=True):
            text = text.as_py() or ""
            if bits.is_valid:
                lines = text.split("\n")
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8), count=len(lines))
                text = "\n".join(lines[i] for i in np.flatnonzero(keep))
            kept.append(text)
        yield batch.drop_columns(["text", "keep"]).append_column("kept", pa.array(kept, pa.string()))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every document without the lines that one with a smaller `doc_id` holds too.

    Returns `doc_id`, `n_lines` before dropping, `n_dropped`, and `kept`, the lines
    that stay, joined by line breaks; see :func:`line_bitmaps` for the rules.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_part(), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    joined = texts.join(line_bitmaps(docs, min_chars).drop("n_lines"), ["doc_id", "part"], "left")
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines")
    shaped = joined.select("doc_id", n_lines, F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "text", "keep")
    return shaped.mapInArrow(_keep_lines, "doc_id long, n_lines long, n_dropped long, kept string")
