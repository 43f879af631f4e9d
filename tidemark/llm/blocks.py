"""Blocks of documents that ask the rest of the corpus about keys they hold.

A task that works on a block of texts can't see whether a key, such as a word
or a passage, also occurs elsewhere.  It sends its keys, packed into one binary
value per share of the key space; one task per share answers for all blocks;
each answer goes back to the block that asked.  Keys and answers keep their
order, so an answer needs no key beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textbytes import U

QUESTIONS = "block long, share long, keys binary, notes binary"
ANSWERS = "block long, share long, answers binary"


def in_blocks(docs: DataFrame, count: int, *more: Column) -> DataFrame:
    """`doc_id`, `text`, further columns, and the block that each document belongs to."""
    ids, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(ids, text, *more).withColumn("block", F.expr(f"pmod(xxhash64(doc_id, crc32(text)), {count}L)"))


def in_order(block: pa.Table) -> pa.Table:
    """The block's documents in an order that is the same each time it is read."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def dealt(keys: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings the keys of each share together, the shares that occur, and where each begins."""
    share = (keys % U(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    found, starts = np.unique(share[order], return_index=True)
    return order, found, np.append(starts, len(keys))


def questions(block: int, keys: np.ndarray, notes: np.ndarray | None, shares: int, sent: np.ndarray | None = None) -> pa.Table:
    """A row for each share with the keys, and a note on each key, that it is to answer.

    `sent` replaces the keys in the rows, for keys that a part tells apart well enough within a share.
    """
    order, found, cuts = dealt(keys, shares)

    def pack(x: np.ndarray | None) -> pa.Array:
        parts = [b"" if x is None else x[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.array(parts[: len(found)], pa.binary())

    return pa.table({"block": pa.array([block] * len(found), pa.int64()), "share": found, "keys": pack(keys if sent is None else sent), "notes": pack(notes)})


def unpacked(column: Sequence, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and where each row's values begin."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.cumsum([0, *map(len, parts)])


def replies(asked: pa.Table, answers: np.ndarray, cuts: np.ndarray) -> pa.Table:
    """A row for each question with the answers to its keys, in their order."""
    parts = [answers[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"block": asked["block"], "share": asked["share"], "answers": pa.array(parts, pa.binary())})


def answered(keys: np.ndarray, answers: pa.Table, shares: int, kind) -> np.ndarray:
    """The answer to each of a block's keys."""
    order, _, _ = dealt(keys, shares)
    given, _ = unpacked(answers.sort_by("share")["answers"], kind)
    out = np.zeros(len(keys), kind)
    out[order] = given
    return out
