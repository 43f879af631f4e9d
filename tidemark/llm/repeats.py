"""Removal of passages that occur more than once, by a depth-limited radix sort of all suffixes.

A passage is repeated if the same `length` bytes start at another place of the
corpus.  Suffixes therefore need sorting only through their first `length`
bytes: the suffixes still equal there are exactly the repeated windows.  The
sort goes from coarse to fine, one digit per pass, and leaves out what is alone
after a pass:

1. The first digit is the window's smallest gram, by hash, of `GRAM` bytes.
   Neighbouring windows mostly share it, so a whole run of them is sorted as
   one entry.  A run whose gram occurs nowhere else is done.  A run that is
   equal to another one in all its bytes is repeated throughout.
2. The windows of the runs that remain are sorted by the digits of a 64-bit
   hash of all their bytes, the first of which picks the task that sorts them.

Each pass deals entries out by digit and pre-sorts runs, so a passage found in
a third of all documents costs each of its copies a few bytes, and no task
holds the texts around them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks
from tidemark.llm.textbytes import U, flat, mix, pieces, powers, shares

#: Bytes of the gram that stands for a window in the first pass.
GRAM = 80

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUE = mix(np.arange(1001, 1257, dtype=U))

#: Answers to a run: it is repeated as a whole; its windows go on to the second pass.
REPEATED, LISTED = 1, 2

HIGH = U(0xFFFFFFFF00000000)


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` bytes from each place on, of running sums of byte values times powers."""
    return (sums[length:] - sums[:-length]) * powers(_INVERSE, len(sums) - length)


def running_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


class Runs:
    """The windows of a block's texts, and the runs of neighbouring windows that have the same gram as their smallest.

    A window takes 8 bytes here, for its hash; where it starts follows from the texts' lengths.
    """

    def __init__(self, texts: pa.Table, length: int):
        gram, width = min(GRAM, length), length - min(GRAM, length) + 1
        self.data, self.offsets = flat(texts["text"])
        self.length = length
        self.windows = np.empty(int(np.maximum(np.diff(self.offsets) - length + 1, 0).sum()), U)
        keys, notes, counts, done = [], [], [], 0
        for a, b in pieces(self.offsets):
            at = self.offsets[a : b + 1]
            data = self.data[at[0] : at[-1]]
            begins = self.begins(a, b)
            total = int(np.count_nonzero(begins))
            if not total:
                continue
            sums = np.zeros(len(data) + 1, U)
            np.cumsum(_VALUE[data] * powers(_BASE, len(data)), out=sums[1:])
            whole = self.windows[done : done + total]
            whole[:] = window_hashes(sums, length)[begins[: len(data) - length + 1]]
            done += total
            # The smallest gram by the upper half of its hash, the leftmost of equal ones; the lower half holds its place.
            grams = mix(window_hashes(sums, gram))
            del sums
            least = running_least((grams & HIGH) | np.arange(len(grams), dtype=U), width)[begins[: len(data) - length + 1]] & ~HIGH
            first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            size = np.diff(np.append(first, total))
            keys.append(grams[least[first].astype(np.int64)])
            # A run's first and last window overlap, so their hashes stand for all its bytes.
            notes.append(mix(whole[first] + mix(whole[first + size - 1] + size.astype(U))))
            counts.append(size)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.keys, self.notes, self.sizes = join(keys, U), join(notes, U), join(counts, np.int64)

    def begins(self, a: int, b: int) -> np.ndarray:
        """Whether a window begins at each byte of the texts from `a` up to `b`."""
        ends = self.offsets[a + 1 : b + 1] - self.offsets[a]
        starts = self.offsets[a:b] - self.offsets[a]
        edges = np.zeros(int(self.offsets[b] - self.offsets[a]) + 1, np.int8)
        some = ends - starts >= self.length
        edges[starts[some]] = 1
        edges[ends[some] - self.length + 1] -= 1
        return np.cumsum(edges[:-1], dtype=np.int8).view(bool)


def _sort_runs(asked: pa.Table) -> pa.Table:
    """Which runs are repeated as a whole, and which must list their windows for the second pass."""
    asked = asked.sort_by("block")  # of equal runs the same one must list its windows whenever this is run again
    keys, cuts = blocks.unpacked(asked["keys"], U)
    notes, _ = blocks.unpacked(asked["notes"], U)
    order = np.lexsort((notes, keys))
    k, n = keys[order], notes[order]
    new_key = np.append(True, k[1:] != k[:-1])
    new_run = new_key | np.append(True, n[1:] != n[:-1])
    copies = np.diff(np.append(np.flatnonzero(new_run), len(k)))[np.cumsum(new_run) - 1]
    group = np.cumsum(new_key) - 1
    alone = np.bincount(group, copies == 1) > 0  # some run of the group has no equal one
    several = np.bincount(group) > 1
    status = np.where(copies > 1, REPEATED, 0)
    status += np.where(several[group] & alone[group] & new_run, LISTED, 0)
    out = np.empty(len(k), np.uint8)
    out[order] = status
    return blocks.replies(asked, out, cuts)


def _sort_windows(asked: pa.Table) -> pa.Table:
    """Which windows are equal to another one."""
    keys, cuts = blocks.unpacked(asked["keys"], U)
    order = np.argsort(keys)
    k = keys[order]
    same = k[1:] == k[:-1]
    out = np.empty(len(k), np.uint8)
    out[order] = np.append(False, same) | np.append(same, False)
    return blocks.replies(asked, out, cuts)


def repeated_spans(runs: Runs, whole: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Which bytes a repeated window covers; `single` answers for the windows of the listed runs."""
    hit = np.repeat((whole & REPEATED) > 0, runs.sizes)
    hit[np.repeat((whole & LISTED) > 0, runs.sizes)] |= single > 0
    covered, done = np.zeros(len(runs.data), bool), 0
    for a, b in pieces(runs.offsets):
        begins = runs.begins(a, b)
        total = int(np.count_nonzero(begins))
        change = np.zeros(len(begins) + 1, np.int8)
        change[:-1][begins] = hit[done : done + total]
        change[runs.length :] -= change[: -runs.length].copy()
        covered[runs.offsets[a] : runs.offsets[b]] = np.cumsum(change[:-1], dtype=np.int32) > 0
        done += total
    return covered


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cut every byte that lies in a repeated passage of `length` bytes.

    `docs` needs `doc_id` and `text`; other columns are ignored.  A passage is
    repeated if the same bytes start anywhere else in the table, in the same
    text or another; passages may overlap and never cross texts.  Repeats are
    judged on the texts as given, so all copies go, the first one too.

    Returns for each row `doc_id`, `n_bytes`, `spans` (the removed stretches as
    an array of start and end, in bytes) and `kept` (the remaining bytes; a cut
    can fall inside a character).  With `as_text`, `kept` is a string, without
    characters of which a part was cut.  Columns named in `keep` follow.  A null text counts as empty.  Rows with equal
    or null doc_id are separate texts.
    """
    count = shares(docs.sparkSession, docs)
    texts = blocks.in_blocks(docs, count, *(F.col(c) for c in keep))
    more = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def ask_runs(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        runs = Runs(blocks.in_order(block), length)
        return blocks.questions(key[0].as_py(), runs.keys, runs.notes, count)

    def listed(runs: Runs, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        whole = blocks.answered(runs.keys, answers, count, np.uint8)
        return whole, runs.windows[np.repeat((whole & LISTED) > 0, runs.sizes)]

    def ask_windows(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        _, windows = listed(Runs(blocks.in_order(block), length), answers)
        return blocks.questions(key[0].as_py(), windows, None, count)

    def cut(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.in_order(block)
        runs = Runs(block, length)
        by_pass = answers["pass"].to_numpy()
        whole, windows = listed(runs, answers.filter(pa.array(by_pass == 1)))
        single = blocks.answered(windows, answers.filter(pa.array(by_pass == 2)), count, np.uint8)
        gone = repeated_spans(runs, whole, single)
        kept, spans = [], []
        for a, b in zip(runs.offsets[:-1], runs.offsets[1:], strict=True):
            part = gone[a:b]
            rest = runs.data[a:b][~part].tobytes()
            kept.append(rest.decode(errors="ignore") if as_text else rest)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype(np.int8)))
            spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(runs.offsets),
                "spans": pa.array(spans, kind),
                "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                **{c: block[c] for c in keep},
            }
        )

    by_block = texts.groupBy("block")
    whole = by_block.applyInArrow(ask_runs, blocks.QUESTIONS).groupBy("share").applyInArrow(_sort_runs, blocks.ANSWERS)
    asked = by_block.cogroup(whole.groupBy("block")).applyInArrow(ask_windows, blocks.QUESTIONS)
    single = asked.groupBy("share").applyInArrow(_sort_windows, blocks.ANSWERS)
    answers = whole.withColumn("pass", F.lit(1)).union(single.withColumn("pass", F.lit(2)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}{more}"
    )
