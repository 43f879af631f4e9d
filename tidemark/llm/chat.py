"""Chat formatting with a loss mask, learned from the template's output alone.

A template is any function from a list of turns to a string.  The formatter
renders the first turn, the first two, and so on.  What an output adds to the
one before is the new turn's span; a template that changes earlier text as turns
are added is detected by comparing the two.  Where a turn's text stands in its
span is found by rendering the turn once more with a mark in place of its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

#: How a turn of each usual role opens, and how every turn ends.
OPENINGS = {"user": "[INST] ", "assistant": "[/INST] ", "system": "[SYS] "}
OTHER, CLOSING = "[ROLE] ", "</s>"
CONTROLS = re.compile("|".join(re.escape(c.strip()) for c in (*OPENINGS.values(), OTHER, CLOSING)))
TURN = re.compile(r"(\[INST\] |\[/INST\] |\[SYS\] |\[ROLE\] ((?:[^\\\n]|\\.)*)\n)(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string is left; `unescape` gives the original back."""
    return CONTROLS.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """A doubled backslash stands for one; a single one only breaks up a control string."""
    return re.sub(r"\\(\\?)", r"\1", text)


def instruct_template(turns: list[Turn]) -> str:
    """Turns one after the other, each with an opening for its role and a closing mark."""
    out = []
    for role, text in turns:
        opening = OPENINGS.get(role) or OTHER + escape(role).replace("\n", "\\\n") + "\n"
        out.append(opening + escape(text) + CLOSING)
    return "".join(out)


def parse_instruct(text: str) -> list[Turn]:
    """The turns that `instruct_template` has formatted."""
    roles = {opening: role for role, opening in OPENINGS.items()}
    return [(roles[m[1]] if m[1] in roles else unescape(m[2]), unescape(m[3])) for m in TURN.finditer(text)]


def common(a: str, b: str) -> int:
    """Length of the common beginning."""
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def format_turns(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The formatted text, each turn's span, the span of each turn's own text, and whether the template rewrites history.

    Spans refer to the whole text.  If the template rewrites history they can't
    be trusted, and none are given.
    """
    before, spans, inner = template([]), [], []
    used = set(template(turns)).union(*(text for _, text in turns))
    mark = next(c for c in map(chr, range(0xFFFF, 0xDFFF, -1)) if c not in used)  # a character that nothing here holds
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if common(before, now) < len(before):
            return template(turns), [], [], True
        probe = template([*turns[:i], (role, mark)])
        start = probe.index(mark)
        spans.append((len(before), len(now)))
        inner.append((start, len(now) - (len(probe) - start - 1)))
        before = now
    return before, spans, inner, False


SPANS = "array<struct<start: int, end: int>>"


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = instruct_template, learn: str = "assistant") -> DataFrame:
    """Format each conversation and mark the texts of the role to learn from.

    `rows` needs `conv_id`, `turn`, `role` and `text`; other columns are ignored.
    Turns go by `turn`, null first, then role and text; repeated turns stay.
    Null roles and texts count as empty.  Rows without conv_id form one
    conversation.  Returns `conv_id`, `n_turns`, `formatted`, `spans` and `loss`
    (stretches in characters: each turn, each text to learn) and `rewrites`
    (the template changes earlier turns, so there are no stretches).
    """
    wanted = rows.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # A conversation is rendered as a whole, by one task, as its turns stream past.
    together = wanted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    fields = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("spans", kind), ("loss", kind), ("rewrites", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        out: list[dict] = []
        for conv, group in groupby(lines, itemgetter(0)):
            turns = [(role or "", text or "") for _, role, text in group]
            formatted, spans, inner, rewrites = format_turns(turns, template)
            loss = [span for span, (role, _) in zip(inner, turns, strict=False) if role == learn]
            pack = lambda x: [{"start": a, "end": b} for a, b in x]
            out.append({"conv_id": conv, "n_turns": len(turns), "formatted": formatted, "spans": pack(spans), "loss": pack(loss), "rewrites": rewrites})
            if len(out) == 500:
                yield pa.RecordBatch.from_pylist(out, pa.schema(fields))
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, pa.schema(fields))

    return together.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text").mapInArrow(
        run, f"conv_id long, n_turns long, formatted string, spans {SPANS}, loss {SPANS}, rewrites boolean"
    )


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    For the output of `format_conversations` with `instruct_template`.  Returns
    `conv_id`, `n_turns`, `turns_sha256` (of role, line break, text, line break
    per turn), `loss_chars` and `loss_sha256` (of the texts to learn, unescaped,
    one after the other) and `formatted_chars`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")), strict=True):
                turns = parse_instruct(text)
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned)]
                out.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
