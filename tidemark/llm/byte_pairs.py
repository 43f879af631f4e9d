"""Byte-level BPE: texts to token ids and back, with merges run over whole matrices of words.

A text is split into words by a pattern, and each word is merged by itself.
Words not met before are laid into padded matrices, one per length range, a row
per word.  In each round every row merges its leftmost pair of lowest rank;
pairs are looked up in a hash table, and rows close the gap that a merge leaves.
A row without a known pair is done.  Each task remembers the words it has
encoded, up to a bound, so frequent words are merged once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textbytes import flat, pieces

#: How the byte-level vocabularies split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that may belong to longer white space: beside any other white space, or at the end.
LONGER_SPACE = regex.compile(r" (?:(?=\s)|(?<=\s )|\Z)")

#: Bytes of encoded parts of texts that a task remembers before it starts anew, and what an entry takes besides.
REMEMBERED, ENTRY = 100 << 20, 200

#: Bytes of text or ids that are converted at once.
SLICE = 4 << 20

#: Upper ends of the length ranges, in bytes; longer words get a matrix each.
LENGTHS = (4, 8, 12, 16, 24, 32, 64, 128, 512)

NONE = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """Hash table from a pair of token ids to the id that they merge into, which is also the pair's rank."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(pairs) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        self.probes, slot = 0, self._slot(pairs)
        while len(pairs):  # each slot takes one of the pairs that want it, the others try the next slot
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[free]
            placed = self.keys[slot] == pairs
            self.values[slot[placed]] = merged[placed]
            pairs, merged, slot = pairs[~placed], merged[~placed], (slot[~placed] + 1) % len(self.keys)
            self.probes += 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that the pairs merge into, `NONE` where there is no such merge or an id is negative."""
        pairs = left.astype(np.int64) << 32 | right
        pairs = np.where((left < 0) | (right < 0), -2, pairs)
        slot = self._slot(pairs)
        found = np.where(self.keys[slot] == pairs, self.values[slot], NONE)
        lost = np.flatnonzero((self.keys[slot] != pairs) & (self.keys[slot] != -1))
        for _ in range(1, self.probes):
            at = slot.flat[lost] = (slot.flat[lost] + 1) % len(self.keys)
            key = self.keys[at]
            hit = key == pairs.flat[lost]
            found.flat[lost[hit]] = self.values[at[hit]]
            lost = lost[~hit & (key != -1)]
            if not len(lost):
                break
        return found


class ByteBpe:
    """A byte-level vocabulary: `ranks` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        splits = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        pairs = np.array(splits, np.int64).reshape(-1, 2)
        self.table = PairTable(pairs[:, 0], pairs[:, 1].astype(np.int32))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.words = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.remembered = 0
        size = max(ranks.values()) + 1
        spelled = [b""] * size
        for token, r in ranks.items():
            spelled[r] = token
        self.spelled_at = np.cumsum([0, *map(len, spelled)])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    @classmethod
    def from_lines(cls, lines: bytes) -> ByteBpe:
        """From a rank file: on each line a token in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token})

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row as far as it goes; rows are padded with -1 at the end."""
        done = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = self.table(ids[:, :-1], ids[:, 1:])
        while len(rows) and ids.shape[1] > 1:
            at = ranks.argmin(1)
            line = np.arange(len(rows))
            best = ranks[line, at]
            going = best < NONE
            if not going.all():
                done[rows[~going], : ids.shape[1]] = ids[~going]
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                line = line[: len(rows)]
                if not len(rows):
                    return done
            # Close the gap: what stands right of the merged pair moves one place to the left.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.where(columns <= at[:, None], ids[:, :-1], ids[:, 1:])
            ids[line, at] = best
            ranks = np.where(columns[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            for pair in (at - 1, at):  # only the pairs beside the new token have changed
                ok = (pair >= 0) & (pair < ids.shape[1] - 1)
                ranks[line[ok], pair[ok]] = self.table(ids[line[ok], pair[ok]], ids[line[ok], pair[ok] + 1])
        done[rows, : ids.shape[1]] = ids
        return done

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word, in place."""
        ids = self.single[np.frombuffer(word, np.uint8)]
        ranks, n = self.table(ids[:-1], ids[1:]), len(ids)
        while n > 1:
            at = int(ranks[: n - 1].argmin())
            if ranks[at] == NONE:
                break
            ids[at] = ranks[at]
            ids[at + 1 : n - 1] = ids[at + 2 : n]
            ranks[at : n - 2] = ranks[at + 1 : n - 1]
            n -= 1
            a, b = max(at - 1, 0), min(at + 1, n - 1)
            ranks[a:b] = self.table(ids[a:b], ids[a + 1 : b + 1])
        return ids[:n]

    def merge_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words as packed little-endian unsigned 32-bit integers."""
        out, rest = {}, []
        for word in words:
            spelled = word.encode()
            if spelled in self.ranks:
                out[word] = self.ranks[spelled].to_bytes(4, "little")
            elif len(spelled) > LENGTHS[-1]:
                out[word] = self.merge_long(spelled).astype("<u4").tobytes()
            else:
                rest.append((len(spelled), spelled, word))
        rest.sort(key=lambda x: x[0])
        sizes = np.array([x[0] for x in rest])
        for low, high in pairwise((0, *LENGTHS)):
            a, b = np.searchsorted(sizes, [low, high], "right")
            if a == b:
                continue
            raw = np.frombuffer(b"".join(x[1].ljust(high, b"\0") for x in rest[a:b]), np.uint8).reshape(-1, high)
            ids = self.merge_rows(np.where(np.arange(high) < sizes[a:b, None], self.single[raw], -1))
            packed, ends = ids[ids >= 0].astype("<u4").tobytes(), (np.cumsum((ids >= 0).sum(1)) * 4).tolist()
            out.update((x[2], packed[i:j]) for x, i, j in zip(rest[a:b], [0, *ends], ends, strict=False))
        return out

    def parts(self, text: str) -> list[str]:
        """Strings that make up a text and that the pattern splits alike apart or together.

        A space between two characters that are no white space always begins a
        word, so a text can be cut there, which is faster than the pattern.  A
        text with any other space is split into its words.
        """
        if LONGER_SPACE.search(text):
            return self.words.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + part for part in others]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        texts = [self.parts(t) for t in texts]
        new = {part: self.words.findall(part) for part in set().union(*texts).difference(self.known)}
        merged = self.merge_words(list(set().union(*new.values())))
        for part, words in new.items():
            self.known[part] = ids = b"".join(map(merged.__getitem__, words))
            self.remembered += len(part) + len(ids) + ENTRY
        return [b"".join(map(self.known.__getitem__, parts)) for parts in texts]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of ids spells."""
        starts = self.spelled_at[ids]
        sizes = self.spelled_at[ids + 1] - starts
        ends = np.cumsum(sizes)
        return self.spelled[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> ByteBpe:
    """The vocabulary of a rank file's content, built once per worker process."""
    return ByteBpe.from_lines(lines)


def _apply(column: str, out: str, ranks, convert):
    """A function for mapInArrow that adds or replaces `out` by what `convert` makes of `column`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in pieces(flat(whole.column(column))[1], SLICE):  # small batches bound what a task holds
                batch = whole.slice(a, b - a)
                values = convert(vocabulary(ranks.value), batch.column(column))
                keep = [name for name in batch.schema.names if name != out]
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(values, pa.binary())], [*keep, out])

    return run


def _encode(bpe: ByteBpe, texts: pa.Array) -> list[bytes]:
    return bpe.encode([t or "" for t in texts.to_pylist()])


def _decode(bpe: ByteBpe, packed: pa.Array) -> list[bytes]:
    return [bpe.decode(np.frombuffer(x or b"", "<u4").astype(np.int64)) for x in packed.to_pylist()]


def _schema(df: DataFrame, out: str):
    return df.drop(out).withColumn(out, F.lit(b"")).schema


def encode_texts(df: DataFrame, ranks_file: str, column: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as packed little-endian unsigned 32-bit integers.

    `ranks_file` is a vocabulary's rank file, read on the driver and sent to the
    tasks.  A null or empty text has no ids.  Strings of special tokens are
    ordinary text.  All other columns are kept; one named `out` is replaced.
    """
    with open(ranks_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    return df.mapInArrow(_apply(column, out, ranks, _encode), _schema(df, out))


def decode_ids(df: DataFrame, ranks_file: str, column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that a column of packed token ids spells; null counts as no ids."""
    with open(ranks_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    return df.mapInArrow(_apply(column, out, ranks, _decode), _schema(df, out))


def encode_and_decode(df: DataFrame, ranks_file: str, column: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Both of the above in one pass, so that a task holds the vocabulary once."""
    with open(ranks_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    encode, decode = _apply(column, ids, ranks, _encode), _apply(ids, decoded, ranks, _decode)
    return df.mapInArrow(lambda batches: decode(encode(batches)), df.drop(ids, decoded).withColumns({ids: F.lit(b""), decoded: F.lit(b"")}).schema)
