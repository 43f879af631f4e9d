"""Token-id files: entropy-coded blocks that any number of tasks can decode side by side.

Texts are encoded with a tokenizer, put in ascending doc_id order and cut into
blocks of whole documents.  A block is one row of a Parquet folder, so writes
are committed as a whole and survive lost executors.  Its ids are coded with a
range asymmetric numeral system (rANS):

- One static frequency table, counted over the whole corpus, serves all blocks
  and is stored beside them.
- A block's ids are dealt to `LANES` interleaved coders, which advance together.
- Every `STRIDE` steps the coders' states and the place in the stream are kept
  as a checkpoint, from which decoding can start.
- A CRC-32 of the ids tells a damaged block.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.textbytes import flat, pieces, shares

#: Frequencies add up to 2**SCALE; a coder's state is at least LOW and moves 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)

LANES = 512
STRIDE = 128

#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_IDS = 1 << 18

#: Characters of encoded parts of texts that a task remembers before it starts anew.
REMEMBERED = 4 << 20

#: Bytes of text encoded at once; a longer single text is encoded alone.
SLICE = 2 << 20

BLOCK = "part int, block int, doc_ids binary, sizes binary, n_ids long, lanes int, checkpoints binary, stream binary, crc32 long"


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts, each at least 1, that add up to 2**SCALE."""
    room = (1 << SCALE) - len(counts)
    if room < 0:
        raise ValueError(f"more than {1 << SCALE} ids")
    total = max(int(counts.sum()), 1)
    freq = 1 + (counts.astype(np.float64) / total * room).astype(np.int64)
    freq[int(np.argmax(counts))] += (1 << SCALE) - int(freq.sum())
    return freq


class Coder:
    """rANS over a static frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(freq)]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.int32), freq)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The stream of 32-bit words and the checkpoints: for each, its place in the stream and all states.

        Coding runs from the last id to the first, so that decoding runs forwards.
        """
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, LOW, np.uint64)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            now = ids[step * LANES : (step + 1) * LANES]
            x, f = state[: len(now)], self.freq[now]
            full = x >= (f << np.uint64(63 - SCALE))
            if full.any():
                words.append(x[full].astype(np.uint32)[::-1])
                written += len(words[-1])
                x = np.where(full, x >> np.uint64(32), x)
            state[: len(now)] = ((x // f) << np.uint64(SCALE)) + x % f + self.start[now]
            if step % STRIDE == 0:
                marks.append(np.append(np.uint64(written), state).astype("<u8"))
        stream = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
        for mark in marks:  # places count from the stream's start, where decoding begins
            mark[0] = written - int(mark[0])
        return stream.astype("<u4").tobytes(), b"".join(mark.tobytes() for mark in reversed(marks))

    def decode(self, n: int, stream: bytes, checkpoints: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids of the stretches `first` to `last` (all by default), each beginning at a checkpoint."""
        words = np.frombuffer(stream, "<u4").astype(np.uint64)
        marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
        begin, end = first * STRIDE * LANES, min(n, (len(marks) if last is None else last) * STRIDE * LANES)
        out = np.empty(max(end - begin, 0), np.int32)
        if not len(out):
            return out
        at, state = int(marks[first][0]), marks[first][1:].astype(np.uint64)
        for i in range(begin, end, LANES):
            size = min(LANES, n - i)
            x = state[:size]
            slot = x & np.uint64((1 << SCALE) - 1)
            found = self.symbol[slot.astype(np.int64)]
            out[i - begin : i - begin + size] = found[: end - i]
            x = self.freq[found] * (x >> np.uint64(SCALE)) + slot - self.start[found]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[at : at + len(low)]
            at += len(low)
            state[:size] = x
        return out


class PartEncoder:
    """A tokenizer that remembers the ids of parts of texts.

    The tokenizer drops white space and never looks across it, so a text's ids
    are those of its parts between spaces and line breaks, one after the other.
    Each distinct part of a batch is looked up once.  New parts go to the tokenizer many at a time, with a mark between them whose
    id then tells where each one's ids end.  Plain words need no mark if the vocabulary tells which ids end a word.  They are
    encoded once for all their forms that the tokenizer treats alike: in capitals, or with a full stop or comma behind.
    """

    MARK = "\0"

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.held = 0
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        suffix = json.loads(description)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        apart = [x for x in ".," if splitter is not None and [y for y, _ in splitter.pre_tokenize_str(f"ab{x}")] == ["ab", x]]
        self.stops = {x: self.packed(x) for x in apart}

    def packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def learn_words(self, parts: list[str]) -> list[str]:
        """Learn the parts that are a plain word, with or without a stop behind it; returns the others."""
        others, forms, stops = [], [], {"": b"", **self.stops}
        for part in parts:
            stop = part[-1:] if part[-1:] in self.stops else ""
            word = part[: len(part) - len(stop)]
            if word.isascii() and word.isalpha():
                forms.append((part, word.lower() if self.folds else word, stop))
            else:
                others.append(part)
        ids_of = {word: self.known.get(word) for _, word, _ in forms}
        new = [word for word, ids in ids_of.items() if ids is None]
        several = [new[i : i + 500] for i in range(0, len(new), 500)]
        for group, encoded in zip(several, self.tokenizer.encode_batch_fast([" ".join(x) for x in several], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<i4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(group) and ends[-1] == len(ids):
                packed = ids.tobytes()
                ids_of.update((word, packed[a * 4 : b * 4]) for word, a, b in zip(group, [0, *ends], ends, strict=False))
            else:  # some word was split further
                ids_of.update((word, self.packed(word)) for word in group)
        self.known.update((part, ids_of[word] + stops[stop]) for part, word, stop in forms)
        return others

    def learn(self, parts: list[str]) -> None:
        if self.ends_word.any():
            parts = self.learn_words(parts)
        plain = [p for p in parts if self.MARK not in p] if len(self.mark) == 1 else []
        several = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        joined = self.tokenizer.encode_batch_fast([f" {self.MARK} ".join([*group, ""]) for group in several], add_special_tokens=False)
        for group, encoded in zip(several, joined, strict=True):
            ids = np.array(encoded.ids, "<i4")
            ends = np.flatnonzero(ids == self.mark[0])
            packed = ids.tobytes()
            self.known.update((part, packed[a * 4 + 4 : b * 4]) for part, a, b in zip(group, [-1, *ends.tolist()], ends.tolist(), strict=False))
        for part in set(parts).difference(plain):
            self.known[part] = self.packed(part)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, `end` after each, and the index of each text's first id."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = [part for part in parts if part not in self.known]
        self.held += sum(map(len, new))
        self.learn(new)
        ids = [*map(self.known.__getitem__, parts), np.array([end], "<i4").tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts = np.cumsum(sizes) - sizes
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        each = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(parts))
        stop = np.cumsum(sizes[each])
        place = np.repeat(firsts[each] - stop + sizes[each], sizes[each]) + np.arange(stop[-1] if len(stop) else 0)
        return np.frombuffer(b"".join(ids), "<i4")[place], np.append(0, stop[ends + np.arange(len(ends))])


@lru_cache(maxsize=2)
def part_encoder(description: str) -> PartEncoder:
    """The encoder of a tokenizer's description, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return PartEncoder(description)


@lru_cache(maxsize=2)
def coder(freq: bytes) -> Coder:
    """The coder of a packed frequency table, built once per worker process."""
    return Coder(np.frombuffer(freq, np.int64))


def id_type(size: int) -> str:
    """The smallest unsigned integers that hold the ids of a vocabulary."""
    return "<u2" if size <= 1 << 16 else "<u4"


def _encode(description, end: int, size: int):
    """Packed ids of each text, and after a partition's texts one row with how often each id occurs in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, kind = part_encoder(description.value), np.zeros(size, np.int64), np.dtype(id_type(size))
        for batch in batches:
            for a, b in pieces(flat(batch.column("text"))[1], SLICE):
                rows = batch.slice(a, b - a)
                ids, cuts = encoder.encode(rows.column("text"), end)
                total += np.bincount(ids, minlength=size)
                buffers = [None, pa.py_buffer((cuts * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))]
                packed = pa.Array.from_buffers(pa.binary(), b - a, buffers)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed, pa.nulls(b - a, pa.binary())], ["doc_id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())], ["doc_id", "ids", "counts"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = (np.frombuffer(x.as_py(), np.int64) for batch in batches for x in batch.column("counts"))
    total = next(tables, np.zeros(0, np.int64)).copy()
    for table in tables:
        total += table
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def _write_blocks(freq, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number, part, total = coder(freq.value), 0, 0, 0
        width = np.dtype(kind).itemsize
        docs: list[int] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids, sizes = np.frombuffer(b"".join(held), kind).astype("<i4"), np.array([len(x) // width for x in held], "<i8")
            stream, marks = code.encode(ids)
            row = [part, number, np.array(docs, "<i8").tobytes(), sizes.tobytes(), len(ids), LANES, marks, stream, zlib.crc32(ids.tobytes())]
            return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row, strict=True))], SCHEMA)

        for batch in batches:
            for doc, part, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "ids")), strict=True):
                docs.append(doc)
                held.append(ids)
                total += len(ids) // width
                if total >= BLOCK_IDS:
                    yield close()
                    docs, held, total, number = [], [], 0, number + 1
        if docs:
            yield close()

    return run


SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("n_ids", pa.int64()), ("lanes", pa.int32())]
    + [("checkpoints", pa.binary()), ("stream", pa.binary()), ("crc32", pa.int64())]
)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode all texts and write their ids to the new folder `path` in ascending doc_id order.

    `docs` needs `doc_id` and `text`; other columns are ignored.  `end_id`
    follows each document.  A null or empty text has only the end id.  Rows
    without a doc_id can't be placed and are left out; rows with the same one
    are ordered by their ids.  An empty table gives files without blocks.  The tokenizer must drop white space, as word-end
    vocabularies do.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        described = f.read()
    size = max(Tokenizer.from_str(described).get_vocab_size(), end_id + 1)
    description = spark.sparkContext.broadcast(described)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Texts are encoded once; the ids wait beside the files until all frequencies are known.
    texts.mapInArrow(_encode(description, end_id, size), "doc_id long, ids binary, counts binary").write.parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    counts = np.zeros(size, np.int64)
    for i, n in encoded.where("counts is not null").select("counts").mapInArrow(_add_counts, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n  # one row per id of the vocabulary
    packed = scaled(counts).astype("<i8").tobytes()
    spark.createDataFrame([(packed,)], "frequencies binary").coalesce(1).write.parquet(f"{path}/table")
    encoded = encoded.where("counts is null").select("doc_id", "ids")
    placed = encoded.repartitionByRange(shares(spark, encoded, "ids", 8 << 20), "doc_id").sortWithinPartitions("doc_id", "ids")
    write = _write_blocks(spark.sparkContext.broadcast(packed), id_type(size))
    blocks = placed.withColumn("part", F.spark_partition_id()).mapInArrow(write, BLOCK)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/encoded")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _read_blocks(freq):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(freq.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.decode(row["n_ids"], row["stream"], row["checkpoints"])
                packed = ids.astype("<u4").tobytes()
                if row["lanes"] != LANES or zlib.crc32(packed) != row["crc32"]:
                    raise ValueError(f"damaged block {row['block']} of part {row['part']}")
                ends = np.cumsum(np.frombuffer(row["sizes"], "<i8"))
                starts = np.append(0, ends[:-1])
                cut = [packed[a * 4 : b * 4] for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by `write_token_files`.

    Returns per document `doc_id`, `start` (number of ids of all documents
    before it), `n_tokens` (its ids, the end id included) and `token_ids`
    (packed little-endian unsigned 32-bit integers).
    """
    freq = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/table").first().frequencies)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", "n_ids")
    # Running totals over a part's blocks, and over the parts, of which there are as many as write tasks.
    within = sizes.withColumn("within", F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids"))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    before = within.join(parts, "part").select("part", "block", (F.col("within") + F.col("earlier")).alias("before"))
    return blocks.join(before, ["part", "block"]).mapInArrow(_read_blocks(freq), "doc_id long, start long, n_tokens long, token_ids binary")
