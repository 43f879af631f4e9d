"""Quality classifier on supervised subword embeddings.

A document is the set of its words and of the n-grams of its bytes, each hashed
to one of a fixed number of learned vectors.  Their average goes through a
softmax layer over the classes.  Vectors and layer are trained together by
stochastic gradient descent on labelled documents.

To score, the layer is applied to the vectors once, which leaves one number per
bucket; a document's logit is then the average of its buckets' numbers, so
scoring reads each text once and needs no matrix per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textbytes import U, flat, mix, pieces, words

#: Lengths in bytes of the n-grams; upper and lower case stay apart in them.
GRAMS = (2, 4)


def features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a piece's words and byte n-grams, and the row of each, in any order."""
    data, offsets = flat(column)
    for a, b in pieces(offsets):
        at = offsets[a : b + 1]
        part, sizes = data[at[0] : at[-1]], np.diff(at)
        _, _, hashes, first = words(part, at - at[0])
        found, rows = [hashes], [np.repeat(np.arange(a, b), np.diff(first))]
        row, code = np.repeat(np.arange(a, b), sizes), part.astype(U)
        for n in GRAMS:
            if len(part) < n:
                continue
            gram = np.full(len(part) - n + 1, n, U)
            for j in range(n):
                gram = gram * U(257) + code[j : len(part) - n + 1 + j]
            inside = row[: len(gram)] == row[n - 1 :]
            found.append(mix(gram[inside]))
            rows.append(row[: len(gram)][inside])
        yield (np.concatenate(found) % U(buckets)).astype(np.int64), np.concatenate(rows)


@dataclass
class QualityModel:
    """One number per bucket, and the number added to every document's average."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; one without any feature rests on the bias alone."""
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for bucket, row in features(column, len(self.weights)):
            total += np.bincount(row, self.weights[bucket], len(column))
            count += np.bincount(row, minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -700, 700)))


BUCKETS = 1 << 16


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each whole text's distinct buckets and how often each occurs."""
    for batch in batches:
        out = []
        for text in batch["text"]:
            counts = np.zeros(BUCKETS, np.int64)
            for bucket, _ in features(pa.array([text.as_py() or ""]), BUCKETS):
                counts += np.bincount(bucket, minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            out.append((seen.astype(np.uint16).tobytes(), counts[seen].astype(np.uint32).tobytes()))
        buckets, times = (pa.array([x[i] for x in out], pa.binary()) for i in (0, 1))
        yield pa.record_batch([batch["place"], batch["quality"], buckets, times], ["place", "quality", "buckets", "times"])


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, buckets: int = BUCKETS, width: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 3) -> QualityModel:
    """Train on labelled texts, given as their buckets and the share of each.

    Labels are 0 or 1, and both classes weigh the same in total.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / width, (buckets, width))
    layer, bias = np.zeros((width, 2)), np.zeros(2)
    shares = np.bincount(labels, minlength=2) / max(len(labels), 1)
    weight = 0.5 / np.maximum(shares, 1e-9)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            bucket, share = bags[i]
            mean = share @ vectors[bucket]
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            error *= weight[labels[i]]
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            vectors[bucket] -= step * len(bucket) ** 0.5 * share[:, None] * back
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 3000) -> QualityModel:
    """Fit on at most `most` labelled texts, as many of each class as there are up to half of them.

    `docs` needs `doc_id` and `text`, `labels` needs `doc_id` and `quality` (0 or 1;
    other rows are ignored).  The sample is picked from the labels by a hash of
    doc_id, so it is the same each time.  Its whole texts are turned into feature
    counts where they are read, in one scan; only these counts reach the driver.
    With one class only, or none, the scores rest on what there is.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality"))
    chosen = [row for label in (0, 1) for row in usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2).collect()]
    sample = docs.sparkSession.createDataFrame([(r.doc_id, r.quality, i) for i, r in enumerate(chosen)], "doc_id long, quality int, place int")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("place", "quality", "text")
    found = sorted(texts.mapInArrow(_bags, "place int, quality int, buckets binary, times binary").collect())
    bags = [(np.frombuffer(r.buckets, np.uint16).astype(np.int64), np.frombuffer(r.times, np.uint32).astype(float)) for r in found]
    return fit([(seen, times / max(times.sum(), 1)) for seen, times in bags], np.array([r.quality for r in found], np.int64))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "text", out: str = "score") -> DataFrame:
    """Add each text's probability of being of good quality; nothing but the text is looked at.

    All other columns are kept; one named `out` is replaced.  Null and empty
    texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [name for name in batch.schema.names if name != out]
            score = pa.array(shared.value.score(batch.column(column)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), score], [*keep, out])

    return docs.mapInArrow(run, docs.drop(out).withColumn(out, F.lit(0.0)).schema)
