"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is contained in a document if the document has at least a given share
of the item's distinct word shingles.  Items are short and documents long, so
the sets' similarity says little; the search goes by containment:

- Items are partitioned by size.  An item's signature is its smallest shingle
  hashes, as many as could be missing from a document that contains it plus one,
  reckoned for the largest item of its partition.  So any document that contains
  the item has at least one hash of the signature.
- Documents are split into shingles where they are read and looked up among the
  signatures only.  A document that holds a hash of an item's signature is a
  candidate for that item.
- Candidates are verified by the exact share of the item's shingles that they hold.

Items of fewer words than a shingle are searched for as a whole, by shingles of
their own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import new_workspace

#: Signature hashes of benchmark items that are sent to all tasks at once; a larger benchmark is searched in several rounds.
SENT = 500_000


def shingles(rows: DataFrame, key: str, n: int) -> DataFrame:
    """`key` and `h`: hashes of a text's n-word shingles, repeats included; of its whole word sequence if it is shorter.

    The text is lower-cased.  Cutting at single spaces is much faster than by a
    pattern, so other white space is made spaces first.
    """
    text = F.lower(F.col("text").cast("string"))
    for other in "\t\n\v\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    rows = rows.where(F.col(key).isNotNull()).select(key, F.array_remove(F.split(text, " "), "").alias("words"))
    whole = F.greatest(F.size("words") - (n - 1), F.least(F.size("words"), F.lit(1)))
    at = lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, n)))
    return rows.select(key, F.explode(F.slice(F.transform("words", at), F.lit(1), whole)).alias("h"))


def _search(docs: DataFrame, items: DataFrame, n: int, percent: int) -> DataFrame:
    """Containment of items, given as `item_id` and `h` of their distinct n-word shingles."""
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.array_sort(F.collect_set("h")).alias("all"))
    # Partitions by size: up to 1, 2, 4, ... shingles.
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))).cast("long")
    signature = (largest * (100 - percent) / 100).cast("int") + 1
    signed = sizes.select("item_id", F.explode(F.slice("all", F.lit(1), signature)).alias("h"))
    rounds = max(1, -(-signed.count() // SENT))
    text = shingles(docs, "doc_id", n)
    found = [text.join(F.broadcast(signed.where(F.expr(f"pmod(xxhash64(item_id), {rounds}) = {k}"))), "h").select("doc_id", "item_id") for k in range(rounds)]
    path = new_workspace(docs.sparkSession, "candidates")
    reduce(DataFrame.union, found).distinct().write.parquet(path)
    pairs = docs.sparkSession.read.schema(found[0].schema).parquet(path)
    # Only candidates' texts are split again, and their shingles meet only the items that they may contain.
    held = shingles(docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", n).distinct()
    asked = pairs.join(items, "item_id")
    shared = asked.join(held, ["doc_id", "h"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    exact = shared.join(sizes.select("item_id", "n_shingles"), "item_id").where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    return exact.select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))


def contained_items(docs: DataFrame, benchmark: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Items of which a document has at least `percent` per cent of the distinct n-word shingles.

    `docs` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text`;
    other columns are ignored.  Returns a row per document and item with
    `doc_id`, `item_id`, `n_shared`, `n_shingles` (of the item) and
    `containment`.  Null and blank texts contain nothing and are found nowhere.
    An item of fewer than n words is found where its words follow each other.
    Ids must be unique; rows without one are left out.
    """
    docs = docs.select("doc_id", "text")
    words = shingles(benchmark, "item_id", 1).groupBy("item_id").agg(F.count("*").alias("n_words"))
    lengths = words.select(F.least("n_words", F.lit(n)).cast("int").alias("n")).distinct().collect()  # n at most
    sized = benchmark.select("item_id", "text").join(words, "item_id")
    found = []
    for k in sorted({r.n for r in lengths} | {n}):
        mine = sized.where(F.col("n_words") >= n if k == n else F.col("n_words") == k)
        found.append(_search(docs, shingles(mine, "item_id", k).distinct(), k, percent))
    return reduce(DataFrame.union, found)
