"""Shared lines, ranked search and whitening against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import jobs, line_repeats, ranked_search, whitening

LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_documents() -> list[tuple[int, str | None]]:
    """Lines shared by two and by most documents, repeated ones, short and odd ones, and a very long text."""
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["Alpha", "beta", "gamma", "délta", "日本"]) + str(rng.randrange(9)) for _ in range(rng.randint(1, 6))) for _ in range(80)]
    docs: list[tuple[int, str | None]] = []
    for i in range(120):
        some = [rng.choice(lines) for _ in range(rng.randint(0, 12))]
        docs.append((i * 7 % 120, "\n".join([*some, "A line that  nearly all hold", "\t a LINE that  nearly all hold "][: len(some) + i % 3])))
    docs += [(500, None), (501, ""), (502, "\n\n"), (503, "short\nnine char\nten chars!"), (504, "ten CHARS!\r\nnine char"), (505, "日本語日本語日本語日\nx"), (506, " 日本語日本語日本語日 ")]
    docs += [(507, "\n".join(rng.choice(lines) + str(i % 3000) for i in range(40_000)))]
    return docs


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], "doc_id long, text string, part string, line long, keep string").repartition(6).cache()


def kept_lines(rows) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    first: dict[str, int] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc, first.get(key(line), doc))
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc]
        out[doc] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return out


def test_lines_stay_in_their_first_document(docs, rows):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in line_repeats.drop_repeated_lines(docs).collect()}
    assert got == kept_lines(rows)


def test_jobs_on_stored_tables(spark):
    """The registered jobs give the digests and ranks of the brute-force versions on whole tables."""
    folder = data_dir("sf0.001")
    stored = [(r.doc_id, r.text) for r in jobs.table(spark, folder, "documents").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {tuple(r) for r in jobs.drop_shared_lines(spark, folder).collect()}
    assert got == {(doc, n, dropped, digest(kept)) for doc, (n, dropped, kept) in kept_lines(stored).items()}
    items = [(r.item_id, r.text) for r in jobs.table(spark, folder, "benchmark").collect()]
    assert sorted((tuple(r) for r in jobs.closest_documents(spark, folder).collect()), key=str) == ranking(stored, items, 50)


def test_common_line_is_spread_over_tasks(spark):
    """One line in every document: its copies cross the borders of sorted tasks."""
    many = spark.range(3000).selectExpr("id AS doc_id", "'the same line everywhere' AS text")
    assert {(r.doc_id > 0, r.n_dropped) for r in line_repeats.drop_repeated_lines(many).collect()} == {(False, 0), (True, 1)}


def test_lines_of_repeated_rows_and_empty_tables(spark):
    twice = [(1, "a line to be kept\nx"), (1, "a line to be kept\nx"), (1, "another text here\na line to be kept"), (2, "a line to be kept"), (None, "a line to be kept")]
    schema = "doc_id long, text string"
    got = sorted((r.doc_id or 0, r.kept) for r in line_repeats.drop_repeated_lines(spark.createDataFrame(twice, schema)).collect())
    assert got == sorted([(0, twice[4][1]), (1, twice[0][1]), (1, twice[0][1]), (1, twice[2][1]), (2, "")])
    assert line_repeats.drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def split_terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(rows, items, k: int) -> list[tuple]:
    counts = [(doc, Counter(split_terms(text))) for doc, text in rows]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(split_terms(text))
    out = []
    for item, asked in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score > 0:
                scored.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("k", [50, 3])
def test_search_ranks_as_a_full_scan_does(docs, rows, spark, k):
    items = [(1, "Alpha1 beta2, gamma3 alpha1 LINE"), (2, "délta4 nearly"), (2, "日本5"), (3, None), (4, "nowhere!"), (None, "that hold ten"), (6, "a " * 50 + "beta1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.ranked_documents(docs, table, k).collect()]
    assert sorted(got, key=str) == ranking(rows, items, k)


def test_search_within_one_shard_skips_without_loss():
    """Blocks, thresholds and lazily opened postings give the scores of a plain sum, whatever the list lengths."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{min(int(x), 400)}" for x in rng.zipf(1.3, rng.integers(1, 60))) for _ in range(3000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    found = list(ranked_search.terms(data, offsets))
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    shard = ranked_search.pack_shard(0, np.arange(3000), rows, hashes, 3000, len(rows)).to_pylist()
    length = np.frombuffer(shard[-1]["postings"], np.int64)[3000:]
    lists = [(5 + i % 90, ranked_search.PostingList(s["blocks"], s["postings"], length)) for i, s in enumerate(shard[:-1])]
    for some in (lists[:40], lists[::7], lists):
        total = np.zeros(3000, np.int64)
        for w, x in some:
            at, value = x.between(0, 3000)
            total[at] += w * value
        best = np.lexsort((np.arange(3000), -total))[:10]
        fresh = [(w, ranked_search.PostingList(x.head.tobytes(), x.postings, length)) for w, x in some]
        ids, scores = ranked_search.best_documents(fresh, np.arange(3000), 10)
        assert (ids == best[total[best] > 0]).all() and (scores == total[ids]).all()


def test_search_of_empty_tables(spark, docs):
    schema = "item_id long, text string"
    none = spark.createDataFrame([], schema)
    assert ranked_search.ranked_documents(docs, none).count() == 0
    asked = spark.createDataFrame([(1, "alpha")], schema)
    assert ranked_search.ranked_documents(spark.createDataFrame([], "doc_id long, text string"), asked).count() == 0


def test_rank_one_updates_follow_the_matrix():
    """Also with equal eigenvalues, a direction already present and one that changes nothing."""
    rng = np.random.default_rng(2)
    values, vectors, matrix = np.zeros(12), np.eye(12), np.zeros((12, 12))
    steps = [*rng.normal(size=(30, 12)), np.eye(12)[3] * 5, np.zeros(12), vectors[:, 0], *np.ones((3, 12))]
    for x in steps:
        values, vectors = whitening.add_rank_one(values, vectors, x)
        matrix += np.outer(x, x)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, matrix, atol=1e-11 * np.trace(matrix) + 1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_whitening_matches_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 10)) @ rng.normal(size=(10, 10)) * 0.2
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(700, vectors[0].tolist(), 0)]
    odd = [(800, None, 0), (801, [None] * 10, 0), (802, [math.nan] * 10, 0), (803, [math.inf] * 10, 0), (804, [1.0], 0), (805, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(20)
    got = whitening.whiten(table, components=6).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, apart = len(x), len(x) * x - x.sum(0)
    values, basis = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    assert len(got) == n * 6 and {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    place = {r[0]: i for i, r in enumerate(rows)}
    sign = {}
    for r in got:
        i, c = place[r.vec_id], 10 - r.component
        want = (apart[i] / n) @ basis[:, c] / math.sqrt(values[c])
        if abs(want) > 1e-3:
            sign.setdefault(c, np.sign(want * r.whitened))
            assert math.isclose(want * sign[c], r.whitened, rel_tol=1e-7, abs_tol=1e-9)
        assert r.deviation == int((apart[i] ** 2).sum()) and math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], schema))
    assert {r.component for r in flat.collect()} == {1}
