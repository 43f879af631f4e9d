"""Operators on texts against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_pairs, decontaminate, hidden_markov, overlap_join, quality, repeats, sharding, token_files

LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, component_id string, h string, block string, size string"


def split_words(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def made_up_texts() -> list[str | None]:
    """Random words; copies, near copies and a passage in many texts; blank, short, odd and very long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    whole = " ".join(word() for _ in range(150)).split(" ")
    for i in range(25):
        changed = list(whole)
        for _ in range(i % 6):
            changed[rng.randrange(150)] = word()
        texts.append(" ".join(changed))
    passage = " ".join(word() for _ in range(60))
    texts += [f"{word()} {word()} {passage} {word()}" for _ in range(12)]
    texts += [None, "", " \n\t ", "one", "one two three", "One  TWO three", "Th " * 400, "x" * 3000, "日本語 😀 text here", texts[0], texts[0], texts[1]]
    return texts + [" ".join(word() for _ in range(6000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_match_all_pairs(docs, texts, n, percent):
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.similar_documents(docs, n, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_linked_sets_always_meet():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 9, 64)
    for percent, small, large in [(50, 10, 20), (50, 1, 2), (80, 40, 50), (85, 17, 20)]:
        for _ in range(200):
            large_set = np.unique(rng.integers(1, 1 << 60, large).astype(np.uint64))
            small_set = np.sort(rng.choice(large_set, small, replace=False))
            assert len(np.intersect1d(*(x[overlap_join.rarest(x, percent, counts[(x % np.uint64(64)).astype(int)])] for x in (small_set, large_set))))


def test_inverted_lists_find_exactly_the_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(1, 1 << 60, 40).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(40) < 0.12, rng.integers(1, 1 << 60, 40).astype(np.uint64), base)) for _ in range(80)]
    lists = overlap_join.InvertedLists(sets)
    for s in sets[:20]:
        near = [i for i, t in enumerate(sets) if 100 * (both := len(np.intersect1d(s, t))) >= 70 * (len(s) + len(t) - both)]
        assert sorted(lists.search(s, 70)) == near


def test_repeated_passages_match_every_window(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 50] for b in data.values() for k in range(len(b) - 49))
    for r in repeats.remove_repeats(docs, length=50).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if seen[b[k : k + 50]] > 1:
                gone[k : k + 50] = True
        assert r.n_bytes == len(b)
        assert bytes(r.kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in r.spans) == gone.sum()


def test_windows_of_a_block_take_little_memory():
    rng = np.random.default_rng(3)
    texts = pa.table({"text": [bytes(rng.integers(97, 123, 2000, np.uint8)).decode() for _ in range(4000)]})  # made-up letters
    repeats.Runs(texts.slice(0, 1), 200)  # keeps its table of powers
    tracemalloc.start()
    try:
        runs = repeats.Runs(texts, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(runs.windows) == 4000 * 1801
    assert peak < 20 * 8_000_000  # bytes for each byte of text


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_pairs.vocabulary(f.read()).ranks
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert len(encoded) == len(texts)
    for r in encoded:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert r.block == "y"
    together = byte_pairs.encode_and_decode(docs, path).collect()
    assert sorted((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in together) == sorted((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in encoded)


def test_bpe_equals_the_library_where_spaces_touch_other_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        bpe = byte_pairs.vocabulary(f.read())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(9)
    mixed = ["".join(rng.choice("  \u00a0\n\t\u3000ab1.") for _ in range(12)) for _ in range(2000)]  # made up for the test
    for text in ["one \u00a0 \u00a0 two", *mixed]:
        assert np.frombuffer(bpe.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_language_model_counts_and_probabilities(docs, texts):
    training = F.expr("doc_id % 5 <> 0")
    tokens = {i: [*split_words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    rows = hidden_markov.score_texts(docs, training).collect()
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.train_words) == (len(mine), sum(counts[w] > 0 for w in mine), n, v)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in mine))
        assert r.score < 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    model = hidden_markov.Model.from_counts(rng.random(2), rng.random((2, 2)), rng.random((4, 2)))
    kinds = np.array([0, 2, 1, 3])
    paths = 0.0
    for code in range(16):
        path = [code >> k & 1 for k in range(4)]
        p = model.first[path[0]] * model.emits[kinds[0], path[0]]
        for t in range(1, 4):
            p *= model.moves[path[t - 1], path[t]] * model.emits[kinds[t], path[t]]
        paths += p
    assert hidden_markov.log_likelihood(model, kinds, np.array([0, 4]))[0] == pytest.approx(math.log10(paths))


def test_counts_of_training_are_exact_and_cutting_texts_changes_nothing():
    rng = np.random.default_rng(2)
    model = hidden_markov.Model.from_counts(rng.random(3), rng.random((3, 3)), rng.random((5, 3)))
    kinds, rows = rng.integers(0, 5, 60), np.array([0, 1, 8, 13, 60])
    first, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for a, b in itertools.pairwise(rows[:4]):  # all state paths of the short texts
        paths = {}
        for path in itertools.product(range(3), repeat=b - a):
            p = model.first[path[0]] * model.emits[kinds[a], path[0]]
            for t in range(1, b - a):
                p *= model.moves[path[t - 1], path[t]] * model.emits[kinds[a + t], path[t]]
            paths[path] = p
        for path, p in paths.items():
            p /= sum(paths.values())
            first[path[0]] += p
            for i, j in itertools.pairwise(path):
                moves[i, j] += p
            for kind, state in zip(kinds[a:b], path, strict=True):
                emits[kind, state] += p
    for stretch in (2, 3, 100):
        found = hidden_markov.expected_counts(model, kinds, rows[:4], stretch)
        assert all(np.allclose(x, y) for x, y in zip(found, (first, moves, emits), strict=True))
    whole = hidden_markov.expected_counts(model, kinds, rows, 100)
    assert all(np.allclose(x, y) for x, y in zip(whole, hidden_markov.expected_counts(model, kinds, rows, 4), strict=True))
    assert whole[1].sum() == pytest.approx(60 - 4)


def test_spellings_of_a_class_add_up_to_one():
    counts = np.zeros((hidden_markov.EDGE + 1,) * 2)
    abc = [97, 98, 99]
    counts[np.ix_([*abc, hidden_markov.EDGE], abc)] = np.random.default_rng(8).integers(1, 9, (4, 3)) * 1e7
    counts[abc, hidden_markov.EDGE] = 5e8
    letters = hidden_markov.letter_model(counts)
    words = pa.array(["".join(w) for size in range(1, 9) for w in itertools.product("abc", repeat=size)])
    kinds = np.concatenate([part[3] for part in hidden_markov.tokens(words, 5)])
    inside = hidden_markov.spellings(words, letters) - hidden_markov.class_shares(letters, 5)[kinds]
    assert np.bincount(kinds, 10**inside)[:5] == pytest.approx(1, rel=1e-3)


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(4)
    kinds = np.concatenate([np.append(rng.integers(0, 5, 300) + 5 * (i % 2), 10) for i in range(20)])
    rows = np.arange(21) * 301
    model = hidden_markov.Model.from_counts(np.ones(2), np.ones((2, 2)), rng.random((11, 2)) + 0.5)
    scores = []
    for _ in range(8):
        scores.append(hidden_markov.log_likelihood(model, kinds, rows).sum())
        model = hidden_markov.Model.from_counts(*hidden_markov.expected_counts(model, kinds, rows))
    assert scores[-1] > scores[0] + 100


def test_every_training_round_reads_all_texts_in_full(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["ab", "cd", "ef"] if k < 1400 else ["ef", "gh", "ij"]) for k in range(1800)) for _ in range(30)]
    model = hidden_markov.train(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), states=2, classes=64, rounds=5)
    rng = np.random.default_rng(7)
    want = hidden_markov.Model.from_counts(np.ones(2), np.ones((2, 2)) + np.eye(2) * 20, rng.random((65, 2)) + 0.1)
    (*_, kinds, rows), = hidden_markov.tokens(pa.array(texts), 64)
    for _ in range(5):
        want = hidden_markov.Model.from_counts(*hidden_markov.expected_counts(want, kinds, rows))
    assert np.allclose(model.moves, want.moves) and np.allclose(model.emits, want.emits)


def test_random_strings_score_below_prose(spark):
    rng = random.Random(6)
    letters = lambda kinds: "".join(map(rng.choice, kinds)) + "ing"
    few, any_ = "bdklmprst", "bcdfghjkqvxz"
    prose = [(i, " ".join(letters([few, "aeiou", few, "aeiou"]) for _ in range(40))) for i in range(60)]
    noise = [(100 + i, " ".join(letters([any_] * 6) for _ in range(40))) for i in range(20)]  # made up for the test
    rows = hidden_markov.score_texts(spark.createDataFrame(prose + noise, "doc_id long, text string"), F.expr("doc_id < 40")).collect()
    assert max(r.score for r in rows if r.doc_id >= 100) < min(r.score for r in rows if r.doc_id < 100) - 100


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(name)
    token_files.write_token_files(docs, name, f"{tmp_path}/ids", end_id=2)
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect()):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_decoding_can_start_at_any_checkpoint():
    ids = np.random.default_rng(3).integers(0, 900, 300_000)
    coder = token_files.Coder(token_files.scaled(np.bincount(ids, minlength=1000)))
    stream, marks = coder.encode(ids)
    step = token_files.STRIDE * token_files.LANES
    assert (coder.decode(len(ids), stream, marks) == ids).all()
    assert (coder.decode(len(ids), stream, marks, first=2, last=4) == ids[2 * step : 4 * step]).all()


def test_benchmark_items_by_exact_containment(spark, docs, texts):
    items = {1: texts[85], 2: " ".join(texts[86].split(" ")[2:40]), 3: "one two three", 4: None, 5: "not to be found in any text"}
    benchmark = spark.createDataFrame([(i, t, 7) for i, t in items.items()], "item_id long, text string, signs int")
    want = set()
    for i, item in items.items():
        parts = shingle_set(item, 5)
        want |= {(d, i, len(both)) for d, t in texts.items() if parts and 100 * len(both := parts & shingle_set(t, 5)) >= 80 * len(parts)}
    found = {(r.doc_id, r.item_id, r.n_shared) for r in decontaminate.contained_items(docs, benchmark).collect()}
    assert found == want
    assert len({d for d, i, _ in found if i == 2}) >= 10


def test_short_benchmark_items_are_found_inside_long_texts(spark):
    rows = [(1, "far " * 900 + "Twice\tthree four " + "off " * 900), (2, "three four twice"), (3, "twice three"), (4, None), (5, "twice")]
    items = spark.createDataFrame([(1, "twice three four"), (2, "Twice"), (3, " "), (4, "four twice three")], "item_id long, text string")
    found = decontaminate.contained_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 2), (2, 2), (3, 2), (5, 2)}


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "same" if i % 5 == 0 else f"pair {i // 10}" if i % 5 == 1 else f"text {i}") for i in range(997)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    slots: dict[int, list[int]] = {}
    for r in placed:
        text = dict(rows)[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [142] * 4 + [143] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in placed if r.doc_id % 5 == 0}) <= 4  # 200 copies need two shards at least
    pairs = [{r.shard for r in placed if r.doc_id in (k, k + 5)} for k in range(1, 990, 10)]
    assert sum(len(p) == 1 for p in pairs) > 90


def test_shards_hold_large_groups_and_full_tables_of_pairs(spark):
    rows = [(i, "same" if i % 3 == 0 else f"pair {i // 6} {i % 3}") for i in range(6000)]  # no document is without a copy
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=20).collect()
    slots, places = {}, {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert all(sorted(s) == list(range(300)) for s in slots.values()) and len(slots) == 20
    assert len(places.pop("same")) == 7  # 2000 copies in shards of 300
    assert sum(len(p) > 1 for p in places.values()) <= 40


def test_classifier_tells_held_out_junk_from_prose(spark):
    rng = random.Random(8)
    words = ["the", "river", "slowly", "turns", "north", "and", "people", "walk", "along", "its", "banks"]
    text = lambda good: " ".join(rng.choice(words) + ("" if good else "$$$") for _ in range(40))  # junk made up for the test
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(labelled, labelled.where("doc_id < 200"))
    scored = quality.score_quality(labelled.where("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored)
    # What counts may stand far behind in a long text.
    late = labelled.withColumn("text", F.concat(F.repeat(F.lit("the river and its banks "), 2000), F.repeat("text", 40)))
    model = quality.train_quality(late, late.where("doc_id < 200"))
    far = quality.score_quality(late.where("doc_id >= 200"), model).collect()
    assert min(r.score for r in far if r.quality) > max(r.score for r in far if not r.quality)
    blank = quality.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in blank)


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert overlap_join.similar_documents(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert byte_pairs.encode_texts(empty, ranks).count() == 0
    assert hidden_markov.score_texts(empty, F.lit(True)).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert decontaminate.contained_items(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    token_files.write_token_files(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    model = quality.train_quality(empty, empty.withColumn("quality", F.lit(1)))
    assert quality.score_quality(empty, model).count() == 0


def test_word_forms_are_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.PartEncoder(f.read())
    seen, tokenizer = [], encoder.tokenizer

    class Counting:
        def encode(self, text, **options):
            seen.append(text)
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = ["Harbour harbour. HARBOUR, harbour", "x.. don't 'S. a.b \u0130. \u212a 3. , .", None, "tab\there\nHarbour."]  # made-up words
    ids, cuts = encoder.encode(pa.array(texts), 2)
    want = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(cuts)] == want
    assert " ".join(seen).lower().split().count("harbour") == 1
    assert not any(x.lower().startswith("harbour") for x in " ".join(seen).split() if x != "harbour")


def test_training_takes_large_pieces_of_texts():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 100] * 3000})  # 3.3 MB, made up
    (found,) = hidden_markov._classes(16)(iter([batch]))
    assert len(np.frombuffer(found["rows"][0].as_py(), np.int64)) == 3001
