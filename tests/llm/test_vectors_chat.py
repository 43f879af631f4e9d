"""Embeddings against all pairs, and chat formatting against the turns it was given; all input is made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import chat, near_vectors


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * (0.08 if i % 4 else 2)).tolist(), i % 2) for i in range(300)]
    rows += [(1000 + i, rows[1][1], 1) for i in range(5)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None, 1.0], 1), (2004, rows[1][1], None), (2005, [], 0), (2006, [1.0, 2.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, first string")
    good = [r for r in rows if r[0] < 2000]
    links = {r[0]: 0 for r in rows}
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(good):
        for b in good[:i]:
            x, y = np.array(a[1]), np.array(b[1])
            if a[2] == b[2] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a[0]] += 1
                links[b[0]] += 1
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table).collect()}
    assert found == {i: (links[i], group[i], group[i] == i) for i in links}


def test_few_links_are_lost_in_labels_much_larger_than_the_window(spark):
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.normal(size=(4000, 24)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    vectors = np.concatenate([one, 0.932 * one + np.sqrt(1 - 0.932**2) * aside])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(table, window=2).collect()}
    want = (vectors[:2000] @ vectors.T >= 0.93).sum(1) - 1  # all links of some query rows
    assert sum(found[i] for i in range(2000)) >= 0.995 * want.sum()


@pytest.mark.parametrize("centres", [0, 1, 4])
def test_few_links_are_lost_in_large_labels_around_centres(spark, centres):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(20000, 48)) / np.sqrt(48)
    if centres:
        middle = rng.normal(size=(centres, 48))
        vectors = vectors * 0.6 + (middle / np.linalg.norm(middle, axis=1, keepdims=True))[rng.integers(0, centres, 20000)]
    vectors = np.concatenate([vectors, vectors + rng.normal(size=vectors.shape) * 0.045 * np.linalg.norm(vectors, axis=1, keepdims=True)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    schema = "vec_id long, embedding array<double>, label int"
    found = near_vectors.near_duplicates(spark.createDataFrame(pd.DataFrame({"vec_id": range(40000), "embedding": vectors.tolist(), "label": 1}), schema))
    found = {r.vec_id: r.n_links for r in found.where("vec_id % 50 = 0").collect()}
    want = (vectors[::50] @ vectors.T >= 0.93).sum(1) - 1
    assert want.sum() > 300
    assert sum(found.values()) >= 0.99 * want.sum()


def test_chat_texts_survive_formatting(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, None, None), (2, None, "to\\ol\nx", "a\\b [ROLE] </s"), (2, 1, "assistant", "\\"), (2, 1, "assistant", "\\")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, spans string")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in chat.digest_formatted(formatted).collect()}
    digest = lambda turns: hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
    assert got[1].turns_sha256 == digest([("user", control), ("assistant", control)])
    assert got[1].loss_sha256 == hashlib.sha256(control.encode()).hexdigest()
    assert got[2].turns_sha256 == digest([("to\\ol\nx", "a\\b [ROLE] </s"), ("", ""), ("assistant", "\\"), ("assistant", "\\")])
    assert (got[2].n_turns, got[2].loss_chars) == (4, 2)
    assert chat.format_conversations(table.where("false")).count() == 0


def test_templates_that_rewrite_history_are_detected():
    def last_thought_only(turns):  # drops the notes of all replies but the newest
        return "".join(f"<{r}>{t if i == len(turns) - 1 else t.split('|')[-1]}" for i, (r, t) in enumerate(turns))

    turns = [("user", "hi"), ("assistant", "note|hello"), ("user", "bye")]
    assert chat.format_turns(turns, last_thought_only)[1:] == ([], [], True)
    text, spans, inner, rewrites = chat.format_turns(turns, chat.instruct_template)
    assert not rewrites
    assert [text[a:b] for a, b in inner] == ["hi", "note|hello", "bye"]
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    odd = [("user", "a\uffffb"), ("assistant", "ok"), ("\ufffe", "\uffff")]  # characters that Unicode never assigns
    text, _, inner, _ = chat.format_turns(odd, chat.instruct_template)
    assert [text[a:b] for a, b in inner] == ["a\uffffb", "ok", "\uffff"]
