"""A language model with hidden states: training by Baum-Welch, exact scores by the scaled forward recursion.

A text is its words, as in :mod:`tidemark.llm.textbytes`, and one end token.
The hidden state moves from token to token.  It emits the token's class, which
follows from the word's last letters, and the class emits the word:

    P(word | state) = P(class | state) * P(word | class)

Transitions and class emissions are a small table of fixed size.  They are
trained by Baum-Welch: tasks run the forward-backward recursion over their
texts and Spark adds up the expected counts.  Word counts grow with the corpus
and are never held in one place: each block of texts asks for the counts of its
own words.  Within a class a word known from training has the probability
c / (N + N*r), with its count c, the class's tokens N and the rate of new words
r = distinct words / tokens over all training texts; an unknown word has
r / (1 + r), times the probability of its spelling within the class: that of
each byte given the one before, counted over the words of training, divided by
the probability that a spelled word ends in the class's letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import blocks
from tidemark.llm.textbytes import FOLD, IS_SPACE, PIECE, U, flat, mix, pieces, shares, words
from tidemark.plans.workspace import new_workspace

END = mix(np.array([0x656E64], U))[0]

#: Stands for a word's edge among the bytes of its spelling.
EDGE = 256

#: Tokens after which training goes on with the rest of a long text side by side with its beginning.
STRETCH = 1024

#: Steps between two rescalings of what a stretch does; probabilities stay far above the smallest double meanwhile.
RESCALE = 8


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte or edge (column) after each byte or edge (row)."""
    counts = counts + 0.01
    return np.log10(counts / counts.sum(1, keepdims=True))


def letter_pairs(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the one before it in its word, and each word's last byte with the edge, as places in the flat letter table."""
    letters = np.where(IS_SPACE[part], EDGE, FOLD[part]).astype(np.int64)
    before = np.roll(letters, 1)
    before[starts] = EDGE
    return before * (EDGE + 1) + letters, letters[ends - 1] * (EDGE + 1) + EDGE


def spellings(column: pa.Array, letters: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's spelling, in the order of `tokens`; 0 for end tokens."""
    data, offsets = flat(column)
    table, out = letters.ravel(), [np.zeros(0)]
    for a, b in pieces(offsets):
        at = offsets[a : b + 1]
        part = data[at[0] : at[-1]]
        starts, ends, _, rows = words(part, at - at[0])
        inner, last = letter_pairs(part, starts, ends)
        total = np.concatenate([[0.0], np.cumsum(table[inner])])
        out.append(np.insert(total[ends] - total[starts] + table[last], rows[1:], 0.0))
    return np.concatenate(out)


def word_class(tail: np.ndarray, classes: int) -> np.ndarray:
    """Class of words by their last three letters, as the digits last, second to last and third to last, each plus one, to base 257."""
    return (mix(tail) % U(classes)).astype(np.int64)


def class_shares(letters: np.ndarray, classes: int) -> np.ndarray:
    """Log10 probability that a spelled word falls into each class; 0 for the end token's class."""
    p = 10.0**letters
    first, moves, last = p[EDGE, :EDGE], p[:EDGE, :EDGE], p[:EDGE, EDGE]
    visits = np.linalg.solve(np.eye(EDGE) - moves.T, first)  # how often a word has each letter, on average
    digit = np.arange(1, EDGE + 1, dtype=U)
    total = np.bincount(word_class(digit * U(257**2), classes), first * last, classes)
    for c in range(EDGE):
        two = digit[c] * U(257**2) + digit * U(257)  # second to last letter
        ending = moves[:, c] * last[c]
        total += np.bincount(word_class(two, classes), first * ending, classes)
        three = two[:, None] + digit
        total += np.bincount(word_class(three, classes).ravel(), ((visits[:, None] * moves).T * ending[:, None]).ravel(), classes)
    return np.append(np.log10(np.maximum(total, 1e-300)), 0.0)


@dataclass
class Model:
    """First state, moves between states, and classes by state, all as probabilities."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class, state; the last class is the end token's
    sizes: np.ndarray  # training tokens of each class
    letters: np.ndarray = field(default_factory=lambda: letter_model(np.zeros((EDGE + 1, EDGE + 1))))

    @classmethod
    def from_counts(cls, first: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        sizes = np.maximum(np.rint(emits.sum(1)), 1)
        first, moves, emits = first + 0.1, moves + 0.1, emits + 0.01
        return cls(first / first.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0), sizes)


def tokens(column: pa.Array, classes: int, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row range, word hashes, word classes, and the index of each row's first token, with an end token after each row."""
    data, offsets = flat(column)
    for a, b in pieces(offsets, size):
        at = offsets[a : b + 1]
        part = data[at[0] : at[-1]]
        starts, ends, hashes, rows = words(part, at - at[0])
        tail = np.zeros(len(ends), U)
        for back in (1, 2, 3):
            place = ends - back
            tail = tail * U(257) + np.where(place >= starts, FOLD[part[np.maximum(place, 0)]].astype(U) + U(1), U(0)) if len(part) else tail
        kind = word_class(tail, classes)
        yield a, b, np.insert(hashes, rows[1:], END), np.insert(kind, rows[1:], classes), rows + np.arange(b - a + 1)


def across_cuts(model: Model, kinds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of a text, the state just before it and how likely what follows it is from each state (both by column).

    `number` counts a text's stretches from 0.  What a stretch does to any state
    that enters it is one small matrix; these are found side by side and then
    chained, so cutting a text changes nothing in its counts.
    """
    enter, leave = np.zeros((len(model.first), len(starts))), np.ones((len(model.first), len(starts)))
    several = np.flatnonzero((number > 0) | (np.append(number[1:], 0) > 0))
    order = np.argsort(-sizes[several], kind="stable")
    begins, lengths, states = starts[several[order]], sizes[several[order]], len(model.first)
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    emits, onward = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    # By state now, state on entry, and stretch: each step is one flat product for all stretches.
    now = np.where(number[several[order]] == 0, model.first[:, None, None], onward[:, :, None])
    effect = np.empty_like(now)
    for t, on in enumerate(alive):
        if on < now.shape[2]:
            effect[:, :, on : now.shape[2]] = now[:, :, on:]
            now = now[:, :, :on]
        if t:
            now = (onward @ now.reshape(states, -1)).reshape(now.shape)
        now = now * np.take(emits, kinds[begins[:on] + t], 1)[:, None]
        if t % RESCALE == 0:
            now /= now.sum((0, 1))
    effect[:, :, : now.shape[2]] = now
    effect = effect.transpose(2, 1, 0)[np.argsort(order)]
    state = np.ones(len(model.first))
    for k, matrix in zip(several, effect, strict=True):
        if number[k]:
            enter[:, k] = state
        state = state @ matrix
        state /= state.sum()
    for k, matrix in zip(several[::-1], effect[::-1], strict=True):
        if number[k]:
            before = matrix @ leave[:, k]
            leave[:, k - 1] = before / before.sum()
    return enter, leave


def expected_counts(model: Model, kinds: np.ndarray, rows: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions over some texts (the E step).

    All stretches advance together.  Values are stored step by step, so that each step works on one slice.
    """
    each = -(-np.diff(rows) // stretch)
    text = np.repeat(np.arange(len(each)), each)
    number = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    starts = rows[text] + number * stretch
    sizes = np.minimum(stretch, rows[text + 1] - starts)
    enter, leave = across_cuts(model, kinds, starts, sizes, number)

    order = np.argsort(-sizes, kind="stable")
    starts, sizes, enter, leave, opening = starts[order], sizes[order], enter[:, order], leave[:, order], number[order] == 0
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # stretches longer than the step
    cuts = np.append(0, np.cumsum(alive))
    step = np.repeat(np.arange(len(alive)), alive)
    kinds = kinds[starts[np.arange(len(step)) - cuts[step]] + step]

    emit = np.take(np.ascontiguousarray(model.emits.T), kinds, 1)
    ahead, behind, scale = np.empty_like(emit), np.empty_like(emit), np.empty(len(kinds))
    onward = np.ascontiguousarray(model.moves.T)
    now = np.where(opening, model.first[:, None], onward @ enter)
    for a, b, size in zip(cuts[:-1], cuts[1:], [*alive[1:], 0], strict=True):
        now = now * emit[:, a:b]
        now.sum(0, out=scale[a:b])
        np.divide(now, scale[a:b], out=ahead[:, a:b])
        now = onward @ ahead[:, a : a + size]
    ends = cuts[sizes - 1] + np.arange(len(sizes))
    behind[:, ends] = leave / (ahead[:, ends] * leave).sum(0)
    emit /= scale
    moves = np.zeros_like(model.moves)
    for t in range(len(alive) - 1, 0, -1):
        before = slice(cuts[t - 1], cuts[t - 1] + alive[t])
        later = emit[:, cuts[t] : cuts[t + 1]] * behind[:, cuts[t] : cuts[t + 1]]
        moves += ahead[:, before] @ later.T
        behind[:, before] = model.moves @ later
    moves += enter @ (emit[:, : alive[0]] * behind[:, : alive[0]]).T  # nothing enters a text's first stretch
    ahead *= behind
    emits = np.stack([np.bincount(kinds, share, len(model.emits)) for share in ahead], 1)
    return ahead[:, : alive[0]][:, opening].sum(1), moves * model.moves, emits


def log_likelihood(model: Model, kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each text's classes; all texts advance together, one token per step."""
    starts, sizes = rows[:-1], np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    total, now = np.zeros(len(starts)), np.repeat(model.first[:, None], len(starts), 1)
    alive = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    emits, onward = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    for t, n in enumerate(alive):
        now = (onward @ now[:, :n] if t else now) * emits[:, kinds[starts[:n] + t]]
        scale = now.sum(0)
        total[:n] += np.log10(scale)
        now /= scale
    out = np.empty(len(starts))
    out[order] = total
    return out


def _classes(classes: int):
    """Token classes of texts, packed, with the index of each text's first token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, kinds, rows in tokens(batch.column("text"), classes, 4 * PIECE):
                packed = kinds.astype(np.min_scalar_type(classes)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([rows.astype(np.int64).tobytes()], pa.binary())], ["kinds", "rows"])

    return run


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte or edge follows another in a partition's words."""
    total = np.zeros((EDGE + 1) ** 2, np.int64)
    for batch in batches:
        data, offsets = flat(batch.column("text"))
        for a, b in pieces(offsets):
            at = offsets[a : b + 1]
            part = data[at[0] : at[-1]]
            starts, ends, _, _ = words(part, at - at[0])
            inner, last = letter_pairs(part, starts, ends)
            total += np.bincount(np.concatenate([inner[~IS_SPACE[part]], last]), minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])


def _counts(model: Model):
    """Expected counts of a partition's texts as rows of a table's number, row, column and value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((1, len(model.first))), np.zeros_like(model.moves), np.zeros_like(model.emits)]
        for batch in batches:
            for packed, rows in zip(batch.column("kinds"), batch.column("rows"), strict=True):
                kinds = np.frombuffer(packed.as_py(), np.min_scalar_type(len(model.emits) - 1)).astype(np.int64)
                for whole, part in zip(total, expected_counts(model, kinds, np.frombuffer(rows.as_py(), np.int64)), strict=True):
                    whole += part
        for k, table in enumerate(total):
            i, j = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), k)), pa.array(i), pa.array(j), pa.array(table[i, j])], ["k", "i", "j", "value"])

    return run


def train(texts: DataFrame, states: int = 6, classes: int = 2048, rounds: int = 12, seed: int = 7) -> Model:
    """Fit the states and classes on a table of texts (`text`).

    Starts from random emissions.  Each round runs Baum-Welch over all texts
    under the model of the round before; their classes are stored once for that.
    """
    rng = np.random.default_rng(seed)
    model = Model.from_counts(np.ones(states), np.ones((states, states)) + np.eye(states) * 20, rng.random((classes + 1, states)) + 0.1)
    path = new_workspace(texts.sparkSession, "classes")
    texts.select("text").mapInArrow(_classes(classes), "kinds binary, rows binary").write.parquet(path)
    stored = texts.sparkSession.read.parquet(path)
    for _ in range(rounds):
        total = [np.zeros(states), np.zeros((states, states)), np.zeros((classes + 1, states))]
        sums = stored.mapInArrow(_counts(model), "k long, i long, j long, value double").groupBy("k", "i", "j").agg(F.sum("value"))
        for k, i, j, value in sums.collect():  # as many rows as the model has numbers
            (total[0] if k == 0 else total[k][i])[j] += value
        model = Model.from_counts(*total)
    pairs = np.zeros((EDGE + 1) ** 2)
    for pair, n in texts.select("text").mapInArrow(_letter_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    model.letters = letter_model(pairs.reshape(EDGE + 1, EDGE + 1))
    return model


def _count_words(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, cuts = blocks.unpacked(asked["keys"], U)
    counts, _ = blocks.unpacked(asked["notes"], np.int64)
    _, word = np.unique(keys, return_inverse=True)
    return np.bincount(word, counts).astype(np.int64), word, cuts


def _answer_counts(asked: pa.Table) -> pa.Table:
    totals, word, cuts = _count_words(asked)
    return blocks.replies(asked, totals[word], cuts)


def _vocabulary(asked: pa.Table) -> pa.Table:
    totals, _, _ = _count_words(asked)
    return pa.table({"n": [int(totals.sum())], "v": [int((totals > 0).sum())]})


def score_texts(docs: DataFrame, training: Column, model: Model | None = None) -> DataFrame:
    """Log10 probability of each text under a model trained on the rows where `training` holds.

    `docs` needs `doc_id` and `text`; other columns may only serve `training`.
    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` and `train_words` (all and distinct tokens of training),
    `base_score` (tokens independent of each other, counts plus one) and `score`
    (the model's).  A null text counts as empty and has only its end token.
    Without training rows every token is unknown.
    """
    training = F.coalesce(training, F.lit(False))
    if model is None:
        model = train(docs.where(training).select(F.col("text").cast("string").alias("text")))
    classes = len(model.emits) - 1
    of_class = class_shares(model.letters, classes)
    count = shares(docs.sparkSession, docs)
    texts = blocks.in_blocks(docs, count, training.alias("training"))

    def vocabulary(block: pa.Table) -> tuple[list, np.ndarray, np.ndarray]:
        parts = list(tokens(block["text"], classes))
        all_words = np.concatenate([p[2] for p in parts])
        return parts, *np.unique(all_words, return_inverse=True)

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = blocks.in_order(block)
        parts, known, word = vocabulary(block)
        learn = block["training"].to_numpy()
        learn = np.concatenate([np.repeat(learn[a:b], np.diff(rows)) for a, b, _, _, rows in parts])
        return blocks.questions(key[0].as_py(), known, np.bincount(word, learn, len(known)).astype(np.int64), count)

    def score(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.in_order(block)
        parts, known, word = vocabulary(block)
        seen = blocks.answered(known, answers, count, np.int64)[word]
        kinds = np.concatenate([p[3] for p in parts])
        rows = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[4]) for p in parts]))])
        add = lambda values: np.add.reduceat(values, rows[:-1])
        inner = (seen > 0) & (kinds < classes)
        spelled = np.where(seen > 0, 0.0, spellings(block["text"], model.letters) - of_class[kinds])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(rows),
                "n_known": add((seen > 0).astype(np.int64)),
                "known_words": add(inner.astype(np.int64)),
                "plus_one": add(np.log10(seen + 1.0)),
                "within": add(np.where(inner, np.log10(np.maximum(seen, 1) / model.sizes[kinds]), spelled)),
                "classes": log_likelihood(model, kinds, rows),
            }
        )

    by_block = texts.groupBy("block")
    asked = by_block.applyInArrow(ask, blocks.QUESTIONS).groupBy("share")
    sums = asked.applyInArrow(_vocabulary, "n long, v long").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("v"), F.lit(0)).alias("v"))
    scored = by_block.cogroup(asked.applyInArrow(_answer_counts, blocks.ANSWERS).groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, known_words long, plus_one double, within double, classes double"
    )
    scored = scored.withColumn("train_tokens", sums.select("n").scalar()).withColumn("train_words", sums.select("v").scalar())
    rate = F.greatest("train_words", F.lit(1)) / F.greatest("train_tokens", F.lit(1))
    unknown = F.col("n_tokens") - 1 - F.col("known_words")
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "train_words",
        (F.col("plus_one") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("train_words") + 1.0)).alias("base_score"),
        (F.col("classes") + F.col("within") + unknown * F.log10(rate) - (F.col("n_tokens") - 1) * F.log10(1 + rate)).alias("score"),
    )
