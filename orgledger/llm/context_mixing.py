"""How likely texts are, by a mix of bit predictors over whole texts.

A text is a row of words and an end, written bit by bit: each letter has a code that is short where
it often follows the one before.  For each bit, predictors tell how likely a one is:

* the last one to five letters of the word, which are mixed first,
* the word so far, in texts that use letters alike,
* the word so far after the word before it,
* the word that followed the last two words earlier in the same text.

A gate picks the weights that add up their votes by which of them have met their context, and a table of
past outcomes refines the sum.  What the first two say depends on the word alone, so it is found once for each
distinct word of many texts; all are mixed anew at each bit of each text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orgledger.llm.scratch import Scratch

ORDERS = 5
#: Each predictor keeps counts at the places that hashes of its context and the bits so far give.
LETTER_PLACES = 18  # as powers of two
WORD_PLACES = 21
#: Past outcomes are kept by steps of the mixed vote, which goes from -12 to 12.
STEPS = 49
#: Weights of a text's predictors are picked by which of them have met their context.
GATES = 8
INPUTS = 5
#: Votes are kept as whole numbers of this size.
UNIT = np.float32(1 / 10)
#: How far a repeated passage goes back, in words, and how many bits of a word have come true.
RUNS, TRUE_BITS = 16, 8
WORDS_AT_ONCE = 1024
#: Texts are told apart by how they use letters, such as those of different languages.
STYLES = 5
U32 = np.uint32


@dataclass
class Mixer:
    """Adds up votes by weights, which it corrects after the bits are known."""

    weights: np.ndarray  # gates x inputs
    outcomes: np.ndarray  # gates x steps x (ones, all)
    curvature: np.ndarray  # gates x inputs x inputs
    learnt: int = 0

    @classmethod
    def new(cls, gates: int, inputs: int) -> Mixer:
        likely = 1 / (1 + np.exp(-np.linspace(-12, 12, STEPS)))
        outcomes = np.broadcast_to(np.stack([20 * likely, np.full(STEPS, 20.0)], axis=1), (gates, STEPS, 2)).copy()
        return cls(np.full((gates, inputs), 0.3, np.float32), outcomes, np.zeros((gates, inputs, inputs)))

    def mix(self, votes: np.ndarray, gate: np.ndarray | None = None) -> np.ndarray:
        """The mixed vote for each bit."""
        if gate is None:
            total = self.weights[0] @ votes
        else:
            total = np.zeros(len(gate), np.float32)
            for weights, vote in zip(self.weights.T.copy(), votes):
                total += weights.take(gate) * vote
        return np.clip(total, np.float32(-11.9), np.float32(11.9), out=total)

    def cost(self, total: np.ndarray, bits: np.ndarray, gate: np.ndarray | None = None) -> np.ndarray:
        """How many bits it takes to write each bit, by its mixed vote and past outcomes."""
        shares = (self.outcomes[:, :, 0] / self.outcomes[:, :, 1]).astype(np.float32)
        likely = (_likely(total) + shares.take(self._cells(total, gate))) / 2
        return -np.log2(np.abs(np.float32(1) - bits - likely))

    @staticmethod
    def _cells(total: np.ndarray, gate: np.ndarray | None) -> np.ndarray:
        step = ((total + np.float32(12)) * np.float32((STEPS - 1) / 24) + np.float32(0.5)).astype(np.int64)
        return step if gate is None else step + gate * np.int64(STEPS)

    def learn(self, votes: np.ndarray, total: np.ndarray, bits: np.ndarray, gate: np.ndarray | None = None) -> None:
        """Correct weights and outcomes by bits that have been judged."""
        size = self.outcomes[:, :, 0].size
        seen = np.bincount(2 * self._cells(total, gate) + bits, minlength=2 * size).reshape(*self.outcomes.shape)
        self.outcomes += np.stack([seen[:, :, 1], seen.sum(axis=2)], axis=2)
        likely = _likely(total)
        own = np.arange(len(bits)) if gate is None else gate * len(gate) + np.arange(len(gate))
        marks = np.zeros((len(self.weights), len(bits)), np.float32)
        if self.learnt < 50 or self.learnt % 8 == 0:  # later it changes little
            marks.ravel()[own] = likely * (1 - likely)
            self.curvature = 0.98 * self.curvature + np.stack([(marks * vote) @ votes.T for vote in votes], axis=1)
        self.learnt += 1
        marks.ravel()[own] = bits - likely
        pull = marks @ votes.T
        self.weights += np.linalg.solve(self.curvature + 20 * np.eye(len(votes)), pull[:, :, None])[:, :, 0].astype(np.float32)


def _likely(votes: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-votes))


def plain_code() -> np.ndarray:
    """Eight bits for each byte, whatever comes before."""
    return np.stack([np.tile(np.arange(256, dtype=np.int64) << 24, 256), np.full(65536, 8)])


def short_code(pairs: np.ndarray) -> np.ndarray:
    """Bits (from the highest of 32) and their number for each byte after each other: Huffman codes by how often pairs occur."""
    code = plain_code().reshape(2, 256, 256)
    for before in np.flatnonzero(pairs.reshape(256, 256).any(axis=1)):
        bits, lengths, counts = *code[:, before], pairs[256 * before : 256 * (before + 1)]
        bits[:] = lengths[:] = 0
        heap = [(n, i, [i]) for i, n in enumerate((counts + counts.sum() * 1e-6 + 1e-3).tolist())]
        heapq.heapify(heap)
        while len(heap) > 1:
            (n0, i, zeros), (n1, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
            bits[ones] |= 1 << lengths[ones]
            lengths[zeros + ones] += 1
            heapq.heappush(heap, (n0 + n1, i, zeros + ones))
        bits <<= 32 - lengths
    return code.reshape(2, -1)


@dataclass
class SpellingModel:
    counts: np.ndarray  # predictors x places x bit
    mixer: Mixer = field(default_factory=lambda: Mixer.new(1, ORDERS + 1))
    code: np.ndarray = field(default_factory=plain_code)
    usual: np.ndarray = field(default_factory=lambda: np.zeros((1 << WORD_PLACES, 2), np.float32))  # words so far, by style

    def __getstate__(self) -> dict:
        """Tasks get votes, which take less room than counts."""
        votes = {name: getattr(self, name) for name in ("votes", "other_votes", "usual_votes", "other_usual_votes")}
        return {"mixer": self.mixer, "code": self.code, **votes}

    @cached_property
    def votes(self) -> np.ndarray:  # predictors x places
        return _rounded(_votes(self.counts))

    @cached_property
    def other_votes(self) -> np.ndarray:
        return np.stack([_rounded(_other_votes(c)) for c in self.counts])

    @cached_property
    def usual_votes(self) -> np.ndarray:
        return _rounded(_votes(self.usual))

    @cached_property
    def other_usual_votes(self) -> np.ndarray:
        return _rounded(_other_votes(self.usual))


def untrained() -> SpellingModel:
    return SpellingModel(np.zeros((ORDERS, 1 << LETTER_PLACES, 2), np.float32))


def _votes(counts: np.ndarray) -> np.ndarray:
    """How predictors vote, by their counts; none for a context that they haven't met."""
    return np.log((counts[..., 1] + np.float32(0.3)) / (counts[..., 0] + np.float32(0.3)))


def _place(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes * U32(0x9E3779B1)) >> U32(32 - size)).astype(np.int64)


def _letter_pairs(text: np.ndarray) -> np.ndarray:
    """Each letter with the one before it; the first follows the last, a line feed."""
    return np.roll(text, 1).astype(np.int64) << 8 | text


class Spelt:
    """The bits of some words, each followed by a line feed, and hashes of what comes before each bit in its word."""

    def __init__(self, words: list[bytes], code: np.ndarray):
        text = np.frombuffer(b"\n".join(words) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        first = lengths.cumsum() - lengths
        place = np.arange(len(text)) - np.repeat(first, lengths)
        pair = _letter_pairs(text)
        size = code[1].take(pair)
        self.byte = np.repeat(np.arange(len(text)), size)
        number = np.arange(len(self.byte)) - np.repeat(size.cumsum() - size, size)
        bits = code[0].take(pair).take(self.byte)
        self.bits = (bits >> (31 - number) & 1).astype(np.uint8)
        self.node = (bits >> (32 - number) | 1 << number).astype(U32) * U32(0x85EBCA6B)
        self.sizes = np.add.reduceat(size, first)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.before, before = np.empty((ORDERS, len(text)), U32), np.zeros(len(text), U32)
        for order in range(1, ORDERS + 1):
            before = (before + np.where(place >= order, np.roll(text, order), 0).astype(U32) + U32(order)) * U32(0x9E3779B1)
            before ^= before >> U32(15)
            self.before[order - 1] = before
        factors = np.random.default_rng(1).integers(0, 1 << 32, 64, dtype=U32) | U32(1)
        sums = np.concatenate([np.zeros(1, U32), np.cumsum((text + U32(1)) * factors[place & 63], dtype=U32)])
        self.names = sums[first + lengths] - sums[first]
        so_far = sums[:-1] - np.repeat(sums[first], lengths)
        self.paths = ((so_far ^ so_far >> U32(15)) * U32(0x2C1B3C6D)).take(self.byte) + self.node

    def places(self, order: int) -> np.ndarray:
        return _place(self.before[order].take(self.byte) + self.node, LETTER_PLACES)


def _style_mark(style: np.ndarray) -> np.ndarray:
    return (style.astype(U32) + U32(1)) * U32(0x27D4EB2F)


def count_bits(words: list[bytes], counts: np.ndarray, code: np.ndarray | None = None) -> Spelt:
    """Add the bits of each word to the predictors' counts."""
    spelt = Spelt(words, plain_code() if code is None else code)
    for order, total in enumerate(counts):
        np.add.at(total.reshape(-1), 2 * spelt.places(order) + spelt.bits, np.float32(1))
    return spelt


def _pairs(counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The counts of zeros and ones at some places, each pair read at once."""
    return counts.view(np.uint64).ravel().take(places).view(np.float32).reshape(-1, 2)


def _other_votes(counts: np.ndarray) -> np.ndarray:
    """For each place and bit, how a predictor votes if that bit had occurred there once less."""
    less = np.maximum(counts - 1, 0)
    return np.stack([_votes(np.stack([less[:, 0], counts[:, 1]], axis=1)), _votes(np.stack([counts[:, 0], less[:, 1]], axis=1))], axis=1).ravel()


def _rounded(votes: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(votes / UNIT), -127, 127).astype(np.int8)


def _letter_votes(spelt: Spelt, model: SpellingModel, alone: bool) -> np.ndarray:
    """What the last letters say of each bit; with ``alone``, as if the bit's own word hadn't been counted."""
    votes = np.full((ORDERS + 1, len(spelt.bits)), 3 * UNIT, np.float32)
    for order in range(ORDERS):
        places = spelt.places(order)
        np.multiply(model.other_votes[order].take(2 * places + spelt.bits) if alone else model.votes[order].take(places), UNIT, out=votes[order])
    return votes


def spell(words: list[bytes], model: SpellingModel, learn: bool = False) -> np.ndarray:
    """How many bits each word needs by its letters alone.

    With ``learn``, the weights and outcomes are corrected after all the words, which must be among
    those counted.  A word is then judged by what the others say, as an unknown one would be.
    """
    spelt = Spelt(words, model.code)
    votes = _letter_votes(spelt, model, learn)
    mixed = model.mixer.mix(votes)
    needed = np.bincount(spelt.word, model.mixer.cost(mixed, spelt.bits), len(words))
    if learn:
        model.mixer.learn(votes, mixed, spelt.bits)
    return needed


#: What is kept of each bit of a word, in eight bytes that are read at once.
BIT = np.dtype([("path", np.uint32), ("letters", np.int8), ("usual", np.int8), ("bit", np.uint8), ("unused", np.uint8)])


class Lexicon:
    """The bits of words, each in texts of one style, and what can be said of each bit without looking beyond its word."""

    def __init__(self, words: list[bytes], styles: np.ndarray, model: SpellingModel, learn: bool = False):
        text = np.frombuffer(b"\n".join(words) + b"\n", np.uint8)
        self.known = np.zeros(model.code[1].take(_letter_pairs(text)).sum(), BIT)  # by far the largest array, so it is filled in place
        self.names, self.sizes, end = np.empty(len(words), U32), np.empty(len(words), np.int64), 0
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = slice(i, i + WORDS_AT_ONCE)
            spelt = Spelt(words[part], model.code)
            self.names[part], self.sizes[part] = spelt.names, spelt.sizes
            self._fill(self.known[end : end + len(spelt.bits)], spelt, styles[part], model, learn)
            end += len(spelt.bits)
        self.paths, self.letters, self.usual, self.bits = (self.known[name] for name in ("path", "letters", "usual", "bit"))
        self.starts = self.sizes.cumsum() - self.sizes

    @staticmethod
    def _fill(known: np.ndarray, spelt: Spelt, styles: np.ndarray, model: SpellingModel, learn: bool) -> None:
        places = _place(spelt.paths + _style_mark(styles).take(spelt.word), WORD_PLACES)
        known["path"], known["letters"], known["bit"] = spelt.paths, _rounded(model.mixer.mix(_letter_votes(spelt, model, learn))), spelt.bits
        known["usual"] = model.other_usual_votes.take(2 * places + spelt.bits) if learn else model.usual_votes.take(places)

    def take(self, at: np.ndarray) -> np.ndarray:
        return self.known.view(np.uint64).take(at, mode="clip").view(BIT)


@dataclass
class TextModel:
    spelling: SpellingModel
    after: np.ndarray = field(default_factory=lambda: np.zeros((1 << WORD_PLACES, 2), np.float32))  # words so far, by the word before
    repeats: np.ndarray = field(default_factory=lambda: np.ones((RUNS * TRUE_BITS, 2)))  # how often repeated passages went on: no, yes
    mixer: Mixer = field(default_factory=lambda: Mixer.new(GATES, INPUTS))

    def __getstate__(self) -> dict:
        return {"spelling": self.spelling, "after_votes": self.after_votes, "repeats": self.repeats, "mixer": self.mixer}

    @cached_property
    def after_votes(self) -> np.ndarray:
        return _rounded(_votes(self.after))


def earlier(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of some texts: the word before it, the latest place in its text that follows the same two words (or -1), and for how many words both have agreed."""
    n = np.arange(len(names))
    start = np.diff(text, prepend=-1) != 0
    before = np.where(start, U32(1), np.roll(names, 1))
    both = before * U32(0x165667B1) ^ np.where(start, U32(1), np.roll(before, 1))
    key = text.astype(np.uint64) << np.uint64(32) | both
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    place = np.full(len(names), -1)
    place[order[same + 1]] = order[same]
    goes_on = (place >= 0) & (np.roll(place, 1) + 1 == place) & (np.roll(place, 1) >= 0) & ~start
    return before, place, n - np.maximum.accumulate(np.where(goes_on, 0, n))


@dataclass
class Ballot:
    """What the predictors say of the bits of some words, one after another."""

    part: slice  # of the words
    first: np.ndarray  # bit of each word
    bits: np.ndarray
    votes: np.ndarray  # predictors x bits
    gate: np.ndarray
    places: np.ndarray  # in the table of words so far by the word before


def _ballots(codes: np.ndarray, text: np.ndarray, words: Lexicon, model: TextModel, learn: bool) -> Iterator[Ballot]:
    before, place, run = earlier(words.names[codes], text)
    for i in range(0, len(codes), WORDS_AT_ONCE):
        part = slice(i, i + WORDS_AT_ONCE)
        own, sizes = codes[part], words.sizes[codes[part]]
        first = sizes.cumsum() - sizes
        known = words.take(np.repeat(words.starts[own] - first, sizes) + np.arange(sizes.sum()))
        bits = known["bit"].copy()
        votes = np.empty((INPUTS, len(bits)), np.float32)
        places = _place(known["path"] + np.repeat(before[part] * U32(0x27D4EB2F), sizes), WORD_PLACES)
        np.multiply(known["letters"], UNIT, out=votes[0])
        np.multiply(known["usual"], UNIT, out=votes[1])
        if learn:
            votes[2] = _votes(_pairs(model.after, places))
        else:
            np.multiply(model.after_votes.take(places), UNIT, out=votes[2])
        votes[3], votes[4] = 0, 3 * UNIT
        gate = (votes[1] != 0) + 2 * (votes[2] != 0).astype(np.int64)
        again = np.flatnonzero(place[part] >= 0)
        if len(again):
            length = sizes[again]
            start = length.cumsum() - length
            number = np.arange(length.sum()) - np.repeat(start, length)
            here = np.repeat(first[again], length) + number
            guess = words.take(np.repeat(words.starts[codes[place[part][again]]], length) + number)["bit"]
            wrong = guess != bits[here]
            mistakes = wrong.cumsum() - wrong
            true = mistakes == np.repeat(mistakes[start], length)  # so far
            state = (np.repeat(np.minimum(run[part][again], RUNS - 1), length) * TRUE_BITS + np.minimum(number, TRUE_BITS - 1))[true]
            here, guess, wrong = here[true], guess[true], wrong[true]
            votes[3, here] = _votes(model.repeats).take(state) * np.where(guess, 1, -1)
            gate[here] += 4
            if learn:
                model.repeats += np.stack([np.bincount(state, w, len(model.repeats)) for w in (wrong, ~wrong)], axis=1)
        yield Ballot(part, first, bits, votes, gate, places)


def text_bits(codes: np.ndarray, text: np.ndarray, words: Lexicon, model: TextModel) -> np.ndarray:
    """How many bits each word of some texts needs, given the texts' words as numbers in ``words`` and the text that each is in."""
    needed = np.empty(len(codes))
    for b in _ballots(codes, text, words, model, learn=False):
        needed[b.part] = np.add.reduceat(model.mixer.cost(model.mixer.mix(b.votes, b.gate), b.bits, b.gate), b.first)
    return needed


def learn_texts(codes: np.ndarray, text: np.ndarray, words: Lexicon, model: TextModel) -> None:
    """Learn from some thousand words at a time, after the model has judged them."""
    for b in _ballots(codes, text, words, model, learn=True):
        model.mixer.learn(b.votes, model.mixer.mix(b.votes, b.gate), b.bits, b.gate)
        np.add.at(model.after.reshape(-1), 2 * b.places + b.bits, np.float32(1))


def _lexicon(words: list[bytes], codes: np.ndarray, styles: np.ndarray, model: SpellingModel, learn: bool = False) -> tuple[np.ndarray, Lexicon]:
    """The words that texts of each style use, and the texts' words as numbers among them."""
    codes = styles * len(words) + codes
    used = np.bincount(codes, minlength=1) > 0
    style, word = np.divmod(np.flatnonzero(used), len(words))
    return (used.cumsum() - 1)[codes], Lexicon([words[w] for w in word.tolist()], style, model, learn)


def _word_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words, and how often each occurs in texts of each style."""
    for batch in batches:
        for start in range(0, batch.num_rows, WORDS_AT_ONCE):
            words, *counts = batch.slice(start, WORDS_AT_ONCE).columns
            yield words.to_pylist(), np.stack([c.to_numpy() for c in counts])


def _blocks(values: np.ndarray, size: int = 1024) -> Iterator[pa.RecordBatch]:
    flat = values.astype(np.float32).ravel()
    rows = [(i, _packed(flat[i : i + size].view(np.int32))) for i in range(0, len(flat), size) if flat[i : i + size].any()]
    yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())], ["start", "part"])


def _added(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays that tasks have sent as blocks; only the sum, of one fixed size, reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(*(c.to_pylist() for c in batch.columns)):
                totals[start] = totals.get(start, 0) + _unpacked(part).view(np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())], ["start", "part"])

    total = np.zeros(int(np.prod(shape)), np.float32)
    for row in blocks.repartition("start").mapInArrow(add, "start long, part binary").collect():
        part = np.frombuffer(row.part, np.float32)
        total[row.start : row.start + len(part)] = part
    return total.reshape(shape)


def _learnt(mixer: Mixer, n: int) -> np.ndarray:
    """What a task's mixer has learnt from ``n`` words, so that sums over tasks make an average."""
    return np.concatenate([mixer.weights.ravel() * n, (mixer.outcomes - Mixer.new(*mixer.weights.shape).outcomes).ravel(), [n]])


def _average(learnt: np.ndarray, gates: int, inputs: int) -> Mixer:
    mixer = Mixer.new(gates, inputs)
    if learnt[-1]:
        mixer.weights = (learnt[: gates * inputs] / learnt[-1]).reshape(gates, inputs).astype(np.float32)
        mixer.outcomes += learnt[gates * inputs : -1].reshape(mixer.outcomes.shape)
    return mixer


def fit_spelling(words: DataFrame) -> SpellingModel:
    """Learn how words are spelt from all of them: a column ``word`` (binary), and counts by style.

    Pairs of letters are counted first, for the code, and then its bits.  At last each task corrects
    weights as it goes through its words, and the tasks' weights are averaged.
    """
    context, words = words.sparkSession.sparkContext, words.select("word", *STYLE_COUNTS)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65536)
        for part, counts in _word_lists(batches):
            text = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
            times = np.repeat(counts.sum(axis=0), np.fromiter(map(len, part), np.int64, len(part)) + 1)
            total += np.bincount(_letter_pairs(text), times, 65536)
        yield from _blocks(total)

    model = untrained()
    model.code = short_code(_added(words.mapInArrow(pairs, "start long, part binary"), (65536,)).astype(float))
    code = context.broadcast(model.code)  # of a fixed size, as all that follow

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = untrained()
        for part, counts in _word_lists(batches):
            spelt = count_bits(part, own.counts, code.value)
            for style, times in enumerate(counts):
                at = np.flatnonzero(times.take(spelt.word))
                places = _place(spelt.paths[at] + _style_mark(np.array(style)), WORD_PLACES)
                np.add.at(own.usual.reshape(-1), 2 * places + spelt.bits[at], times.take(spelt.word[at]).astype(np.float32))
        yield from _blocks(np.concatenate([own.counts.ravel(), own.usual.ravel()]))

    counts = _added(words.mapInArrow(count, "start long, part binary"), (model.counts.size + model.usual.size,))
    model.counts, model.usual = counts[: model.counts.size].reshape(model.counts.shape), counts[model.counts.size :].reshape(model.usual.shape)
    shared = context.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = copy(shared.value), 0
        own.mixer = Mixer.new(1, ORDERS + 1)
        for part, _ in _word_lists(batches):
            spell(part, own, learn=True)
            n += len(part)
        yield from _blocks(_learnt(own.mixer, n))

    size = len(_learnt(model.mixer, 0))
    model.mixer = _average(_added(words.mapInArrow(learn, "start long, part binary"), (size,)), *model.mixer.weights.shape)
    code.destroy()
    shared.destroy()
    return model


def learn_slice(texts: pa.Array, styles: np.ndarray, model: TextModel) -> int:
    """Learn from some texts, and return how many words they have; what it takes is freed before the next ones are read."""
    style, words, codes, lengths = _read(texts, styles)
    text = np.repeat(np.arange(len(lengths)), lengths)
    codes, lexicon = _lexicon(words.to_pylist(), codes, style[text], model.spelling, learn=True)
    learn_texts(codes, text, lexicon, model)
    return len(codes)


def fit_texts(docs: DataFrame, styles: np.ndarray, spelling: SpellingModel) -> TextModel:
    """Learn from all texts how words follow each other, how passages repeat, and how much each predictor counts.

    Each task judges its texts by what it has seen so far, then learns from them.  Counts are added up, weights averaged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spelling)  # of a fixed size

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TextModel(shared.value)
        n = sum(learn_slice(batch.column(2), styles, own) for batch in _slices(batches))
        yield from _blocks(np.concatenate([own.after.ravel(), (own.repeats - 1).ravel(), _learnt(own.mixer, n)]))

    model = TextModel(spelling)
    sizes = np.cumsum([model.after.size, model.repeats.size, len(_learnt(model.mixer, 0))])
    after, repeats, learnt, _ = np.split(_added(docs.where("learn").mapInArrow(learn, "start long, part binary"), (sizes[-1],)), sizes)
    model.after, model.repeats = after.reshape(model.after.shape), 1 + repeats.reshape(model.repeats.shape)
    model.mixer = _average(learnt, *model.mixer.weights.shape)
    shared.destroy()
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def _letters(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([letter_shares(t) for t in batch], dtype=object)


def letter_shares(text: bytes | None) -> np.ndarray:
    """How often each of 64 groups of bytes occurs in a text; small letters have a group each."""
    counts = np.bincount(np.frombuffer(text or b"", np.uint8) & 63, minlength=64)
    return np.sqrt(counts / max(1, counts.sum()))


def find_styles(docs: DataFrame, scratch: Scratch) -> np.ndarray:
    """Centres of groups of texts that use letters alike."""
    letters = scratch.keep(docs.where("learn").select(_letters(F.col("text").cast("binary")).alias("letters")), "letters").select(array_to_vector("letters").alias("features"))
    if letters.isEmpty():
        return np.zeros((1, 64))
    centres = np.array(KMeans(k=STYLES, seed=1, maxIter=10).fit(letters).clusterCenters())
    scratch.drop("letters")
    return centres


STYLE_COUNTS = [f"n{i}" for i in range(STYLES)]
CODED = pa.schema(
    {
        **{"batch": pa.int64(), "word": pa.binary(), "code": pa.int32(), **dict.fromkeys(STYLE_COUNTS, pa.int64())},
        **{"doc_id": pa.int64(), "learn": pa.bool_(), "style": pa.int32(), "codes": pa.binary()},
    }
)


def _packed(codes: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, which takes less room once compressed."""
    return codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _slices(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut where their texts (the third column) exceed ``size`` bytes; a text stays whole."""
    for batch in batches:
        parts = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def _read(texts: pa.Array, styles: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The style of each text, the distinct words, all texts' words as numbers among them, and how many each text has.

    The end of a text is an empty word.
    """
    letters = np.array([letter_shares(t.as_buffer()) for t in pc.fill_null(texts, "").cast(pa.binary())])
    style = (letters @ styles.T - (styles**2).sum(axis=1) / 2).argmax(axis=1)
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " "))
    lists = pc.ascii_split_whitespace(ended)
    words = pc.list_flatten(lists).dictionary_encode()
    return style, words.dictionary.cast(pa.binary()), words.indices.to_numpy().astype(np.int32), pc.list_value_length(lists).to_numpy()


def _coded(styles: np.ndarray):
    """For ``mapInArrow``: each slice of texts as rows of its distinct words, and a row per text with its words' numbers among them.

    Words are counted by the style of the texts to learn from.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(_slices(batches)):
            ids, learn, texts = batch.columns
            style, words, codes, lengths = _read(texts, styles)
            size, learnt = len(words), learn.to_numpy(zero_copy_only=False)
            place = np.repeat(np.where(learnt, style, STYLES), lengths) * size + codes
            counts = np.bincount(place, minlength=size * (STYLES + 1)).reshape(-1, size)
            parts = [_packed(codes[end - length : end]) for end, length in zip(lengths.cumsum(), lengths)]
            for rows, columns in (
                (size, {"word": words, "code": pa.array(np.arange(size), pa.int32()), **{c: pa.array(n, pa.int64()) for c, n in zip(STYLE_COUNTS, counts)}}),
                (len(parts), {"doc_id": ids, "learn": learn, "style": pa.array(style, pa.int32()), "codes": pa.array(parts, pa.binary())}),
            ):
                columns["batch"] = pa.array(np.full(rows, (TaskContext.get().partitionId() << 32) + i), pa.int64())
                yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in CODED], schema=CODED)

    return code


def _text_scores(shared: Broadcast, total: int, distinct: int):
    """For ``applyInArrow``: score each text of one batch, given the batch's words."""

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("code")
        n, parts = words["n"].to_numpy(), [_unpacked(c) for c in texts["codes"].to_pylist()]
        lengths, codes = np.array([len(p) for p in parts]), np.concatenate(parts)
        first, text = lengths.cumsum() - lengths, np.repeat(np.arange(len(parts)), lengths)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        columns = {
            "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((n > 0)[codes], first, dtype=np.int64), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base[codes], first), pa.float64()),
        }
        codes, lexicon = _lexicon(words["word"].to_pylist(), codes, texts["style"].to_numpy()[text], shared.value.spelling)
        # The style, which a text's own letters choose, is named first.
        columns["bits"] = pa.array(np.add.reduceat(text_bits(codes, text, lexicon, shared.value), first) + np.log2(STYLES), pa.float64())
        return pa.table({"doc_id": texts["doc_id"], "learn": texts["learn"], **columns}).select(SCORED)

    return score


SCORED = ["doc_id", "learn", "n_tokens", "n_known", "bits", "base_score"]


def score_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """How many bits the texts of ``docs`` (``doc_id``, ``learn``, ``text``) need, by a model of those to learn from.

    Texts are read with A-Z as a-z and words apart by ASCII white space; null counts as empty.
    Returns, for each row, ``doc_id``, ``learn``, ``n_tokens`` (words and an end), ``n_known`` (those
    met in training), ``bits``, and two figures for comparison: ``train_tokens`` and
    ``base_score``, the text's log10 probability by word counts alone, smoothed by 0.1.

    All texts to learn from are read in full, for the counts of words and for the predictors.  The
    predictors' tables have a fixed size; ``learn`` must not be null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "learn", "text")
    styles = find_styles(docs, scratch)
    counted = ", ".join(f"{c} long" for c in STYLE_COUNTS)
    coded = scratch.keep(docs.mapInArrow(_coded(styles), f"batch long, word binary, code int, {counted}, doc_id long, learn boolean, style int, codes binary"), "coded")
    places = coded.where("codes is null").select("batch", "word", "code", *STYLE_COUNTS)
    n = sum((F.col(c) for c in STYLE_COUNTS[1:]), F.col(STYLE_COUNTS[0]))
    vocabulary = scratch.keep(places.groupBy("word").agg(*[F.sum(c).alias(c) for c in STYLE_COUNTS]).withColumn("n", n), "vocabulary")
    model = fit_texts(docs, styles, fit_spelling(vocabulary.where("n > 0")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    values = places.select("batch", "word", "code").join(vocabulary.select("word", "n"), "word").select(F.col("batch").alias("words_of"), "word", "code", "n")
    texts = coded.where("codes is not null").select("batch", "doc_id", "learn", "style", "codes")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    scored = texts.groupBy("batch").cogroup(values.groupBy("words_of")).applyInArrow(
        _text_scores(shared, total, distinct), "doc_id long, learn boolean, n_tokens long, n_known long, bits double, base_score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
