"""What each of several filters removes from a corpus, alone, in every order, and by its Shapley value."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.scratch import Scratch

SYMBOLS = re.compile(rb"[#$%&*|]")
NOT_CAPITALS = re.compile(rb"[^A-Z]+")
#: Bytes of UTF-8 that don't begin a code point.
CONTINUATION = bytes(range(0x80, 0xC0))
#: A filter's letter stands for its bit in a mask: A is 1, B is 2, and so on.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLIC, COPY = (1 << i for i in range(5))
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: bytes) -> int:
    """Mask of the filters that a text fails by itself; words are what ASCII white space separates."""
    words = text.split()
    points = len(text) if text.isascii() else len(text.translate(None, CONTINUATION))
    return (
        SHORT * (len(words) < 100)
        | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
        | SHOUTING * (100 * len(NOT_CAPITALS.sub(b"", text)) > 10 * points)
        | SYMBOLIC * (SYMBOLS.search(text) is not None)
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts, texts = batch.columns
        texts = [t or b"" for t in texts.to_pylist()]
        masks = pa.array(map(text_failures, texts), pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([ids, parts, masks, digests], ["doc_id", "part", "mask", "digest"])


def filter_failures(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` (the filters it fails) of every document.

    A document fails the last filter if one with a smaller id has the same text.  Ids, not
    texts, are joined: each text's smallest id is one row, however many copies it has.  Rows
    that repeat the smallest id aren't copies; a document without an id is one if any with an
    id has its text.
    """
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary"))
    judged = scratch.keep(judged.mapInArrow(_judged, "doc_id long, part string, mask int, digest binary"), "judged")
    first = judged.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    same = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copy = F.when(F.col("first_digest").isNull(), COPY).otherwise(0)
    return judged.join(first, same, "left").select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def shapley_values(removed: list[int], players: int) -> list[Fraction]:
    """Each filter's Shapley value from what every coalition (a mask) removes.

    They are the least-squares fit of an additive model to all coalitions under the Shapley
    kernel's weights, constrained to add up to what all filters remove.  The normal equations,
    with a multiplier for the constraint, are solved in rationals, so the values are exact.
    """
    full = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 2) for _ in range(players + 1)]
    for mask in range(1, full):
        size = mask.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if mask >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[mask]
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][-1] = Fraction(removed[full])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows[:players]]


def _coalitions(failing: dict[int, int]) -> list[int]:
    """For every set of filters, how many documents at least one of them removes."""
    return [sum(n for mask, n in failing.items() if mask & coalition) for coalition in range(1 << len(FILTERS))]


def audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its documents counted by mask (at most 32 rows)."""
    all_docs, good, toxic = (_coalitions(dict(zip(rows["mask"], rows[c]))) for c in ("docs", "good", "toxic"))
    total, alone = int(rows["docs"].sum()), dict(zip(rows["mask"], rows["docs"]))
    shares = [value * factorial(len(FILTERS)) for value in shapley_values(all_docs, len(FILTERS))]
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = all_docs[after] - all_docs[before]
            lost = [counts[after] - counts[before] for counts in (good, toxic)]
            name = "".join(FILTERS[f] for f in order)
            steps.append((rows["part"].iloc[0], name, step, total - all_docs[after], removed, all_docs[1 << i] - removed, alone.get(1 << i, 0), *lost, int(shares[i])))
            before = after
    return pd.DataFrame(steps, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """How five filters interact on documents (``doc_id``, ``lang``, ``text``), for each language.

    The filters remove texts that are short (A), repeat their words (B), are written in capitals
    (C), hold symbols (D) or are copies (E).  For each of their 120 orders and each step, the
    result tells what the step's filter removes, what it would have removed (``redundant``), what
    only it finds, and how many documents with ``quality`` or ``toxic`` 1 in ``labels`` go.
    ``shapley`` is the filter's removals summed over all orders.

    Null texts count as empty and null languages as an empty one.  Labels of documents that
    aren't there count for nothing; a repeated label counts once.  No documents give no rows.
    """
    failures = filter_failures(docs, scratch)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    counted = failures.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    )
    return counted.groupBy("part").applyInPandas(audit_part, STEPS)
