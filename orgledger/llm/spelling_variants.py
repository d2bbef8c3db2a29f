"""Spelling variants: words one edit apart, found through grams of variable length.

A word is read as ``^word$`` and has one gram at each place: the shortest piece from there that
few words share, or the longest allowed.  One edit changes no more grams than cover one letter
(the word's *bound*), so two words one edit apart share all others.  It is enough to merge the
lists of each word's rarest grams, one more than its bound: at least one list holds both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.scratch import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST_GRAM = 2
LONGEST_GRAM = 6


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, held: int = 500_000) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``shortest`` letters occurs, with A-Z as a-z.

    A task counts its texts in a table that it passes on and empties at ``held`` words.  Null
    texts have no words.
    """
    run = re.compile(LETTERS + "{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(run.findall((value.as_py() or b"").lower().decode()))
                if len(counts) >= held:
                    yield _rows(counts)
                    counts.clear()
        yield _rows(counts)

    return docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def frequent_grams(words: DataFrame, above: int = 20, most: int = 200_000) -> dict[str, int]:
    """The dictionary: grams that occur more than ``above`` times in distinct words, with their counts.

    At most ``most`` grams are kept, the most frequent ones, which bounds what tasks hold; a gram
    that is left out only makes for longer lists.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                word = f"^{word}$"
                for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                    counts.update([word[i : i + size] for i in range(len(word) - size + 1)])
            if len(counts) >= 500_000:
                yield _rows(counts)
                counts.clear()
        yield _rows(counts)

    totals = words.select("word").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > above)
    return {r.word: r.n for r in totals.orderBy(F.desc("n"), "word").limit(most).collect()}


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """Grams of a word and their places: the rarest, one more than an edit can change."""
    word = f"^{word}$"
    grams, covering = [], [0] * (len(word) + 1)
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < LONGEST_GRAM and word[start:end] in frequent:
            end += 1
        gram = word[start:end]
        grams.append((frequent.get(gram, 0), gram, start))
        covering[start] += 1
        covering[end] -= 1
    bound = max(accumulate(covering))
    grams.sort()
    last = grams[min(bound, len(grams) - 1)][:2]  # a gram that occurs again counts as a whole
    return [(gram, start) for count, gram, start in grams if (count, gram) <= last]


def _with_grams(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """One row per word and gram to merge by, with a mask of the letters that occur an odd number of times."""
    dictionary = words.sparkSession.sparkContext.broadcast(frequent)  # bounded by frequent_grams

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                odd = 0
                for letter in word:
                    odd ^= 1 << ord(letter) % 63
                rows += [(gram, start, len(word), word, n, odd) for gram, start in rarest_grams(word, dictionary.value)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [[]] * 6, ["gram", "start", "length", "word", "n", "odd"])

    return words.select("word", "n").mapInArrow(decompose, "gram string, start long, length long, word string, n long, odd long")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: every pair of words that one inserted, deleted or replaced letter tells apart, both ways.

    Grams meet at the same place of words of one length, or at the same or the next place of a
    word that is one letter longer.  Masks of letters rule out most pairs before the full check.
    """
    grams = scratch.keep(_with_grams(words, frequent_grams(words)), "grams")
    places = F.array(*[F.struct(F.lit(longer).cast("long").alias("longer"), F.lit(shift).cast("long").alias("shift")) for longer, shift in ((0, 0), (1, 0), (1, 1))])
    others = grams.withColumn("at", F.explode(places)).select(
        F.xxhash64("gram", F.col("start") - F.col("at.shift"), F.col("length") - F.col("at.longer")).alias("key"),
        (F.col("at.longer") == 1).alias("longer"),
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
        F.col("odd").alias("near_odd"),
    )
    alike = F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2
    once = F.col("longer") | (F.col("word") < F.col("near"))
    lists = grams.select(F.xxhash64("gram", "start", "length").alias("key"), "word", "n", "odd")
    candidates = lists.join(others, "key").where(once & alike)
    pairs = candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    pairs = scratch.keep(pairs, "pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame, links: int, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``: where the forms of each word end, after at most ``links`` of them.

    Each step doubles how far a word sees.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, links - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = scratch.keep(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def group_variants(words: DataFrame, scratch: Scratch, ratio: int = 10) -> DataFrame:
    """Each word (``word``, ``n``) with the common word that it is likely a variant of.

    Words are distinct, not null and have at least as many letters as the longest gram.  A word's ``form`` is the most
    frequent word one edit away (of equals, the first in code-point order) if that is ``ratio``
    times as frequent, else null.  ``root`` is where following forms ends, the word itself if it
    has none.  ``n_near`` counts all words one edit away, ``form_n`` is how often the form occurs.
    """
    words = scratch.keep(words.select("word", F.col("n").cast("long")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words, scratch).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.minus_n") >= ratio * F.col("n"), -F.col("best.minus_n")))
    found = scratch.keep(
        found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "forms"
    )
    links, most = 0, found.agg(F.max("form_n")).first()[0] or 0
    while most >= ratio:
        links, most = links + 1, most // ratio
    roots = _roots(found.where("form is not null"), links, scratch)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
