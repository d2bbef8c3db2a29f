"""Variants against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from orgledger.llm.spelling_variants import count_words, group_variants

from .conftest import table


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def by_all_pairs(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    forms = {w: v for w, v in best.items() if v and counts[v] >= 10 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, counts[w], len(near[w]), counts.get(forms.get(w))))
    return rows


def test_equals_comparing_all_pairs(spark, scratch):
    draw = random.Random(5)
    counts = {"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 400, "aaaaaaaaaa": 5000, "abababab": 3, "ababababa": 3, "x" * 300: 2, "x" * 301: 20}
    for _ in range(700):
        word = "".join(draw.choice(("tion", "the", "an", "er", "é", "ß", "que", "a")) for _ in range(draw.randrange(3, 6))).ljust(7, "n")
        counts[word] = draw.choice((2, 3, 40, 500, 500, 100_000))
        cut = draw.randrange(len(word) + 1)
        variant = word[:cut] + draw.choice(("", "t", "à")) + word[cut + draw.randrange(2) :]
        if len(variant) >= 7:
            counts.setdefault(variant, draw.choice((2, 50)))
    words = table(spark, "word string, n long", list(counts.items()), near="x", gram="x", root="x")
    assert {tuple(r) for r in group_variants(words, scratch).collect()} == by_all_pairs(counts)


def test_counts_runs_of_letters_with_capitals_as_small(spark):
    docs = table(spark, "text string", [(None,), ("",), ("Letters, LETTERS\nletters1letters a×b÷cdefgh ÉTAGÈRES Étagères short",), ("z" * 100_000,), ("Letters",)], word="x", n="x")
    assert {tuple(r) for r in count_words(docs, held=2).collect()} == {("letters", 5), ("a×b÷cdefgh", 1), ("ÉtagÈres", 1), ("Étagères", 1), ("z" * 100_000, 1)}


def test_no_words(spark, scratch):
    assert group_variants(count_words(table(spark, "text string", [(None,)])), scratch).collect() == []
