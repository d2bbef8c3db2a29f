"""The audit against a run of every order, filter by filter."""

import random
from itertools import permutations

from orgledger.llm.filter_audit import audit_filters

from .conftest import table


def fails(docs, i):
    """The filters' letters that document ``i`` fails, straight from their definitions."""
    doc_id, _, text = docs[i]
    text = text or ""
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    return {
        letter
        for letter, failed in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(d is not None and (doc_id is None or d < doc_id) and (t or "") == text for d, _, t in docs),
        }.items()
        if failed
    }


def step_by_step(docs, labels):
    failed = [fails(docs, i) for i in range(len(docs))]
    expected = {}
    for part in {d[1] or "" for d in docs}:
        mine = [i for i, d in enumerate(docs) if (d[1] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                shapley[letter] += len(gone)
                redundant = sum(letter in failed[i] for i in mine) - len(gone)
                lost = [sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failed[i] == {letter} for i in mine), *lost]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return expected


def test_equals_running_every_order(spark, scratch):
    draw = random.Random(3)
    texts = [None, "", "é" * 9 + "AB", "É" * 30 + "ABC", "a\n" * 200]
    for _ in range(60):
        words = [f"w{draw.randrange(draw.choice((60, 2000)))}" for _ in range(draw.choice((20, 99, 100, 300)))]
        texts.append(" ".join(words).upper() if draw.random() < 0.3 else " ".join(words) + draw.choice(("", "", " #")))
    docs = [(i, draw.choice(("en", "de", None)), draw.choice(texts)) for i in range(200)] + [(None, "en", texts[7]), (None, "fr", "only here"), (0, "en", "other text")]
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i in range(0, 150)}
    rows = [(i, *marks) for i, marks in labels.items()] + [(5, *labels[5]), (999, 1, 1), (None, 1, 1), (180, None, None)]
    found = audit_filters(
        table(spark, "doc_id long, lang string, text string", docs, part="x", mask="x", digest="x"), table(spark, "doc_id long, quality int, toxic int", rows), scratch
    )
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found.collect()} == step_by_step(docs, labels)


def test_no_documents(spark, scratch):
    docs, labels = table(spark, "doc_id long, lang string, text string", []), table(spark, "doc_id long, quality int, toxic int", [])
    assert audit_filters(docs, labels, scratch).collect() == []
