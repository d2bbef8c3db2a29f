import random
from collections import defaultdict

import pytest

from orgledger.llm.mixing import mix_sources

from .conftest import table


def poured(sizes: dict, weights=(5, 2, 1), share=1.5, epochs=2) -> dict:
    """Targets found by sharing out again and again what is above the caps."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        level = left / (sum(w for s, w in weight.items() if s not in full) or 1)
        over = [s for s in weight if s not in full and weight[s] * level > epochs * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in weight if s not in full}
        for s in over:
            full[s] = epochs * sizes[s]
            left -= full[s]


def mixed(spark, scratch, rows):
    docs = table(spark, "doc_id long, source string, text string", rows, size="old", target="old", cut="old", whole="old")
    return mix_sources(docs, scratch).collect()


def test_targets_and_taken_words(spark, scratch):
    rng = random.Random(6)
    names = ["a", "B", "é", "", None, "c", "tiny", "hot"]
    rows = [(i, rng.choice(names + ["hot"] * 4), "w " * int(rng.lognormvariate(4, 1))) for i in range(900)]
    rows += [(1000, "tiny", None), (1001, "empty", ""), (1002, "empty", " \n"), (1003, "long", "é\x85\x1f x\t" * 50_000), (5, "hot", "w w"), (5, "hot", "w w"), (None, "c", "a b")]
    got = mixed(spark, scratch, rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r["taken"]
        targets[r.source] = r["target"]
    assert len(got) == len(rows) and next(r["size"] for r in got if r.doc_id == 1003) == 100_000
    assert targets == pytest.approx(poured(sizes))
    assert all(r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)


def test_reruns_agree_and_partitions_do_not_matter(spark, scratch):
    from orgledger.llm.scratch import Scratch

    rows = [(i, f"s{i % 4}", "w " * (i % 50)) for i in range(300)]
    a, b = ({(r.doc_id, r["taken"]) for r in mixed(spark, Scratch(spark, "test"), x)} for x in (rows, rows[::-1]))
    assert a == b


def test_no_documents_and_no_words(spark, scratch):
    from orgledger.llm.scratch import Scratch

    assert mixed(spark, scratch, []) == []
    assert [r["taken"] for r in mixed(spark, Scratch(spark, "test"), [(1, "a", None), (2, None, "")])] == [0, 0]
