import numpy as np

from orgledger.llm import topk_search
from orgledger.llm.topk_search import quantised, top_k
from tests.plan_text import broadcasts_exploded_rows


def brute_force(rows: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(rows[q], w)), i) for i, w in rows.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def found(spark, rows: list[tuple], queries: list[int], k: int = 5) -> list[tuple]:
    df = spark.createDataFrame([(*r, 0) for r in rows], "id long, weights array<long>, score int")
    return sorted(map(tuple, top_k(df, df.where(df.id.isin(queries)), k).collect()))


def test_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROWS_PER_SHARD", 30)
    monkeypatch.setattr(topk_search, "QUERIES_PER_BLOCK", 5)
    rng = np.random.default_rng(1)
    sparse = rng.integers(-9, 10, (240, 12)) * (rng.random((240, 12)) < 0.3)
    for weights in (rng.integers(-200, 200, (240, 12)), sparse, np.abs(sparse), -np.abs(sparse)):
        rows = {i: w.tolist() for i, w in enumerate(weights)}
        queries = list(range(0, 240, 20))
        assert found(spark, list(rows.items()), queries) == brute_force(rows, queries, 5)


def test_ties_few_rows_and_odd_vectors(spark):
    rows = [(3, [1, 1]), (1, [1, 1]), (2, [1, 1]), (2, [1, 1]), (4, []), (5, None), (None, [9, 9]), (6, [1, None]), (7, [-5])]
    usable = {3: [1, 1], 1: [1, 1], 2: [1, 1], 4: [], 7: [-5]}
    assert found(spark, rows, [1, 4], k=5) == brute_force(usable, [1, 4], 5)
    assert found(spark, rows, [1], k=1) == [(1, 1, 2, 2)]
    assert found(spark, [], []) == []


def test_quantised_rounds_down_and_drops_unusable(spark):
    rows = [([0.5, -0.001],), ([],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(quantised(df.v)).collect()] == [[128, -1], [], None, None, None, None]


def test_blocks_sent_to_every_shard_are_not_collected_for_a_broadcast(spark):
    rows = spark.range(100).selectExpr("id", "array(id, -id) weights")
    assert not broadcasts_exploded_rows(top_k(rows, rows.where("id % 50 = 0")))
