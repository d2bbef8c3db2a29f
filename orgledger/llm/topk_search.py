"""Exact top-k search by inner product over weighted terms, with MaxScore."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1024
ROWS_PER_SHARD = 4096
#: More shards than this share tasks, as Spark's driver keeps track of every task.
MOST_TASKS = 20_000

PAIR = "block int, query_ids binary, query_weights binary, row_ids binary, row_weights binary"
HITS = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """Integer weights ``floor(scale * x)``; null if the vector or a component is unusable."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


class Shard:
    """Some rows as postings: for each term the rows that hold it, and their weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights  # one line of weights per term
        self.postings = [np.flatnonzero(line) for line in weights]
        absent = [len(p) < len(ids) for p in self.postings]
        self.most = np.array([max(line.max(initial=0), 0) if a else line.max() for line, a in zip(weights, absent)], dtype=np.int64)
        self.least = np.array([min(line.min(initial=0), 0) if a else line.min() for line, a in zip(weights, absent)], dtype=np.int64)

    def best(self, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows that reach ``floor``; ties to smaller ids.

        Terms go by falling bound, the most they can add to a score.  They are essential as
        long as the bounds from there on reach the floor: a row without any essential term
        can't.  Only essential postings are traversed.  The other terms are looked up for
        rows whose score so far, with the bounds still open, reaches the floor.
        """
        terms = min(len(query), len(self.weights))
        query = query[:terms]
        bounds = np.maximum(np.maximum(query * self.most[:terms], query * self.least[:terms]), 0)
        order = np.argsort(-bounds, kind="stable")
        open_bounds = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        essential = int(np.count_nonzero(open_bounds[:-1] >= floor))
        scores = np.zeros(len(self.ids), dtype=np.int64)
        found = np.full(len(self.ids), floor <= 0)  # a row without any term scores 0
        for t in order[:essential]:
            rows = self.postings[t]
            if len(rows) == len(scores):
                scores += query[t] * self.weights[t]
                found[:] = True
            else:
                scores[rows] += query[t] * self.weights[t][rows]
                found[rows] = True
        rows = np.flatnonzero(found)
        for j in range(essential, terms):
            rows = rows[scores[rows] + open_bounds[j] >= floor]
            scores[rows] += query[order[j]] * self.weights[order[j]][rows]
        rows = rows[scores[rows] >= floor]
        if len(rows) > k:  # keep all ties with the k-th score, then rank
            rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]
        return self.ids[rows], scores[rows]


def _packed(rows: pd.DataFrame) -> tuple[bytes, bytes]:
    """Ids and weights (a line per term) of one group; of rows that share an id the largest."""
    rows = rows.assign(weights=rows["weights"].map(tuple)).sort_values(["id", "weights"]).drop_duplicates("id", keep="last")
    weights = np.zeros((max(map(len, rows["weights"])), len(rows)), dtype="<i8")
    for i, line in enumerate(rows["weights"]):
        weights[: len(line), i] = line
    return rows["id"].to_numpy("<i8").tobytes(), weights.tobytes()


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    ids, weights = _packed(rows)
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "query_ids": [ids], "query_weights": [weights]})


def _pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
    ids, weights = _packed(rows)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "row_ids": [ids], "row_weights": [weights]})


def _unpack(ids: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(weights, "<i8").reshape(-1, len(ids))


def search_pairs(k: int):
    """For ``mapInPandas``: the best rows of each shard for each query of a block.

    A score that ``k`` rows of an earlier shard reached is the floor for later ones.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for pair in batch.itertuples():
                query_ids, queries = _unpack(pair.query_ids, pair.query_weights)
                shard = Shard(*_unpack(pair.row_ids, pair.row_weights))
                floor = floors.setdefault(pair.block, np.full(len(query_ids), -np.inf))
                hits = []
                for i, query_id in enumerate(query_ids):
                    ids, scores = shard.best(queries[:, i], k + 1, floor[i])
                    others = ids != query_id
                    ids, scores = ids[others][:k], scores[others][:k]
                    if len(ids) == k:
                        floor[i] = max(floor[i], scores[-1])
                    hits.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
                yield pd.concat(hits)

    return search


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``,
    ``vec_id``, ``score``; fewer if there are fewer.

    Both inputs have the columns ``id`` (long) and ``weights`` (array of long, one per term; 0
    and beyond the end: the row lacks the term).  Ties go to the smaller id, and no row is a
    result for its own id.  Rows with a null id, null weights or a null among them take no
    part; of several rows with one id the one with the largest weights counts.  Scores must
    fit in 64 bits.  An empty input gives an empty result.

    Every shard of rows meets every block of queries once.  Both have a fixed size, so a task
    holds one pair of them however large the inputs are.  The blocks are sent to the shards, which
    have a task each; shards send on at most ``k`` rows for each query, and these are merged.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("id", "weights").where(F.col("id").isNotNull() & ~F.exists("weights", lambda x: x.isNull()))

    def part(size: int, n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // size)))).cast("int")

    rows, queries = usable(rows), usable(queries)
    n_queries, n_rows = queries.count(), rows.count()
    n_shards = max(1, -(-n_rows // ROWS_PER_SHARD))
    blocks = queries.withColumn("block", part(QUERIES_PER_BLOCK, n_queries)).groupBy("block").applyInPandas(_pack_queries, "block int, query_ids binary, query_weights binary")
    shards = rows.withColumn("shard", part(ROWS_PER_SHARD, n_rows)).groupBy("shard").applyInPandas(_pack_shard, "shard int, row_ids binary, row_weights binary")
    sent = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    # Spark takes what is sent to be as small as the blocks; the merge join keeps it from collecting all of it on the driver for a broadcast.
    pairs = sent.hint("merge").join(shards.repartition(min(n_shards, MOST_TASKS), "shard"), "shard")
    hits = pairs.select(*[c.split()[0] for c in PAIR.split(", ")]).mapInPandas(search_pairs(k), HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
