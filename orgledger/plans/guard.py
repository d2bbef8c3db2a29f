"""The history job with a guard against broken-off extracts.

An extract that lacks most of the keys would close their versions, and the next complete one
would open them all anew.  The guarded job refuses such a run before it touches a history.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.plans.history import apply_step, rows_of_run
from orgledger.sources.store import HistoryStore

ACCOUNT = "entity string, run_micros bigint, refused boolean, open_before bigint, missing bigint, inserted bigint, closed bigint, open_after bigint"


def apply_guarded(store: HistoryStore, rows: DataFrame, micros: int, most_missing: float = 0.5, key: str = "id") -> tuple[bool, int, int, int, int, int]:
    """Apply one run unless it has no rows or lacks more than ``most_missing`` of the open keys.

    Returns whether it was refused, and the open versions before, those whose key is missing, the
    versions opened and closed, and the open versions after.
    """
    before = missing = 0
    open_versions = store.read_open()
    if open_versions is not None:
        delivered = rows.select(key).distinct().withColumn("_delivered", F.lit(1)).hint("merge")  # as many as open versions: none to broadcast
        before, missing = open_versions.select(key).join(delivered, key, "left").agg(F.count(F.lit(1)), F.count_if(F.col("_delivered").isNull())).first()
    if missing > most_missing * before or rows.isEmpty():
        return True, before, missing, 0, 0, before
    apply_step(store, rows, micros, key)
    after, closed = store.latest_counts()
    return False, before, missing, after - before + closed, closed, after


def guarded_run(spark: SparkSession, extracts: dict[str, DataFrame], runs: dict[str, list[int]], root: str) -> DataFrame:
    """Apply each entity's ``runs`` (microseconds, increasing) to its history under ``root``, with the guard.

    ``runs`` tells which runs are due, so that one which didn't arrive at all is refused too.  A
    refused run leaves the history as it was, and the next one continues from there.  Runs up to
    the history's newest are skipped, so a stopped job can be repeated.  Returns one row per
    entity and run applied or refused.
    """

    def apply_all(entity: str) -> list[tuple]:
        store = HistoryStore(spark, f"{root}/history/{entity}")
        done = store.latest_run_micros() or 0
        return [(entity, m, *apply_guarded(store, rows_of_run(extracts[entity], m), m)) for m in runs[entity] if m > done]

    with ThreadPoolExecutor(max_workers=len(extracts)) as pool:
        account = [row for rows in pool.map(apply_all, extracts) for row in rows]
    result = spark.createDataFrame(account, ACCOUNT)
    return result.select("entity", F.timestamp_micros("run_micros").alias("extracted_at"), *result.columns[2:])
