"""Team history maintained from a stream of extract runs, each applied once it is complete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.plans.history import apply_step, run_micros, rows_of_run
from orgledger.session import scratch_folder
from orgledger.sources.store import HistoryStore
from orgledger.sources.tables import RUN_COL, table_path
from orgledger.streaming.common import file_stream, run_to_end


def stream_history(
    spark: SparkSession,
    source: str,
    root: str,
    key: str = "id",
    max_files: int | None = None,
    delivered: Callable[[int], bool] = lambda micros: True,
) -> DataFrame | None:
    """Apply the runs of the stream to the history in ``root``/history, in time order.

    A run may arrive in many files and batches.  Its rows are landed first, and it is applied
    once a later run has begun, since runs arrive one after the other.  The newest run is
    applied when all input there is has been read and ``delivered`` says that it is complete
    (by run time in microseconds; a source that uploads a run in pieces looks for its marker
    there).  Rows for a run that was applied already fail the job: they came too late.

    A batch that is repeated after a failure replaces its own landed rows, and runs at or
    before the newest committed history aren't applied again, so a restart resumes after the
    last applied run.  Returns None if no run was complete yet.
    """
    store = HistoryStore(spark, f"{root}/history")
    landing = f"{root}/landing"
    fs = store.store._fs
    path = store.store._Path

    def apply_landed(newest: bool) -> None:
        if not fs.exists(path(landing)):
            return
        landed = spark.read.parquet(landing).drop("batch")
        done = store.latest_run_micros()
        waiting = [m for m in run_micros(landed) if done is None or m > done]
        if waiting and not (newest and delivered(waiting[-1])):
            waiting.pop()
        for micros in waiting:
            apply_step(store, rows_of_run(landed, micros), micros, key)

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{landing}/batch={batch_id}"
        if not fs.exists(path(folder, "_SUCCESS")):
            done = store.latest_run_micros()
            if done is not None and not batch.where(F.unix_micros(RUN_COL) <= done).isEmpty():
                raise ValueError("rows arrived for a run that was applied already")
            batch.write.mode("overwrite").parquet(folder)
        apply_landed(newest=False)

    run_to_end(file_stream(spark, source, max_files).writeStream.foreachBatch(land), f"{root}/checkpoint")
    apply_landed(newest=True)
    return store.read_history()


def build_stream_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team history maintained from a stream of complete extract runs."""
    history = stream_history(spark, table_path(source_dir, "team_extract") + "*", scratch_folder(spark, "stream-history"))
    return history.select("id", "version_id", "valid_from", "valid_to")
