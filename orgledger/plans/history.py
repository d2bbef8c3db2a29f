"""Type-2 history of the directory, applied run by run from full extracts.

Runs are the distinct ``extracted_at`` values, applied in increasing order.  A first load takes
all runs there are in one step.  From then on, each run is committed to a :class:`HistoryStore` (its open versions plus the versions it closed) and
the next run starts from what is stored, so lineage never grows across runs and a
restarted job resumes after the newest complete commit.  The run list is small (one delivery per
week), which keeps the driver-side loop over runs bounded; all row work is Spark's.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgledger.functions.time import utc_timestamp
from orgledger.operators.scd2 import VERSION_COLS, apply_run, apply_run_parts, initial_load, load_runs, run_instant, valid_at
from orgledger.session import scratch_folder
from orgledger.sources.store import HistoryStore, VersionedStore
from orgledger.sources.tables import RUN_COL, read_table

ENTITY_TABLES = {
    "team": "team_extract",
    "area": "area_extract",
    "person": "person_extract",
    "cluster": "cluster_extract",
}
AS_OF_INSTANT = dt.datetime(2024, 9, 25, 12, 0, 0, tzinfo=dt.timezone.utc)


def run_micros(extract: DataFrame, run_col: str = RUN_COL) -> list[int]:
    """Distinct run times as microseconds since the epoch, increasing (a short list)."""
    rows = extract.select(F.unix_micros(run_col).alias("m")).distinct().orderBy("m").collect()
    return [r[0] for r in rows if r[0] is not None]


def rows_of_run(extract: DataFrame, micros: int, run_col: str = RUN_COL) -> DataFrame:
    """Rows of one run; the comparison is on the column itself so it reaches the scan."""
    return extract.where(F.col(run_col) == run_instant(micros))


def apply_step(store: HistoryStore, rows: DataFrame, micros: int, key: str = "id", modified: str = "modified"):
    """Apply one run's rows to the newest commit of ``store`` and commit the result.

    Returns the run's changes (None for the first run, which only opens versions).
    """
    open_versions = store.read_open()
    if open_versions is None:
        first = initial_load(rows, key, modified)
        store.commit(first, first.limit(0), micros)
        return None
    known = open_versions.select("version_id")
    closed = store.read_closed()
    if closed is not None:
        known = known.unionByName(closed.select("version_id"))
    new_open, newly_closed, changes = apply_run_parts(
        open_versions, known, rows, run_instant(micros), key, modified
    )
    store.commit(new_open, newly_closed, micros)
    return changes


def first_load(extract: DataFrame, store: HistoryStore, runs: list[int], key: str = "id", modified: str = "modified") -> None:
    """Commit the history after all of ``runs`` to an empty store, from one pass over their rows."""
    rows = extract.where(F.col(RUN_COL).between(run_instant(runs[0]), run_instant(runs[-1])))
    store.replace(load_runs(rows, runs, RUN_COL, key, modified), runs[-1])


def apply_runs(
    extract: DataFrame,
    store: HistoryStore,
    runs: list[int],
    key: str = "id",
    modified: str = "modified",
) -> DataFrame | None:
    """Apply ``runs`` (micros, increasing) on top of the newest complete commit in ``store``.

    An empty store gets all of them at once, so they must be every run from the first to the last.
    Runs at or before the stored commit's run are skipped, so repeating a finished job
    changes nothing.  Returns the history after the last run.
    """
    done = store.latest_run_micros()
    if done is None and runs:
        first_load(extract, store, runs, key, modified)
        done = runs[-1]
    for micros in runs:
        if micros <= done:
            continue
        apply_step(store, rows_of_run(extract, micros), micros, key, modified)
    return store.read_history()


def build_entity_history(spark: SparkSession, extract: DataFrame, root: str, key: str = "id") -> DataFrame:
    return apply_runs(extract, HistoryStore(spark, root), run_micros(extract), key)


def _history_query(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    extract = read_table(spark, source_dir, table)
    history = build_entity_history(spark, extract, scratch_folder(spark, f"history-{table}"))
    return history.select(*extract.columns, *VERSION_COLS)


def build_history_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of teams, applied run by run."""
    return _history_query(spark, source_dir, "team_extract")


def build_history_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of product areas, applied run by run."""
    return _history_query(spark, source_dir, "area_extract")


def build_history_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of persons keyed on the directory id, applied run by run."""
    return _history_query(spark, source_dir, "person_extract")


def build_history_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of clusters, applied run by run."""
    return _history_query(spark, source_dir, "cluster_extract")


def build_history_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One open version per team of the earliest run."""
    extract = read_table(spark, source_dir, "team_extract")
    first = extract.where(F.col(RUN_COL) == extract.select(F.min(RUN_COL)).scalar())
    cols = ["id", "name", "status", "team_type", "area_id", "members", "modified", RUN_COL]
    return initial_load(first).select(*cols, *VERSION_COLS)


def latest_run_changes(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Changes the latest run makes to the history of all earlier runs."""
    runs = run_micros(extract)
    store = HistoryStore(spark, root)
    earlier = apply_runs(extract, store, runs[:-1])
    latest = runs[-1]
    if earlier is None:
        history = initial_load(rows_of_run(extract, latest))
        return history.select(
            "id", "version_id", F.lit("insert").alias("action"), "valid_from", "valid_to"
        )
    _, changes = apply_run(earlier, rows_of_run(extract, latest), run_instant(latest))
    return changes


def build_history_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions the latest team run opens or closes by newer modification times."""
    extract = read_table(spark, source_dir, "team_extract")
    changes = latest_run_changes(spark, extract, scratch_folder(spark, "history-changes"))
    return changes.where(F.col("action").isin("insert", "close")).select(
        "id", "version_id", "action", "valid_from", "valid_to"
    )


def build_history_invalidate_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open team versions the latest run closes because their id left the extract."""
    extract = read_table(spark, source_dir, "team_extract")
    changes = latest_run_changes(spark, extract, scratch_folder(spark, "history-deletes"))
    return changes.where(F.col("action") == "delete").select("id", "version_id", "valid_from", "valid_to")


def build_history_as_of(spark: SparkSession, source_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Team versions valid at a given instant."""
    history = build_history_teams(spark, source_dir)
    return valid_at(history, F.lit(instant).cast("timestamp")).select(
        "id", "name", "status", "area_id", "version_id", "valid_from", "valid_to"
    )


def build_history_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open versions of the person history."""
    history = build_history_persons(spark, source_dir)
    return history.where(F.col("valid_to").isNull()).select(
        "id", "person_key", "name", "start_date", "resource_type", "version_id", "valid_from"
    )


def rerun_latest(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Apply the latest run again on top of the newest complete history, as a restarted
    job does; re-applying a run opens and closes nothing."""
    store = HistoryStore(spark, root)
    latest = run_micros(extract)[-1]
    apply_step(store, rows_of_run(extract, latest), latest)
    return store.read_history()


def validation_reasons(rows: DataFrame, key: str = "id", modified: str = "modified", run_col: str = RUN_COL) -> DataFrame:
    """Distinct rows of each run with ``reason``: the first rule a row breaks, else NULL.

    Rules: ``null_id``; ``duplicate_id`` (another, different row of the run has the same
    id); ``null_modified``; ``bad_modified`` (not readable as a timestamp).  Rows without
    an id skip the per-id window, so they can never pile up in one partition.
    """
    distinct = rows.distinct()
    keyed = distinct.where(F.col(key).isNotNull()).withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy(run_col, key))
    )
    unkeyed = distinct.where(F.col(key).isNull()).withColumn("_copies", F.lit(0).cast("bigint"))
    flagged = keyed.unionByName(unkeyed)
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_id"))
        .when(F.col("_copies") > 1, F.lit("duplicate_id"))
        .when(F.col(modified).isNull(), F.lit("null_modified"))
        .when(utc_timestamp(modified, safe=True).isNull(), F.lit("bad_modified"))
    )
    return flagged.withColumn("reason", reason).drop("_copies")


def quarantine_rows(rows: DataFrame, store: VersionedStore, run_time: int | None = None, key: str = "id") -> DataFrame:
    """Write the distinct rows that break a rule to ``store``, with their ``reason``; returns them.

    An extract without any row fails: applied, it would close every open version.
    """
    if rows.isEmpty():
        raise ValueError("the extract has no rows")
    return store.commit(validation_reasons(rows, key).where(F.col("reason").isNotNull()), run_time)


def build_validate_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team extract rows breaking the key and timestamp rules, with the first rule broken."""
    store = VersionedStore(spark, scratch_folder(spark, "quarantine"))
    return quarantine_rows(read_table(spark, source_dir, "team_extract"), store).select("id", RUN_COL, "modified", "reason")


class SnapshotJob:
    """The scheduled history job over the four directory extracts.

    The job's first run loads all extract runs into the histories at once.  Later, it applies run
    by run: an empty extract is rejected (the history is left alone instead of closing every
    key), and each applied run is committed as a new version of the history.

    Rows that break the key and timestamp rules are written to the entity's quarantine, run by
    run.  Those with a NULL, unreadable or conflicting modification time still count as present,
    so their keys stay open.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.stores = {e: HistoryStore(spark, f"{self.root}/history/{e}") for e in ENTITY_TABLES}
        self.quarantine = {e: VersionedStore(spark, f"{self.root}/quarantine/{e}") for e in ENTITY_TABLES}
        self.report: list[tuple[str, int, str]] = []

    def _apply(self, entity: str, extract: DataFrame, micros: int, present: set[int]) -> None:
        store = self.stores[entity]
        done = store.latest_run_micros()
        if done is not None and micros <= done:
            self.report.append((entity, micros, "skipped"))
            return
        if micros not in present:
            self.report.append((entity, micros, "rejected"))
            return
        rows = rows_of_run(extract, micros)
        quarantine_rows(rows, self.quarantine[entity], micros, self.key)
        apply_step(store, rows, micros, self.key)
        self.report.append((entity, micros, "applied"))

    def _apply_all(self, entity: str, extract: DataFrame, runs: list[int], present: set[int]) -> None:
        if self.stores[entity].latest_run_micros() is None and present:
            for micros in sorted(present):
                quarantine_rows(rows_of_run(extract, micros), self.quarantine[entity], micros, self.key)
            first_load(extract, self.stores[entity], sorted(present), self.key)
            self.report += [(entity, micros, "applied" if micros in present else "rejected") for micros in runs]
            return
        for micros in runs:
            self._apply(entity, extract, micros, present)

    def run(self, extracts: dict[str, DataFrame]) -> DataFrame:
        """Apply every run, in time order per entity.  Entities share nothing, so each
        advances through the runs in its own thread; a failure stops only that entity,
        which resumes from its own last commit when the job is repeated."""
        present = {e: set(run_micros(df)) for e, df in extracts.items()}
        runs = sorted(set().union(*present.values()))
        with ThreadPoolExecutor(max_workers=len(extracts)) as pool:
            jobs = [pool.submit(self._apply_all, e, df, runs, present[e]) for e, df in extracts.items()]
            for job in jobs:
                job.result()
        return self.versions()

    def versions(self) -> DataFrame:
        parts = []
        for entity, store in self.stores.items():
            history = store.read_history()
            if history is not None:
                parts.append(history.select(F.lit(entity).alias("entity"), self.key, "version_id", "valid_from", "valid_to"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def run_report(self) -> DataFrame:
        rows = [(e, m, s) for e, m, s in self.report]
        return self.spark.createDataFrame(rows, "entity string, run_micros bigint, status string").select(
            "entity", F.timestamp_micros("run_micros").alias(RUN_COL), "status"
        )


def build_directory_snapshot_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled history job over all four directory extracts; returns every entity's versions."""
    extracts = {e: read_table(spark, source_dir, t) for e, t in ENTITY_TABLES.items()}
    return SnapshotJob(spark, scratch_folder(spark, "snapshot")).run(extracts)


def build_history_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the team history, then repeat the latest run as a restarted job would."""
    extract = read_table(spark, source_dir, "team_extract")
    root = scratch_folder(spark, "history-restart")
    build_entity_history(spark, extract, root)
    return rerun_latest(spark, extract, root).select("id", "version_id", "valid_from", "valid_to")


PERSON_ATTRIBUTES = ("person_key", "name", "start_date", "resource_type")


def version_changes(history: DataFrame, columns: tuple[str, ...], key: str = "id") -> DataFrame:
    """Each version beside its predecessor for the same key, with the names of the
    ``columns`` whose values differ (NULL equals NULL), sorted and joined with ', '.

    Versions of a key are ordered by ``valid_from``, which is unique per key because it
    is part of the version id.  The window holds one key's versions, never more.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    previous = F.lag("version_id").over(w)
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in sorted(columns)]
    changed = F.array_compact(F.array(*differs))
    return history.select(
        key,
        "version_id",
        "valid_from",
        "valid_to",
        previous.alias("previous_version_id"),
        F.when(previous.isNotNull(), F.array_join(changed, ", ")).alias("changed_columns"),
    )


def build_history_person_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each new person version changed compared with the one before it."""
    return version_changes(build_history_persons(spark, source_dir), PERSON_ATTRIBUTES)


TEAM_ATTRIBUTES = ("name", "status", "team_type", "area_id", "cluster_ids", "members", "cost_center")


def build_history_team_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each new team version changed compared with the one before it (area moves,
    status changes, member lists and the other delivered attributes)."""
    return version_changes(build_history_teams(spark, source_dir), TEAM_ATTRIBUTES)


def build_area_history_as_of(spark: SparkSession, source_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Product areas with their member lists as the area history shows them at an instant."""
    areas = build_history_areas(spark, source_dir)
    return valid_at(areas, F.lit(instant).cast("timestamp")).select(
        "id", "name", "status", "area_type", "members", "version_id", "valid_from", "valid_to"
    )
