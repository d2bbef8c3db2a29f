"""Type-2 slowly changing dimension steps over full extracts.

A history row is one *version* of an entity: the delivered columns of the row that
opened it plus ``version_id``, ``version_updated_at``, ``valid_from`` and ``valid_to``
(NULL while open).  Validity is ``[valid_from, valid_to)``.

Applying one complete extract run to a history:

* a key with no open version opens one at its ``updated_at`` (the delivered
  modification time), unless a version with that id already exists;
* an open version whose ``valid_from`` is older than the delivered ``updated_at`` is
  closed at that time and a new version opens, even when the payload is unchanged;
* an equal, older or missing ``updated_at`` changes nothing, even if the payload does;
* an open version whose key is absent from the run is closed at the run time.

Keys are compared exactly.  A key that arrives with NULL or unreadable modification
time, or with two different rows in one run, still counts as present but never opens a
version.  Only open versions take part in the join with the run, so the work of a run
grows with the number of live keys, not with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from orgledger.functions.time import utc_timestamp, version_id

VERSION_COLS = ("version_id", "version_updated_at", "valid_from", "valid_to")
_UPD = "_updated_at"


def run_by_key(rows: DataFrame, key: str = "id", modified: str = "modified") -> DataFrame:
    """One row per key of a run: ``_new`` (the delivered row as a struct) and
    ``_updated_at``, both NULL when the key arrived with different rows, plus ``_present``.

    A single shuffle by key gathers a key's distinct rows (normally one, a few copies at
    most) and leaves the result partitioned for the join with the open versions.
    """
    payload = [c for c in rows.columns if c != key]
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_set(F.struct(*[F.col(c) for c in payload])).alias("_rows")
    )
    single = F.size("_rows") == 1
    only = F.get(F.col("_rows"), 0)
    return grouped.select(
        key,
        F.when(single, only).alias("_new"),
        F.when(single, utc_timestamp(only[modified], safe=True)).alias(_UPD),
        F.lit(True).alias("_present"),
    )


def _versioned(opened: DataFrame, key: str, payload: list[str]) -> DataFrame:
    return opened.select(
        key,
        *[F.col("_new")[c].alias(c) for c in payload],
        version_id(key, _UPD).alias("version_id"),
        F.col(_UPD).alias("version_updated_at"),
        F.col(_UPD).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def _payload(rows: DataFrame, key: str) -> list[str]:
    return [c for c in rows.columns if c != key]


def initial_load(rows: DataFrame, key: str = "id", modified: str = "modified") -> DataFrame:
    """First history: one open version per key with a readable modification time."""
    run = run_by_key(rows, key, modified)
    return _versioned(run.where(F.col(_UPD).isNotNull()), key, _payload(rows, key)).select(*rows.columns, *VERSION_COLS)


def load_runs(rows: DataFrame, runs: list[int], run_col: str, key: str = "id", modified: str = "modified") -> DataFrame:
    """The history after all of ``runs`` (microseconds, increasing), from their rows alone.

    One shuffle brings together each key's rows.  They are folded in the order of their runs, by
    the same rules as if each run were applied to the history before it.  What a key needs grows
    with the number of runs.
    """
    payload = _payload(rows, key)
    row_type = StructType([rows.schema[c] for c in payload])
    version_type = StructType([StructField("row", row_type), StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())])
    next_run = F.map_from_arrays(F.array(*[run_instant(r) for r in runs[:-1]]), F.array(*[run_instant(r) for r in runs[1:]])) if runs[1:] else None

    delivered = rows.where(F.col(key).isNotNull()).repartition(key).groupBy(key, F.col(run_col).alias("_run")).agg(
        F.collect_set(F.struct(*payload)).alias("_rows")
    )
    single, only = F.size("_rows") == 1, F.get(F.col("_rows"), 0)
    delivered = delivered.select(key, F.struct("_run", F.when(single, utc_timestamp(only[modified], safe=True)).alias("updated"), F.when(single, only).alias("row")).alias("_run"))
    by_key = delivered.groupBy(key).agg(F.collect_list("_run").alias("_runs"))
    by_key = by_key.withColumn("_runs", F.array_sort("_runs", lambda a, b: F.when(a["_run"] < b["_run"], -1).when(a["_run"] > b["_run"], 1).otherwise(0)))

    def missing_from(run: Column, place: Column) -> Column:
        """When the key is gone, if it isn't in the run after this one."""
        if next_run is None:
            return F.lit(None).cast("timestamp")
        after = F.element_at(next_run, run["_run"])
        return F.when(~after.eqNullSafe(F.get(F.col("_runs"), place + 1)["_run"]), after)

    runs_of_key = F.transform("_runs", lambda run, place: F.struct(run["updated"].alias("updated"), run["row"].alias("row"), missing_from(run, place).alias("gone_at")))

    def version(row: Column, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(row.alias("row"), valid_from.alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"))

    def apply(state: Column, run: Column) -> Column:
        current, updated = state["open"], run["updated"]
        replaced = F.coalesce(updated > current["valid_from"], F.lit(False))
        opened = (current.isNull() | replaced) & updated.isNotNull() & ~F.array_contains(state["known"], updated)
        closed = F.when(replaced, F.array_append(state["closed"], version(current["row"], current["valid_from"], updated))).otherwise(state["closed"])
        now = F.when(opened, version(run["row"], updated, F.lit(None))).when(~replaced, current)
        gone = now.isNotNull() & run["gone_at"].isNotNull()
        return F.struct(
            F.when(gone, F.array_append(closed, version(now["row"], now["valid_from"], run["gone_at"]))).otherwise(closed).alias("closed"),
            F.when(~gone, now).alias("open"),
            F.when(opened, F.array_append(state["known"], updated)).otherwise(state["known"]).alias("known"),
        )

    empty = F.struct(
        F.array().cast(ArrayType(version_type)).alias("closed"), F.lit(None).cast(version_type).alias("open"), F.array().cast("array<timestamp>").alias("known")
    )
    versions = F.aggregate(runs_of_key, empty, apply, lambda state: F.array_compact(F.array_append(state["closed"], state["open"])))
    found = by_key.select(key, F.explode(versions).alias("_version"))
    valid_from = F.col("_version.valid_from")
    return found.select(
        key,
        *[F.col("_version.row")[c].alias(c) for c in payload],
        version_id(key, valid_from).alias("version_id"),
        valid_from.alias("version_updated_at"),
        valid_from.alias("valid_from"),
        F.col("_version.valid_to").alias("valid_to"),
    ).select(*rows.columns, *VERSION_COLS)


def _ordered(df: DataFrame, leading: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in leading and c not in VERSION_COLS]
    return df.select(*[c for c in leading if c in df.columns], *rest, *VERSION_COLS)


def apply_run_parts(
    open_versions: DataFrame,
    known_ids: DataFrame,
    rows: DataFrame,
    run_time: Column,
    key: str = "id",
    modified: str = "modified",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one complete run to the open versions; returns (open, newly closed, changes).

    ``known_ids`` holds the ``version_id`` of every stored version (open and closed), so
    a version is never opened twice.  Closed versions never change again, which is why
    only the open ones take part: one full outer join by key of the open versions with
    the run decides every outcome.  ``changes`` has ``key, version_id, action,
    valid_from, valid_to`` with action ``insert`` (a version opened), ``close``
    (replaced by a newer modification time) or ``delete`` (closed at ``run_time``
    because the key left the extract).
    """
    payload = _payload(rows, key)
    run = run_by_key(rows, key, modified)
    # Each outcome needs only part of the full join, which Spark could turn into a broadcast of the whole run.
    pairs = open_versions.join(run.hint("merge"), key, "full")
    has_open = F.col("version_id").isNotNull()
    is_delete = has_open & F.col("_present").isNull()
    is_update = has_open & F.coalesce(F.col(_UPD) > F.col("valid_from"), F.lit(False))
    is_new = ~has_open & F.col(_UPD).isNotNull()
    ends = is_delete | is_update
    ended_at = F.when(is_delete, run_time).otherwise(F.col(_UPD))

    open_cols = open_versions.columns
    still_open = pairs.where(has_open & ~ends).select(*open_cols)
    newly_closed = pairs.where(ends).select(
        *[ended_at.alias(c) if c == "valid_to" else F.col(c) for c in open_cols]
    )
    candidates = _versioned(pairs.where(is_update | is_new), key, payload)
    # Ids already stored among this run's candidates: the semi join keeps the large list
    # of stored ids on the probe side, so only the run's candidate ids need to move.
    taken = known_ids.select("version_id").join(candidates.select("version_id"), "version_id", "left_semi")
    inserted = candidates.join(taken, "version_id", "left_anti")

    closes = pairs.where(ends).select(
        key,
        "version_id",
        F.when(is_delete, F.lit("delete")).otherwise(F.lit("close")).alias("action"),
        "valid_from",
        ended_at.alias("valid_to"),
    )
    changes = closes.unionByName(
        inserted.select(
            key,
            "version_id",
            F.lit("insert").alias("action"),
            "valid_from",
            F.lit(None).cast("timestamp").alias("valid_to"),
        )
    )
    leading = list(rows.columns)
    new_open = _ordered(still_open.unionByName(inserted, allowMissingColumns=True), leading)
    return new_open, _ordered(newly_closed, [c for c in leading if c in open_cols]), changes


def apply_run(
    history: DataFrame,
    rows: DataFrame,
    run_time: Column,
    key: str = "id",
    modified: str = "modified",
) -> tuple[DataFrame, DataFrame]:
    """Apply one complete run to a whole history; returns (new history, changes)."""
    open_versions = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    new_open, newly_closed, changes = apply_run_parts(open_versions, history, rows, run_time, key, modified)
    merged = closed.unionByName(newly_closed, allowMissingColumns=True).unionByName(new_open, allowMissingColumns=True)
    return _ordered(merged, list(rows.columns)), changes


def valid_at(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``valid_from <= instant < valid_to`` (open: no end)."""
    return history.where(
        (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    )


def run_instant(micros: int) -> Column:
    """A run time given as microseconds since the epoch, as a timestamp literal."""
    return F.timestamp_micros(F.lit(micros))
