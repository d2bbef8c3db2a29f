"""Retention: drop expired versions from the directory histories and forget persons who left.

Member lists are kept as delivered, so they still name persons whose own versions have
expired.  The job takes those entries out and writes each history anew without them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.functions.json import json_array, json_text
from orgledger.operators.members import member_entries
from orgledger.plans.directory import Sources
from orgledger.plans.history import ENTITY_TABLES, apply_runs, run_micros
from orgledger.session import scratch_folder
from orgledger.sources.store import HistoryStore, VersionedStore

CUTOFF = dt.datetime(2024, 9, 25, tzinfo=dt.timezone.utc)
#: Persons come last: a repeated job can then still tell from their history whom to forget.
ENTITIES = ("team", "area", "cluster", "person")


def _expired(cutoff: Column) -> Column:
    return F.coalesce(F.col("valid_to") <= cutoff, F.lit(False))


def forgotten_keys(persons: DataFrame, current: DataFrame, cutoff: Column) -> DataFrame:
    """``key``: lower-case keys of persons whose versions have all expired and who aren't delivered any more."""
    key = F.lower("person_key").alias("key")
    expired = persons.where(F.col("person_key").isNotNull()).groupBy(key).agg(F.every(_expired(cutoff)).alias("gone")).where("gone")
    return expired.select("key").join(current.select(key), "key", "left_anti")


def entries_to_erase(history: DataFrame, keys: DataFrame) -> DataFrame:
    """``erased``: per version, the positions in its member list that name a forgotten person."""
    entries = member_entries(history, keep=["version_id"], with_roles=False).withColumn("key", F.lower("person_key"))
    return entries.join(keys, "key").groupBy("version_id").agg(F.collect_set("pos").alias("erased"))


def without_entries(history: DataFrame, erasures: DataFrame) -> DataFrame:
    """The history with shorter member lists; lists that can't be read may hide a person and become NULL."""
    entries = json_array("members")
    rest = F.to_json(F.filter(entries, lambda _, pos: ~F.array_contains("erased", pos)))
    members = F.when(F.col("erased").isNotNull(), rest).when(entries.isNotNull(), F.col("members"))
    return history.join(erasures, "version_id", "left").withColumn("members", members).select(history.columns)


def apply_retention(spark: SparkSession, stores: dict[str, HistoryStore], current_persons: DataFrame, cutoff: Column, work: str) -> DataFrame:
    """Rewrite the stored histories; returns their versions with the persons still listed.

    A history is replaced in one step, so a stopped job leaves every history complete, old
    or new, and can be repeated.  Older copies that this process wrote are removed; see
    :meth:`HistoryStore.drop_replaced` for those of earlier processes.  What is kept in
    ``work`` are positions in lists, without keys.
    """
    keys = forgotten_keys(stores["person"].read_history(), current_persons, cutoff)
    reports = []
    for entity in ENTITIES:
        store = stores[entity]
        kept = store.read_history().where(~_expired(cutoff))
        listed, erased = F.lit(None).cast("array<string>"), F.lit(None).cast("bigint")
        erasures = None
        if "members" in kept.columns:
            erasures = VersionedStore(spark, f"{work}/{entity}").commit(entries_to_erase(kept, keys))
            kept = without_entries(kept, erasures)
            listed = F.transform(json_array("members"), lambda entry: json_text(entry, "$.ident"))
            erased = F.when(F.col("members").isNotNull(), F.coalesce(F.size("erased"), F.lit(0)).cast("bigint"))
        store.replace(kept)
        stored = store.read_history()
        if erasures is not None:
            stored = stored.join(erasures, "version_id", "left")
        reports.append(stored.select(F.lit(entity).alias("entity"), "id", "version_id", "valid_from", "valid_to", listed.alias("member_keys"), erased.alias("erased")))
    for store in stores.values():
        store.drop_replaced()
    return reduce(DataFrame.unionByName, reports)


def build_history_retention_run(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Build the four histories, then drop what expired by ``cutoff`` and forget persons who left."""
    src, root = Sources(spark, source_dir), scratch_folder(spark, "retention")
    stores = {entity: HistoryStore(spark, f"{root}/history/{entity}") for entity in ENTITIES}

    def build(entity: str) -> None:
        extract = src.table(ENTITY_TABLES[entity])
        apply_runs(extract, stores[entity], run_micros(extract))

    with ThreadPoolExecutor(max_workers=len(stores)) as pool:
        list(pool.map(build, stores))
    current = src.current("person_extract", ["person_key"])
    return apply_retention(spark, stores, current, F.lit(cutoff).cast("timestamp"), f"{root}/erasures")
