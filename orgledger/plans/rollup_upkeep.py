"""Upkeep of the stored activity rollup: changed rows lead to the activities to compute again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.plans.compliance import ACTIVITY_ROLLUP_COLUMNS, active, activity_rollup
from orgledger.session import checkpoint_root
from orgledger.sources.store import KeyedStore, VersionedStore

LOOKUP = ("team_id", "team_name", "area_name")


def changed_teams(before: DataFrame, now: DataFrame) -> DataFrame:
    """Ids of teams whose name or area name isn't the same in two directories, new and lost teams included."""
    both = before.select(*LOOKUP, F.lit(1).alias("_side")).unionByName(now.select(*LOOKUP, F.lit(2).alias("_side")))
    sides = both.groupBy(*LOOKUP).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    return sides.where(F.col("_first") == F.col("_last")).select("team_id").distinct()


def touched_activities(
    activities: DataFrame, links: DataFrame, documents: DataFrame, teams: DataFrame, changed: dict[str, DataFrame]
) -> DataFrame:
    """Ids of the activities whose rollup row may depend on a changed row.

    ``teams`` has the ids of changed teams.  ``changed`` has the changed rows of any of
    ``activities``, ``links`` and ``documents``, under these names.
    """

    def owned(rows: DataFrame, key: str) -> DataFrame:
        owners = active(rows).select(key, F.explode("team_ids").alias("team_id"))
        return owners.join(teams, "team_id", "left_semi").select(key)

    documents_touched = owned(documents, "doc_id")
    if "documents" in changed:
        documents_touched = documents_touched.unionByName(changed["documents"].select("doc_id"))
    found = [owned(activities, "activity_id"), links.join(documents_touched, "doc_id", "left_semi").select("activity_id")]
    found += [changed[name].select("activity_id") for name in ("activities", "links") if name in changed]
    return reduce(DataFrame.unionByName, found).distinct()


class StoredRollup:
    """The activity rollup in storage, beside the team names and areas that it shows.

    Activities need an id, and no two of them the same one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.rows = KeyedStore(spark, f"{root}/rollup", ["activity_id"], buckets)
        self.directory = VersionedStore(spark, f"{root}/directory")
        self.changes = VersionedStore(spark, f"{root}/changes")
        checkpoint_root(spark)  # names the session's folder for checkpoints

    def read(self) -> DataFrame:
        return self.rows.read().select(*ACTIVITY_ROLLUP_COLUMNS)

    def build(self, activities: DataFrame, links: DataFrame, documents: DataFrame, directory: DataFrame) -> None:
        """Store the whole rollup for the first time."""
        self.rows.update(activity_rollup(activities, links, documents, directory, with_id=True))
        self.directory.commit(directory.select(*LOOKUP))

    def refresh(
        self, activities: DataFrame, links: DataFrame, documents: DataFrame, directory: DataFrame, changed: dict[str, DataFrame]
    ) -> DataFrame:
        """Bring the stored rollup up to date and return the rows that differ from before.

        The first four inputs are the tables as they are now, and ``changed`` has the rows of them
        that came, went or changed since the last refresh (see :func:`touched_activities`);
        changes of the directory are found by comparison with the stored one.  Only activities that
        a change touches are computed, and only buckets with a row that differs are written.

        ``change`` is ``added``, ``changed`` or ``removed``; a removed row has its last values.  A
        refresh that is repeated, also one that stopped, ends with the same stored rollup.
        """
        lookup = directory.select(*LOOKUP)
        teams = changed_teams(self.directory.read_latest(), lookup)
        touched = touched_activities(activities, links, documents, teams, changed).checkpoint()
        near_links = links.join(touched, "activity_id", "left_semi")
        now = activity_rollup(
            activities.join(touched, "activity_id", "left_semi"), near_links, documents.join(near_links, "doc_id", "left_semi"), lookup, with_id=True
        )
        before = self.rows.read().join(touched, "activity_id", "left_semi")
        old, new = (rows.select("activity_id", F.struct(*ACTIVITY_ROLLUP_COLUMNS).alias(side)) for rows, side in ((before, "old"), (now, "new")))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        differing = old.join(new, "activity_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        changes = self.changes.commit(differing.select(change.alias("change"), "activity_id", F.coalesce("new", "old").alias("row")).select("change", "activity_id", "row.*"))
        if not changes.isEmpty():
            self.rows.update(changes.where(F.col("change") != "removed").drop("change"), replaced=changes)
        self.directory.commit(lookup)
        return changes.select("change", *ACTIVITY_ROLLUP_COLUMNS)
