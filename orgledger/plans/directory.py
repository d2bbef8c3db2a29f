"""The team directory and the membership fact it feeds.

``team_directory`` is the lookup for the compliance reports: every team of the current
extract with its area, any status.  ``memberships`` flattens the member lists of active
teams and active areas into one row per listed entry, with person details and the first
two roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.operators.members import member_entries
from orgledger.sources.roles import role_codes_checked
from orgledger.sources.tables import current_extract, read_table

ACTIVE = "ACTIVE"
TEAM_LEVEL = "Team"
AREA_LEVEL = "Area"

TEAM_DIRECTORY_COLUMNS = (
    "team_name",
    "area_name",
    "team_type",
    "team_status",
    "area_status",
    "team_id",
    "area_id",
)
MEMBERSHIP_COLUMNS = (
    "person_name",
    "person_key",
    "team_name",
    "role",
    "role2",
    "role_type",
    "role_type2",
    "resource_type",
    "area_name",
    "area_type",
    "start_date",
    "level",
)


class Sources:
    """The source tables of one delivery folder, read on demand."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def current(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return current_extract(self.table(name), columns)

    def roles(self) -> DataFrame:
        return role_codes_checked(self.table("role_codes"))


def team_directory(teams: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per current team with its area's name and status (NULL when unknown)."""
    area = areas.select(
        F.col("id").alias("_area_key"), F.col("name").alias("area_name"), F.col("status").alias("area_status")
    )
    joined = teams.join(area, teams["area_id"] == area["_area_key"], "left")
    return joined.select(
        F.col("name").alias("team_name"),
        "area_name",
        "team_type",
        F.col("status").alias("team_status"),
        "area_status",
        F.col("id").alias("team_id"),
        "area_id",
    )


def membership_rows(
    teams: DataFrame,
    areas: DataFrame,
    persons: DataFrame,
    run_col: str | None = None,
    with_roles: bool = True,
) -> DataFrame:
    """Team-level and area-level member entries of active teams and areas, matched to persons.

    With ``run_col`` the joins stay within one run (for per-run trends); otherwise the
    inputs are single extracts.  Keeps ``team_id`` and ``area_id`` for reports that need
    them.  Entries whose person key is unknown vanish, as do teams without an active area.
    """
    run = [run_col] if run_col else []
    active_teams = teams.where(F.col("status") == ACTIVE)
    active_areas = areas.where(F.col("status") == ACTIVE)
    area_info = active_areas.select(
        *run,
        F.col("id").alias("area_id"),
        F.col("name").alias("area_name"),
        "area_type",
    )
    team_entries = member_entries(
        active_teams.select(*run, F.col("id").alias("team_id"), F.col("name").alias("team_name"), "area_id", "members"),
        keep=[*run, "team_id", "team_name", "area_id"],
        with_roles=with_roles,
    )
    team_level = team_entries.join(area_info, [*run, "area_id"], "inner").withColumn("level", F.lit(TEAM_LEVEL))
    area_entries = member_entries(
        active_areas.select(*run, F.col("id").alias("area_id"), F.col("name").alias("area_name"), "area_type", "members"),
        keep=[*run, "area_id", "area_name", "area_type"],
        with_roles=with_roles,
    )
    area_level = area_entries.select(
        "*",
        F.lit(None).cast("string").alias("team_id"),
        F.lit(None).cast("string").alias("team_name"),
        F.lit(AREA_LEVEL).alias("level"),
    )
    entries = team_level.unionByName(area_level).where(F.col("area_name").isNotNull())
    people = persons.select(
        *run,
        "person_key",
        F.col("name").alias("person_name"),
        "start_date",
        "resource_type",
    )
    return entries.join(people, [*run, "person_key"], "inner")


def with_role_names(rows: DataFrame, roles: DataFrame) -> DataFrame:
    """Display name and type of the first two role codes (NULL when unknown or missing).

    The role dimension has a fixed, small size, so it is broadcast to every task.
    """
    first = F.broadcast(roles.select(F.col("code").alias("role_code"), "role", "role_type"))
    second = F.broadcast(
        roles.select(F.col("code").alias("role_code2"), F.col("role").alias("role2"), F.col("role_type").alias("role_type2"))
    )
    return rows.join(first, "role_code", "left").join(second, "role_code2", "left")


def memberships_with_ids(teams: DataFrame, areas: DataFrame, persons: DataFrame, roles: DataFrame) -> DataFrame:
    return with_role_names(membership_rows(teams, areas, persons), roles)


def memberships(teams: DataFrame, areas: DataFrame, persons: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per membership entry of an active team or area (current extracts)."""
    return memberships_with_ids(teams, areas, persons, roles).select(*MEMBERSHIP_COLUMNS)


TEAM_COLUMNS = ["id", "name", "status", "area_id", "members"]
AREA_COLUMNS = ["id", "name", "status", "area_type", "members"]
PERSON_COLUMNS = ["id", "person_key", "name", "start_date", "resource_type"]


def current_memberships(src: Sources, with_ids: bool = False) -> DataFrame:
    teams = src.current("team_extract", TEAM_COLUMNS)
    areas = src.current("area_extract", AREA_COLUMNS)
    persons = src.current("person_extract", PERSON_COLUMNS)
    if with_ids:
        return memberships_with_ids(teams, areas, persons, src.roles())
    return memberships(teams, areas, persons, src.roles())


def current_directory(src: Sources) -> DataFrame:
    teams = src.current("team_extract", ["id", "name", "status", "team_type", "area_id"])
    return team_directory(teams, src.current("area_extract", ["id", "name", "status"]))


def build_team_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_directory(Sources(spark, source_dir))


def build_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_memberships(Sources(spark, source_dir))


def build_team_member_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current team's member list, one row per listed entry (all statuses)."""
    teams = Sources(spark, source_dir).current("team_extract", ["id", "members"])
    entries = member_entries(teams.select(F.col("id").alias("team_id"), "members"), keep=["team_id"])
    return entries.select("team_id", "pos", "person_key", "role_code", "role_code2", "n_roles")


def build_area_member_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current area's member list, one row per listed entry (all statuses)."""
    areas = Sources(spark, source_dir).current("area_extract", ["id", "members"])
    entries = member_entries(areas.select(F.col("id").alias("area_id"), "members"), keep=["area_id"])
    return entries.select("area_id", "pos", "person_key", "role_code", "role_code2", "n_roles")


def build_load_role_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The role dimension, failing the job if a code or a display name repeats."""
    return Sources(spark, source_dir).roles()


def build_stage_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team extract with every delivered column plus the modification time as a UTC timestamp."""
    from orgledger.sources.staging import stage_with_timestamp

    return stage_with_timestamp(Sources(spark, source_dir).table("team_extract"))


def team_clusters(teams: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each current team's cluster list resolved against the current clusters.

    One row per team and distinct listed cluster id, with the cluster's name and area;
    an id no current cluster has keeps NULL cluster columns.  Teams with a NULL or
    empty list give no row.  ``same_area`` tells whether the cluster sits in the team's
    own area (NULL when either is unknown).
    """
    listed = teams.select(
        F.col("id").alias("team_id"),
        F.col("name").alias("team_name"),
        "area_id",
        F.explode(F.array_distinct("cluster_ids")).alias("cluster_id"),
    ).where(F.col("cluster_id").isNotNull())
    info = clusters.select(
        F.col("id").alias("_cluster_key"),
        F.col("name").alias("cluster_name"),
        F.col("area_id").alias("cluster_area_id"),
    )
    joined = listed.join(info, listed["cluster_id"] == info["_cluster_key"], "left")
    return joined.select(
        "team_id",
        "team_name",
        "area_id",
        "cluster_id",
        "cluster_name",
        "cluster_area_id",
        (F.col("area_id") == F.col("cluster_area_id")).alias("same_area"),
    )


def build_team_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    teams = src.current("team_extract", ["id", "name", "area_id", "cluster_ids"])
    return team_clusters(teams, src.current("cluster_extract", ["id", "name", "area_id"]))
