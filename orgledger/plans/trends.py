"""Changes over extract runs: membership spells, joiners and leavers, headcount trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgledger.operators.members import member_entries
from orgledger.plans.directory import AREA_COLUMNS, PERSON_COLUMNS, TEAM_COLUMNS, Sources, membership_rows
from orgledger.sources.tables import RUN_COL, numbered_runs


def team_member_pairs(teams: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Distinct (run, team id, person key) listed in a team's member JSON."""
    entries = member_entries(teams.select(run_col, "id", "name", "members"), keep=[run_col, "id", "name"], with_roles=False)
    return entries.where(F.col("person_key").isNotNull()).select(
        run_col, F.col("id").alias("team_id"), "person_key", F.col("name").alias("team_name")
    )


def team_membership_history(teams: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Maximal stretches of consecutive runs in which a person is listed in a team
    (gaps and islands: run number minus rank within the pair is constant per stretch).

    The runs are the side to broadcast: Spark takes the pairs to be as small as the packed lists
    they come from, and would send all of them to the one task that has the runs."""
    runs = F.broadcast(numbered_runs(teams, run_col))
    pairs = team_member_pairs(teams, run_col).select(run_col, "team_id", "person_key").distinct().join(runs, run_col)
    rank = F.row_number().over(Window.partitionBy("team_id", "person_key").orderBy("run_no"))
    islands = pairs.withColumn("_island", F.col("run_no") - rank)
    return islands.groupBy("team_id", "person_key", "_island").agg(
        F.min(run_col).alias("from_run"), F.max(run_col).alias("to_run"), F.count(F.lit(1)).alias("runs")
    ).drop("_island")


def _two_latest(df: DataFrame, run_col: str = RUN_COL):
    latest = df.select(F.max(run_col)).scalar()
    previous = df.where(F.col(run_col) < latest).select(F.max(run_col)).scalar()
    return previous, latest


def membership_changes_latest_run(teams: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Who joined or left a team between the two latest runs; with one run everyone joined."""
    previous, latest = _two_latest(teams, run_col)
    pairs = team_member_pairs(teams.where((F.col(run_col) == latest) | (F.col(run_col) == previous)), run_col)
    per_pair = pairs.groupBy("team_id", "person_key").agg(
        F.max(F.when(F.col(run_col) == previous, F.col("team_name"))).alias("_name_before"),
        F.max(F.when(F.col(run_col) == latest, F.col("team_name"))).alias("_name_after"),
        F.max(F.coalesce((F.col(run_col) == previous).cast("int"), F.lit(0))).alias("_before"),
        F.max((F.col(run_col) == latest).cast("int")).alias("_after"),
    )
    changed = per_pair.where(F.col("_before") != F.col("_after"))
    return changed.select(
        "team_id",
        "person_key",
        F.when(F.col("_after") == 1, F.col("_name_after")).otherwise(F.col("_name_before")).alias("team_name"),
        F.when(F.col("_after") == 1, F.lit("joined")).otherwise(F.lit("left")).alias("change"),
    )


def history_changes_between_runs(teams: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    previous, latest = _two_latest(teams, run_col)
    payload = [c for c in teams.columns if c != run_col]
    before = teams.where(F.col(run_col) == previous).distinct().select(*[F.col(c).alias(f"_b_{c}") for c in payload])
    after = teams.where(F.col(run_col) == latest).distinct().select(*[F.col(c).alias(f"_a_{c}") for c in payload])
    pairs = before.join(after, F.col("_b_id") == F.col("_a_id"), "full")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    change = (
        F.when(F.col("_b_id").isNull(), F.lit("added"))
        .when(F.col("_a_id").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return pairs.select(
        F.coalesce(F.col("_a_id"), F.col("_b_id")).alias("id"),
        change.alias("change"),
        F.col("_b_modified").alias("modified_before"),
        F.col("_a_modified").alias("modified_after"),
    )


def headcount_by_area_per_run(teams: DataFrame, areas: DataFrame, persons: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Distinct persons per active area and run, applying the membership rules within each run."""
    teams, areas, persons = (
        df.select(run_col, *columns).distinct()
        for df, columns in ((teams, TEAM_COLUMNS), (areas, AREA_COLUMNS), (persons, PERSON_COLUMNS))
    )
    rows = membership_rows(teams, areas, persons, run_col=run_col, with_roles=False)
    return rows.groupBy(run_col, "area_id").agg(
        F.max("area_name").alias("area_name"), F.count_distinct("person_key").alias("headcount")
    )


def build_team_membership_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_membership_history(Sources(spark, source_dir).table("team_extract"))


def build_membership_changes_latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team members who joined or left between the two latest runs."""
    return membership_changes_latest_run(Sources(spark, source_dir).table("team_extract"))


def build_history_changes_between_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team id: added, removed, changed or the same between the two latest runs."""
    return history_changes_between_runs(Sources(spark, source_dir).table("team_extract"))


def build_headcount_by_area_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    teams = src.table("team_extract")
    runs = teams.select(RUN_COL).distinct()
    areas = src.table("area_extract").join(runs, RUN_COL, "left_semi")
    return headcount_by_area_per_run(teams, areas, src.table("person_extract"))
