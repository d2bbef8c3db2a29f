"""Scheduled jobs that publish reports: replaced tables with descriptions, and views."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.plans import workforce
from orgledger.plans.directory import Sources, current_directory, current_memberships
from orgledger.plans.history import ENTITY_TABLES, SnapshotJob
from orgledger.session import scratch_folder
from orgledger.sources.publish import materialize_table, materialize_view

MART_DATABASE = "workforce_marts"
VIEW_DIR = Path(__file__).resolve().parent / "views"
COMPLIANCE_VIEWS = ("document_criteria", "activity_document_links", "activity_rollup")

TABLE_DESCRIPTIONS = {
    "team_directory": "Every team of the current directory extract with its area, any status.",
    "memberships": "One row per member entry of an active team or area, with person details and first two roles.",
    "area_roster": "Membership rows of one named area.",
    "team_headcount_by_gender": "Membership rows per team, area and gender.",
    "team_headcount_by_age": "Membership rows per team, area and age band.",
    "team_headcount_by_employment": "Membership rows per team, area and HR employment type.",
    "team_tenure": "Mean and total tenure in years per team, area and membership level.",
    "area_age_tenure": "Tenure in whole years and distinct persons per area and age band.",
    "area_gender_employment": "Distinct persons per area, gender and HR employment type.",
    "area_role_mix": "Distinct persons per area, first-role type, gender and HR employment type.",
}

COLUMN_DESCRIPTIONS = {
    "team_name": "Team name as delivered; namesake teams share it.",
    "area_name": "Name of the team's product area; NULL when unknown or inactive.",
    "team_type": "Team type from the directory.",
    "team_status": "Team status (ACTIVE or INACTIVE).",
    "area_status": "Status of the team's area; NULL when the area is unknown.",
    "team_id": "Directory id of the team.",
    "area_id": "The team's own area id, even when no area has it.",
    "person_name": "Full name of the person.",
    "person_key": "Short personal key joining members, persons and HR records.",
    "role": "Display name of the first listed role.",
    "role2": "Display name of the second listed role.",
    "role_type": "Type of the first role.",
    "role_type2": "Type of the second role.",
    "resource_type": "Directory resource type (internal or external).",
    "area_type": "Type of the product area.",
    "start_date": "Start date of the person.",
    "level": "Membership level: Team or Area.",
    "gender": "Gender from HR records; restricted data.",
    "age_band": "Age band from HR records; restricted data.",
    "employment_type": "Employment type from HR records; restricted data.",
    "headcount": "Membership rows (team reports) or distinct persons (area reports).",
    "avg_tenure_years": "Mean tenure in years of 365 days.",
    "sum_tenure_years": "Total tenure in years of 365 days.",
}


def _publish(spark: SparkSession, df: DataFrame, name: str, database: str, location: str) -> DataFrame:
    comments = {c: COLUMN_DESCRIPTIONS[c] for c in df.columns if c in COLUMN_DESCRIPTIONS}
    return materialize_table(
        spark, df, f"{database}.{name}", f"{location}/{name}", TABLE_DESCRIPTIONS.get(name, ""), comments
    )


def workforce_rebuild(spark: SparkSession, src: Sources, location: str, database: str = MART_DATABASE) -> DataFrame:
    """Bring the directory histories up to date, then rebuild the team directory and the nine workforce marts.

    The histories lie under ``location`` and continue from their last commits.  If their update
    fails, the job fails before it replaces any table.
    ``memberships`` is built once, stored, and the marts read the stored table, so the
    JSON flattening and joins run a single time; the marts are independent of each other
    and are published concurrently.  Each table is replaced only after its new rows are
    completely written.  Returns (mart, row_count) per table.
    """
    SnapshotJob(spark, f"{location}/directory").run({entity: src.table(table) for entity, table in ENTITY_TABLES.items()})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    built = {"team_directory": _publish(spark, current_directory(src), "team_directory", database, location)}
    members = _publish(spark, current_memberships(src), "memberships", database, location)
    built["memberships"] = members
    hr = src.table("hr_records")
    marts = {
        "area_roster": workforce.area_roster(members),
        "team_headcount_by_gender": workforce.team_headcount_by_gender(members, hr),
        "team_headcount_by_age": workforce.team_headcount_by_age(members, hr),
        "team_headcount_by_employment": workforce.team_headcount_by_employment(members, hr),
        "team_tenure": workforce.team_tenure(members),
        "area_age_tenure": workforce.area_age_tenure(members, hr),
        "area_gender_employment": workforce.area_gender_employment(members, hr),
        "area_role_mix": workforce.area_role_mix(members, hr, src.roles()),
    }
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        jobs = {name: pool.submit(_publish, spark, df, name, database, location) for name, df in marts.items()}
        for name, job in jobs.items():
            built[name] = job.result()
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, table in built.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def compliance_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the three compliance reports as views; returns (view_name, row_count)."""
    counts = []
    for name in COMPLIANCE_VIEWS:
        view = materialize_view(spark, name, (VIEW_DIR / f"{name}.sql").read_text(), source_dir)
        counts.append(view.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def build_workforce_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return workforce_rebuild(spark, Sources(spark, source_dir), scratch_folder(spark, "marts"))


def build_compliance_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return compliance_views_publish(spark, source_dir)


def build_publish_team_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the team directory as a replaced, described table and read it back."""
    src = Sources(spark, source_dir)
    return _publish(spark, current_directory(src), "team_directory", MART_DATABASE, scratch_folder(spark, "directory"))
