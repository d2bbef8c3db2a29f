"""Workforce reports over the membership fact: headcounts, tenure and role mix.

Team-level headcounts count membership *rows* (a person listed in two teams counts in
both); area-level headcounts count *distinct persons*.  HR attributes are joined by
person key; a person without HR data keeps NULL attributes and a key delivered twice in
HR counts in each of its groups.  NULL values form their own groups, and groups use
names, so namesake teams merge.  The outputs are as sensitive as the HR input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.functions.labels import sorted_distinct_text
from orgledger.functions.time import DAYS_PER_YEAR, round_years, tenure_days
from orgledger.plans.directory import (
    TEAM_LEVEL,
    Sources,
    current_directory,
    current_memberships,
)

AS_OF = dt.date(2025, 1, 1)
ROSTER_AREA = "Fellestjenester"


def _hr(hr: DataFrame, *attrs: str) -> DataFrame:
    return hr.where(F.col("person_key").isNotNull()).select("person_key", *attrs)


def team_headcount(memberships: DataFrame, hr: DataFrame, attr: str) -> DataFrame:
    """Membership rows per (team, area, HR attribute)."""
    rows = memberships.select("team_name", "area_name", "person_key")
    joined = rows.join(_hr(hr, attr), "person_key", "left")
    return joined.groupBy("team_name", "area_name", attr).agg(F.count(F.lit(1)).alias("headcount"))


def team_headcount_by_gender(memberships: DataFrame, hr: DataFrame) -> DataFrame:
    return team_headcount(memberships, hr, "gender")


def team_headcount_by_age(memberships: DataFrame, hr: DataFrame) -> DataFrame:
    return team_headcount(memberships, hr, "age_band")


def team_headcount_by_employment(memberships: DataFrame, hr: DataFrame) -> DataFrame:
    return team_headcount(memberships, hr, "employment_type")


def team_tenure(memberships: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean and total tenure in years (1 decimal) per team, area and level; rows weighted."""
    days = memberships.select("team_name", "area_name", "level", tenure_days("start_date", as_of).alias("days"))
    return days.groupBy("team_name", "area_name", "level").agg(
        round_years(F.avg("days"), 1).alias("avg_tenure_years"),
        round_years(F.sum("days"), 1).alias("sum_tenure_years"),
    )


def area_age_tenure(memberships: DataFrame, hr: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Tenure in whole years (whole days summed and divided once, so an exact half rounds up) and distinct persons per area and age band."""
    days = memberships.select("area_name", "person_key", tenure_days("start_date", as_of).alias("days"))
    joined = days.join(_hr(hr, "age_band"), "person_key", "left")
    return joined.groupBy("area_name", "age_band").agg(
        F.round(F.sum("days") / (F.count("days") * DAYS_PER_YEAR), 0).alias("avg_tenure_years"),
        F.round(F.sum("days") / DAYS_PER_YEAR, 0).alias("sum_tenure_years"),
        F.count_distinct("person_key").alias("headcount"),
    )


def area_gender_employment(memberships: DataFrame, hr: DataFrame) -> DataFrame:
    """Distinct persons per area, gender and HR employment type."""
    people = memberships.select("area_name", "person_key").distinct()
    joined = people.join(_hr(hr, "gender", "employment_type"), "person_key", "left")
    return joined.groupBy("area_name", "gender", "employment_type").agg(
        F.count_distinct("person_key").alias("headcount")
    )


def _area_role_types(memberships: DataFrame, roles: DataFrame) -> DataFrame:
    """The areas and types of first role (looked up by display name) of each person."""
    role_type = F.broadcast(roles.select(F.col("role").alias("_role_name"), "role_type"))
    people = memberships.select("area_name", "person_key", "role").distinct()
    typed = people.join(role_type, people["role"] == role_type["_role_name"], "left")
    return typed.select("area_name", "person_key", "role_type").distinct()


def area_role_mix(memberships: DataFrame, hr: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct persons per area, type of first role, gender and employment type."""
    joined = _area_role_types(memberships, roles).join(_hr(hr, "gender", "employment_type"), "person_key", "left")
    return joined.groupBy("area_name", "role_type", "gender", "employment_type").agg(
        F.count_distinct("person_key").alias("headcount")
    )


CUBE_COLUMNS = ("area_name", "role_type", "gender", "age_band", "employment_type")


def workforce_headcount_cube(memberships: DataFrame, hr: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct persons for every combination of area, role type and HR attributes, with all subtotals.

    ``subset`` names the columns that a row is grouped by, so a NULL in one of them is a value
    and elsewhere stands for all.  A person in several groups counts once in their subtotal.
    """
    persons = _area_role_types(memberships, roles).join(_hr(hr, "gender", "age_band", "employment_type"), "person_key", "left")
    counted = persons.cube(*CUBE_COLUMNS).agg(F.count_distinct("person_key").alias("headcount"), *[F.grouping(c).alias(f"_all_{c}") for c in CUBE_COLUMNS])
    named = F.concat_ws(",", *[F.when(F.col(f"_all_{c}") == 0, F.lit(c)) for c in CUBE_COLUMNS])
    return counted.select(named.alias("subset"), *CUBE_COLUMNS, "headcount")


def area_roster(memberships: DataFrame, area: str = ROSTER_AREA) -> DataFrame:
    return memberships.where(F.col("area_name") == area).select(
        "person_name",
        "person_key",
        "team_name",
        "role",
        "role2",
        "resource_type",
        "area_name",
        "start_date",
        "level",
    )


def person_tenure(persons: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    days = tenure_days("start_date", as_of)
    return persons.select(
        "person_key",
        "start_date",
        days.alias("tenure_days"),
        round_years(days, 1).alias("tenure_years"),
    )


def persons_in_several_teams(memberships_with_ids: DataFrame) -> DataFrame:
    """Persons in more than one active team, with the count and the sorted team names."""
    team_rows = memberships_with_ids.where(F.col("level") == TEAM_LEVEL).select(
        "person_key", "team_id", "team_name"
    ).distinct()
    per_person = team_rows.groupBy("person_key").agg(
        F.count_distinct("team_id").alias("teams"),
        sorted_distinct_text(F.collect_set("team_name"), " | ").alias("team_names"),
    )
    return per_person.where(F.col("teams") > 1)


def person_role_summary(memberships: DataFrame) -> DataFrame:
    """Per person: membership rows, and the distinct roles and role types held."""
    roles = F.array_union(F.collect_set("role"), F.collect_set("role2"))
    types = F.array_union(F.collect_set("role_type"), F.collect_set("role_type2"))
    return memberships.groupBy("person_key").agg(
        F.count(F.lit(1)).alias("memberships"),
        sorted_distinct_text(roles).alias("roles"),
        sorted_distinct_text(types).alias("role_types"),
    )


def area_team_counts(directory: DataFrame) -> DataFrame:
    return directory.groupBy("area_id", "area_name", "team_status").agg(F.count(F.lit(1)).alias("teams"))


def build_area_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership rows of one named area."""
    return area_roster(current_memberships(Sources(spark, source_dir)))


def build_team_headcount_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership rows per team, area and HR gender."""
    src = Sources(spark, source_dir)
    return team_headcount_by_gender(current_memberships(src), src.table("hr_records"))


def build_team_headcount_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership rows per team, area and HR age band."""
    src = Sources(spark, source_dir)
    return team_headcount_by_age(current_memberships(src), src.table("hr_records"))


def build_team_headcount_by_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership rows per team, area and HR employment type."""
    src = Sources(spark, source_dir)
    return team_headcount_by_employment(current_memberships(src), src.table("hr_records"))


def build_team_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_tenure(current_memberships(Sources(spark, source_dir)))


def build_area_age_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return area_age_tenure(current_memberships(src), src.table("hr_records"))


def build_area_gender_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return area_gender_employment(current_memberships(src), src.table("hr_records"))


def build_area_role_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return area_role_mix(current_memberships(src), src.table("hr_records"), src.roles())


def build_workforce_headcount_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return workforce_headcount_cube(current_memberships(src), src.table("hr_records"), src.roles())


def build_person_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenure in days and years of every current person at a fixed date."""
    return person_tenure(Sources(spark, source_dir).current("person_extract", ["id", "person_key", "start_date"]))


def build_persons_in_several_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return persons_in_several_teams(current_memberships(Sources(spark, source_dir), with_ids=True))


def build_person_role_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_role_summary(current_memberships(Sources(spark, source_dir)))


def build_area_team_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams per area and team status in the current directory."""
    return area_team_counts(current_directory(Sources(spark, source_dir)))


def area_directory(areas: DataFrame, directory: DataFrame, memberships_with_ids: DataFrame) -> DataFrame:
    """One row per current area: status and type, how many current teams point at it
    (any status, and active only), and distinct persons listed at team level and at area
    level (memberships cover active teams and areas; others count 0)."""
    teams = directory.where(F.col("area_id").isNotNull()).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count(F.when(F.col("team_status") == "ACTIVE", 1)).alias("active_teams"),
    )
    members = memberships_with_ids.groupBy("area_id").agg(
        F.count_distinct(F.when(F.col("level") == TEAM_LEVEL, F.col("person_key"))).alias("team_members"),
        F.count_distinct(F.when(F.col("level") != TEAM_LEVEL, F.col("person_key"))).alias("area_members"),
    )
    out = areas.select(
        F.col("id").alias("area_id"),
        F.col("name").alias("area_name"),
        F.col("status").alias("area_status"),
        "area_type",
    ).join(teams, "area_id", "left").join(members, "area_id", "left")
    return out.select(
        "area_id",
        "area_name",
        "area_status",
        "area_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("teams", "active_teams", "team_members", "area_members")],
    )


def build_area_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    areas = src.current("area_extract", ["id", "name", "status", "area_type"])
    return area_directory(areas, current_directory(src), current_memberships(src, with_ids=True))
