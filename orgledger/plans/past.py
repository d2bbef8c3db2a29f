"""The organisation and its compliance as they stood at past dates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgledger.operators.scd2 import valid_at
from orgledger.plans.compliance import active
from orgledger.plans import workforce
from orgledger.plans.directory import MEMBERSHIP_COLUMNS, Sources, memberships_with_ids
from orgledger.plans.history import AS_OF_INSTANT, build_history_areas, build_history_persons, build_history_teams
from orgledger.session import scratch_folder
from orgledger.sources.store import VersionedStore

HR_ATTRIBUTES = ("gender", "age_band", "employment_type")
REPORT_DATES = (dt.date(2024, 9, 15), dt.date(2024, 10, 1), dt.date(2024, 10, 15))
REPORT_COLUMNS = ("team_name", "area_name", "level", "role_type", "gender", "age_band", "employment_type", "headcount", "avg_tenure_years", "sum_tenure_years")
CRITERION = ("doc_id", "requirement_no", "criterion_id")


def directory_at(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each id that was valid at an instant, the newest if there are several."""
    newest = Window.partitionBy("id").orderBy(F.desc("valid_from"))
    return valid_at(history, instant).withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth")


def memberships_as_of(teams: DataFrame, areas: DataFrame, persons: DataFrame, roles: DataFrame, instant: Column) -> DataFrame:
    """Memberships from the member lists that the histories hold for an instant; role names are today's."""
    then = [directory_at(history, instant) for history in (teams, areas, persons)]
    return memberships_with_ids(*then, roles).select(*MEMBERSHIP_COLUMNS, "team_id", "area_id")


def hr_history(changes: DataFrame) -> DataFrame:
    """Periods in which a person's HR attributes stayed the same, without gaps.

    Of several records for one day the one entered last counts.
    """
    attributes = F.struct(*HR_ATTRIBUTES)
    days = changes.groupBy("person_key", "valid_from").agg(F.max_by(attributes, "recorded_at").alias("now"))
    by_day = Window.partitionBy("person_key").orderBy("valid_from")
    starts = days.withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("person_key", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "now.*")


def workforce_reports(memberships: DataFrame, hr: DataFrame, roles: DataFrame, as_of: dt.date) -> DataFrame:
    """The workforce marts of one day as one table: ``report_date``, ``mart`` and the columns of all marts."""
    marts = {
        "team_headcount_by_gender": workforce.team_headcount_by_gender(memberships, hr),
        "team_headcount_by_age": workforce.team_headcount_by_age(memberships, hr),
        "team_headcount_by_employment": workforce.team_headcount_by_employment(memberships, hr),
        "team_tenure": workforce.team_tenure(memberships, as_of),
        "area_age_tenure": workforce.area_age_tenure(memberships, hr, as_of),
        "area_gender_employment": workforce.area_gender_employment(memberships, hr),
        "area_role_mix": workforce.area_role_mix(memberships, hr, roles),
    }
    rows = [mart.select(F.lit(as_of).alias("report_date"), F.lit(name).alias("mart"), "*") for name, mart in marts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select("report_date", "mart", *REPORT_COLUMNS)


class PastReports:
    """Workforce reports kept by date under ``root``; a date that is built again replaces only itself."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _store(self, kind: str, date: dt.date) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/{kind}/{date}")

    def build(self, directory: tuple[DataFrame, DataFrame, DataFrame], hr_periods: DataFrame, roles: DataFrame, date: dt.date) -> None:
        """Store the reports as the histories of teams, areas and persons and the HR periods show that day."""
        midnight = F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc)).cast("timestamp")
        members = self._store("memberships", date).commit(memberships_as_of(*directory, roles, midnight))
        hr = hr_periods.where((F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.lit(date) < F.col("valid_to"))))
        self._store("reports", date).commit(workforce_reports(members, hr, roles, date))

    def read(self, date: dt.date) -> DataFrame | None:
        return self._store("reports", date).read_latest()


def compliance_trend_by_department(documents: DataFrame, answers: DataFrame) -> DataFrame:
    """Per month and department: its active documents' criteria so far, and how many were fulfilled.

    A criterion's last answer in a month holds until a later month has another.  Only changes
    are counted, once per department and month, and then summed up over the calendar.
    """
    month = F.trunc(F.to_date("changed_at"), "month")
    met = F.coalesce(F.col("met") & F.col("documented"), F.lit(False)).cast("int")
    states = answers.groupBy(*CRITERION, month.alias("month")).agg(F.max(F.struct("changed_at", met.alias("met")))["met"].alias("met"))
    by_month = Window.partitionBy(*CRITERION).orderBy("month")
    before = F.lag("met").over(by_month)
    changes = states.select("doc_id", "month", before.isNull().cast("int").alias("criteria"), (F.col("met") - F.coalesce(before, F.lit(0))).alias("fulfilled"))
    per_document = changes.groupBy("doc_id", "month").agg(F.sum("criteria").alias("criteria"), F.sum("fulfilled").alias("fulfilled"))
    first = F.min("month").over(Window.partitionBy("doc_id"))
    per_document = per_document.withColumn("documents", (F.col("month") == first).cast("int"))

    departments = active(documents).select("doc_id", "department").distinct()
    counts = ("documents", "criteria", "fulfilled")
    changed = per_document.join(departments, "doc_id").groupBy("department", "month").agg(*[F.sum(c).alias(c) for c in counts])
    last = answers.select(F.max(month)).scalar()
    calendar = changed.groupBy("department").agg(F.min("month").alias("first")).select(
        "department", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), *[F.lit(0).cast("long").alias(c) for c in counts]
    )
    monthly = changed.unionByName(calendar).groupBy("department", "month").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy("department").orderBy("month")
    totals = monthly.select("month", "department", *[F.sum(c).over(so_far).alias(c) for c in counts])
    return totals.withColumn("fulfilled_share", F.col("fulfilled") / F.col("criteria"))


def build_memberships_as_of(spark: SparkSession, source_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The memberships of teams and areas at a past instant."""
    histories = [build(spark, source_dir) for build in (build_history_teams, build_history_areas, build_history_persons)]
    return memberships_as_of(*histories, Sources(spark, source_dir).roles(), F.lit(instant).cast("timestamp"))


def build_past_workforce_reports(spark: SparkSession, source_dir: str, dates: tuple[dt.date, ...] = REPORT_DATES) -> DataFrame:
    """The headcount and tenure marts as they stood on past report dates."""
    src, root = Sources(spark, source_dir), scratch_folder(spark, "past-reports")
    directory = tuple(build(spark, source_dir) for build in (build_history_teams, build_history_areas, build_history_persons))
    periods = VersionedStore(spark, f"{root}/hr-periods").commit(hr_history(src.table("hr_changes")))
    reports = PastReports(spark, root)
    for date in dates:
        reports.build(directory, periods, src.roles(), date)
    return reduce(DataFrame.unionByName, map(reports.read, dates))


def build_hr_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR attributes of every person as periods without gaps."""
    return hr_history(Sources(spark, source_dir).table("hr_changes"))


def build_compliance_trend_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, how many criteria each department had answered and fulfilled."""
    src = Sources(spark, source_dir)
    return compliance_trend_by_department(src.table("compliance_docs"), src.table("criterion_answers"))
