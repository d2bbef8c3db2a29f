"""Approximate aggregates for very large directories, with stated error bounds.

Distinct counts use Theta sketches with 4096 nominal entries: exact while a group holds
fewer distinct values than that, and about 1.6% relative standard error beyond (within
5% with well over 95% probability).  Sketches merge map-side, so a hot group never
gathers its values in one task.  Quantiles use ``percentile_approx`` with accuracy
10000, whose rank error is at most 0.01% of the group size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.functions.time import tenure_days
from orgledger.plans.directory import Sources, current_memberships
from orgledger.plans.workforce import AS_OF

SKETCH_LG_ENTRIES = 12
QUANTILE_ACCURACY = 10000


def approx_distinct(col: str):
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, SKETCH_LG_ENTRIES))


def approx_persons_by_area(memberships: DataFrame, hr: DataFrame) -> DataFrame:
    people = memberships.select("area_name", "person_key")
    hr_attrs = hr.where(F.col("person_key").isNotNull()).select("person_key", "gender", "employment_type")
    joined = people.join(hr_attrs, "person_key", "left")
    return joined.groupBy("area_name", "gender", "employment_type").agg(
        approx_distinct("person_key").cast("bigint").alias("headcount")
    )


def approx_tenure_median_by_area(memberships: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    days = memberships.where(F.col("start_date").isNotNull()).select(
        "area_name", tenure_days("start_date", as_of).alias("days")
    )
    return days.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50_days"),
        F.percentile_approx("days", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90_days"),
    )


def approx_distinct_docs_per_requirement(answers: DataFrame) -> DataFrame:
    return answers.groupBy("requirement_no").agg(
        F.count(F.lit(1)).alias("answers"), approx_distinct("doc_id").cast("bigint").alias("docs")
    )


def build_approx_persons_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated distinct persons per area, gender and HR employment type (exact for small groups)."""
    src = Sources(spark, source_dir)
    return approx_persons_by_area(current_memberships(src), src.table("hr_records"))


def build_approx_tenure_median_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: members with a start date and approximate median and 90th-percentile tenure in days."""
    return approx_tenure_median_by_area(current_memberships(Sources(spark, source_dir)))


def build_approx_distinct_docs_per_requirement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requirement: exact answer rows and a sketch estimate of distinct documents answering it."""
    return approx_distinct_docs_per_requirement(Sources(spark, source_dir).table("criterion_answers"))
