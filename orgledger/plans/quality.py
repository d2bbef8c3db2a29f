"""Data-quality and load-monitoring reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgledger.operators.members import member_entries
from orgledger.plans.directory import Sources
from orgledger.sources.tables import DIRECTORY_TABLES, RUN_COL, numbered_runs


def dangling_references(
    teams: DataFrame,
    areas: DataFrame,
    persons: DataFrame,
    documents: DataFrame,
    activities: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """References that point nowhere, as distinct (kind, source_id, missing_ref).

    ``teams``, ``areas`` and ``persons`` are the current extracts.  Every check is an
    anti join on the referenced key, so each shuffles only the two key columns.
    """
    person_keys = persons.select(F.col("person_key").alias("_ref")).distinct()
    area_ids = areas.select(F.col("id").alias("_ref")).distinct()
    team_ids = teams.select(F.col("id").alias("_ref")).distinct()
    doc_ids = documents.select(F.col("doc_id").alias("_ref")).distinct()
    activity_ids = activities.select(F.col("activity_id").alias("_ref")).distinct()

    def missing(kind: str, refs: DataFrame, source: str, ref: str, targets: DataFrame) -> DataFrame:
        pairs = refs.select(F.col(source).alias("source_id"), F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
        return pairs.join(targets, "_ref", "left_anti").select(
            F.lit(kind).alias("kind"), "source_id", F.col("_ref").alias("missing_ref")
        )

    members = member_entries(teams.select("id", "members"), keep=["id"], with_roles=False)
    doc_teams = documents.select("doc_id", F.explode("team_ids").alias("team_id"))
    act_teams = activities.select("activity_id", F.explode("team_ids").alias("team_id"))
    parts = [
        missing("member", members, "id", "person_key", person_keys),
        missing("team_area", teams, "id", "area_id", area_ids),
        missing("doc_team", doc_teams, "doc_id", "team_id", team_ids),
        missing("activity_team", act_teams, "activity_id", "team_id", team_ids),
        missing("link_doc", links, "activity_id", "doc_id", doc_ids),
        missing("link_activity", links, "doc_id", "activity_id", activity_ids),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def hr_conflicts(hr: DataFrame, persons: DataFrame) -> DataFrame:
    """HR keys whose records disagree, or that the current person extract does not know."""
    variants = hr.where(F.col("person_key").isNotNull()).groupBy(
        "person_key", "gender", "age_band", "employment_type"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy("person_key").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("variants")
    )
    known = persons.select("person_key", F.lit(True).alias("_known")).distinct()
    out = per_key.join(known, "person_key", "left").select(
        "person_key", "records", "variants", F.coalesce(F.col("_known"), F.lit(False)).alias("known")
    )
    return out.where((F.col("variants") > 1) | ~F.col("known"))


def run_summary(extract: DataFrame, source: str, key: str = "id", run_col: str = RUN_COL) -> DataFrame:
    """Per run of one extract table: rows, ids, exact repeats, NULL modification times,
    and ids new or gone compared with the table's previous run.

    Rows of one run that share an id are copies, so one aggregation by run and id, without
    the other columns, gives every count of a run.  Turnover uses a window over one id's runs
    (``lag``/``lead`` of the run number), so no id list is joined against another.
    """
    copies = extract.groupBy(run_col, key).agg(F.count(F.lit(1)).alias("_n"), F.max("modified").alias("modified"))
    stats = copies.groupBy(run_col).agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct(key).alias("ids"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("modified").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("null_modified"),
    )
    runs = numbered_runs(extract, run_col)
    ids = copies.where(F.col(key).isNotNull()).select(run_col, key).distinct().join(runs, run_col)
    w = Window.partitionBy(key).orderBy("run_no")
    marked = ids.select(
        "run_no",
        F.coalesce(F.lag("run_no").over(w) == F.col("run_no") - 1, F.lit(False)).alias("_seen_before"),
        F.coalesce(F.lead("run_no").over(w) == F.col("run_no") + 1, F.lit(False)).alias("_seen_after"),
    )
    new = marked.groupBy("run_no").agg(F.count(F.when(~F.col("_seen_before"), 1)).alias("new_ids"))
    gone = marked.where(~F.col("_seen_after")).groupBy((F.col("run_no") + 1).alias("run_no")).agg(
        F.count(F.lit(1)).alias("gone_ids")
    )
    out = stats.join(runs, run_col).join(new, "run_no", "left").join(gone, "run_no", "left")
    return out.select(
        F.lit(source).alias("source"),
        run_col,
        F.col("row_count").cast("bigint").alias("row_count"),
        "ids",
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeats"),
        F.col("null_modified").cast("bigint").alias("null_modified"),
        F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint").alias("new_ids"),
        F.coalesce(F.col("gone_ids"), F.lit(0)).cast("bigint").alias("gone_ids"),
    )


def build_dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return dangling_references(
        src.current("team_extract", ["id", "area_id", "members"]),
        src.current("area_extract", ["id"]),
        src.current("person_extract", ["id", "person_key"]),
        src.table("compliance_docs"),
        src.table("processing_activities"),
        src.table("doc_activity_links"),
    )


def build_hr_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return hr_conflicts(src.table("hr_records"), src.current("person_extract", ["id", "person_key"]))


def build_extract_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per directory table and run: rows, ids, exact repeats, missing modification times, new and gone ids."""
    src = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [run_summary(src.table(t), t) for t in DIRECTORY_TABLES])
