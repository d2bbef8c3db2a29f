"""Source tables: where they live, which columns a report needs, and extract runs.

A directory table (teams, areas, persons, clusters) is delivered as repeated *full*
extracts; every row carries the run time ``extracted_at``.  The *current* extract is
the rows of the latest run, identical rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COL = "extracted_at"

# Columns each report relies on; other delivered columns are carried along untouched.
REQUIRED_COLUMNS = {
    "team_extract": ("id", "name", "status", "team_type", "area_id", "members", "modified", RUN_COL),
    "area_extract": ("id", "name", "status", "area_type", "members", "modified", RUN_COL),
    "person_extract": ("id", "person_key", "name", "start_date", "resource_type", "modified", RUN_COL),
    "cluster_extract": ("id", "name", "modified", RUN_COL),
    "hr_records": ("person_key", "gender", "age_band", "employment_type"),
    "role_codes": ("code", "role", "role_type"),
    "compliance_docs": ("doc_id", "number", "title", "department", "team_ids", "active", "changed_at"),
    "criterion_answers": (
        "doc_id",
        "topic",
        "requirement_no",
        "criterion_id",
        "criterion_status",
        "met",
        "documented",
        "justification",
        "active",
        "changed_at",
    ),
    "processing_activities": (
        "activity_id",
        "number",
        "name",
        "status",
        "active",
        "purpose_code",
        "purpose",
        "department",
        "sections",
        "team_ids",
        "systems",
        "dpia_needed",
        "dpia_ref",
        "changed_at",
    ),
    "doc_activity_links": (
        "doc_id",
        "activity_id",
        "n_relevant",
        "n_documented",
        "n_in_progress",
        "n_not_started",
    ),
}

DIRECTORY_TABLES = ("team_extract", "area_extract", "person_extract", "cluster_extract")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table and check that the columns the reports use are present."""
    df = spark.read.parquet(table_path(source_dir, name))
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once (a delivered run may repeat rows exactly)."""
    return df.distinct()


def latest_run(df: DataFrame, run_col: str = RUN_COL) -> Column:
    """The latest run time as a scalar subquery (evaluated by Spark, not the driver)."""
    return df.select(F.max(run_col)).scalar()


def current_extract(df: DataFrame, columns: list[str] | None = None, run_col: str = RUN_COL, key: str = "id") -> DataFrame:
    """Rows of the latest run, identical rows once.

    With ``columns`` only those (plus the key) are kept before de-duplicating, so the
    shuffle carries what the report reads rather than every delivered column.  Rows of
    one run that share a key are copies, so this equals de-duplicating whole rows.
    """
    latest = df.where(F.col(run_col) == latest_run(df, run_col))
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        latest = latest.select(*keep)
    return distinct_rows(latest)






def numbered_runs(df: DataFrame, run_col: str = RUN_COL) -> DataFrame:
    """Distinct run times with ``run_no`` = 1, 2, ... in time order.

    The window has no partition key, which is fine: it ranks only the handful of
    distinct run times, never the extract rows.
    """
    from pyspark.sql import Window

    runs = df.select(run_col).distinct()
    return runs.withColumn("run_no", F.row_number().over(Window.orderBy(run_col)))
