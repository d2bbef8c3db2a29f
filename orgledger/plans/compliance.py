"""Compliance reports: documents, criterion answers, processing activities and teams.

Owning teams are resolved against the team directory (all statuses) by exact id by
default; the ``substring`` variants apply the containment rule over the joined id list
(see :mod:`orgledger.operators.matching`).  Team lists are resolved once per document or
activity, before any fan-out to answers or links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.functions.json import json_array, json_text
from orgledger.functions.labels import (
    NO_TEAM_LABEL,
    activity_no,
    catalog_url,
    coalesce_default,
    compliance_url,
    criterion_label,
    doc_no,
    doc_url,
    dpia_need_label,
    dpia_reference_label,
    requirement_status,
    sorted_distinct_text,
)
from orgledger.operators.matching import explode_ids_outer, match_id_list, team_names_by_list
from orgledger.plans.directory import TEAM_LEVEL, Sources, current_directory, current_memberships

DOCUMENT_CRITERIA_COLUMNS = (
    "doc_no",
    "criterion",
    "criterion_status",
    "requirement_no",
    "met",
    "documented",
    "requirement_status",
    "topic",
    "doc_title",
    "team_name",
    "area_name",
    "department",
    "justification",
    "doc_url",
    "doc_id",
)
ACTIVITY_LINK_COLUMNS = (
    "activity_no",
    "doc_no",
    "team_name",
    "area_name",
    "doc_department",
    "activity_name",
    "department",
    "status",
    "active",
    "purpose",
    "dpia_need",
    "dpia_reference",
    "n_relevant",
    "n_documented",
    "n_in_progress",
    "n_not_started",
    "doc_title",
    "team_id",
    "catalog_url",
    "compliance_url",
    "activity_id",
    "doc_id",
)
ACTIVITY_ROLLUP_COLUMNS = (
    "activity_no",
    "department",
    "section",
    "teams",
    "team_areas",
    "doc_nos",
    "doc_teams",
    "doc_areas",
    "activity_name",
    "purpose",
    "status",
    "systems",
    "dpia_need",
    "dpia_reference",
    "number",
    "catalog_url",
    "compliance_url",
)


def _lookup(directory: DataFrame) -> DataFrame:
    return directory.select("team_id", "team_name", "area_name")


def active(df: DataFrame) -> DataFrame:
    """Rows flagged active; false and NULL are dropped."""
    return df.where(F.col("active"))


def document_teams(documents: DataFrame, directory: DataFrame, match: str = "exact") -> DataFrame:
    """Active document rows times their matched teams (one NULL-team row when none)."""
    return match_id_list(active(documents), "team_ids", ["doc_id"], _lookup(directory), mode=match)


def document_criteria(
    documents: DataFrame, answers: DataFrame, directory: DataFrame, match: str = "exact"
) -> DataFrame:
    """One row per active document, active answer with a topic, and matched team."""
    docs = document_teams(documents, directory, match).select(
        "doc_id", "number", "title", "department", "team_name", "area_name"
    )
    answered = active(answers).where(F.col("topic").isNotNull()).select(
        "doc_id", "topic", "requirement_no", "criterion_id", "criterion_status", "met", "documented", "justification"
    )
    joined = docs.join(answered, "doc_id", "inner")
    return joined.select(
        doc_no("number").alias("doc_no"),
        criterion_label().alias("criterion"),
        "criterion_status",
        "requirement_no",
        "met",
        "documented",
        requirement_status().alias("requirement_status"),
        "topic",
        F.col("title").alias("doc_title"),
        coalesce_default("team_name", NO_TEAM_LABEL).alias("team_name"),
        "area_name",
        "department",
        "justification",
        doc_url().alias("doc_url"),
        "doc_id",
    )


def activity_document_links(
    activities: DataFrame,
    links: DataFrame,
    documents: DataFrame,
    directory: DataFrame,
    match: str = "exact",
) -> DataFrame:
    """One row per active activity, matched team and document link; keeps activities
    without team or link, and links whose document is not active (NULL document fields)."""
    acts = match_id_list(active(activities), "team_ids", ["activity_id"], _lookup(directory), mode=match)
    link_rows = links.select("activity_id", "doc_id", "n_relevant", "n_documented", "n_in_progress", "n_not_started")
    docs = active(documents).select(
        F.col("doc_id").alias("_doc_key"),
        doc_no("number").alias("doc_no"),
        F.col("title").alias("doc_title"),
        F.col("department").alias("doc_department"),
    )
    joined = acts.join(link_rows, "activity_id", "left")
    joined = joined.join(docs, joined["doc_id"] == docs["_doc_key"], "left")
    return joined.select(
        activity_no("number").alias("activity_no"),
        "doc_no",
        "team_name",
        "area_name",
        "doc_department",
        F.col("name").alias("activity_name"),
        "department",
        "status",
        "active",
        "purpose",
        dpia_need_label().alias("dpia_need"),
        dpia_reference_label().alias("dpia_reference"),
        "n_relevant",
        "n_documented",
        "n_in_progress",
        "n_not_started",
        "doc_title",
        "team_id",
        catalog_url().alias("catalog_url"),
        compliance_url().alias("compliance_url"),
        "activity_id",
        "doc_id",
    )


def system_names(systems: str = "systems"):
    """Short names of the systems JSON array in order, skipping non-scalar names."""
    names = F.transform(json_array(systems), lambda e: json_text(e, "$.shortName"))
    return F.filter(names, lambda n: n.isNotNull())


def activity_rollup(
    activities: DataFrame, links: DataFrame, documents: DataFrame, directory: DataFrame, with_id: bool = False
) -> DataFrame:
    """One row per active activity with at least one system, listing its teams, their
    areas, linked active documents and those documents' teams and areas.  ``with_id`` puts
    ``activity_id`` in front.

    Each list is built by its own aggregation at activity grain and then joined, so the
    teams x systems x documents product of a single join never materialises.
    """
    lookup = _lookup(directory)
    acts = active(activities).where(F.size(json_array("systems")) > 0)

    team_lists = team_names_by_list(acts, "activity_id", "team_ids", lookup).groupBy("activity_id").agg(
        sorted_distinct_text(F.collect_set("team_name")).alias("teams"),
        sorted_distinct_text(F.collect_set("area_name")).alias("team_areas"),
    )
    docs = active(documents).select("doc_id", "number", "team_ids")
    linked = links.select("activity_id", "doc_id").distinct().join(
        acts.select("activity_id"), "activity_id", "left_semi"
    )
    linked_docs = linked.join(docs, "doc_id", "inner")
    doc_lists = linked_docs.groupBy("activity_id").agg(
        sorted_distinct_text(F.collect_set(doc_no("number"))).alias("doc_nos")
    )
    doc_team_pairs = team_names_by_list(docs.select("doc_id", "team_ids").distinct(), "doc_id", "team_ids", lookup)
    doc_team_lists = (
        linked.join(doc_team_pairs, "doc_id", "inner")
        .groupBy("activity_id")
        .agg(
            sorted_distinct_text(F.collect_set("team_name")).alias("doc_teams"),
            sorted_distinct_text(F.collect_set("area_name")).alias("doc_areas"),
        )
    )

    names = system_names("systems")
    repeats = F.greatest(F.coalesce(F.size("team_ids"), F.lit(0)), F.lit(1))
    repeated = F.flatten(F.array_repeat(names, repeats))
    systems = F.when(F.size(names) > 0, F.array_join(repeated, ", "))

    out = (
        acts.join(team_lists, "activity_id", "left")
        .join(doc_lists, "activity_id", "left")
        .join(doc_team_lists, "activity_id", "left")
    )
    return out.select(
        *["activity_id"] * with_id,
        activity_no("number").alias("activity_no"),
        "department",
        F.get(F.col("sections"), 0)["name"].alias("section"),
        "teams",
        "team_areas",
        "doc_nos",
        "doc_teams",
        "doc_areas",
        F.col("name").alias("activity_name"),
        "purpose",
        "status",
        systems.alias("systems"),
        dpia_need_label().alias("dpia_need"),
        dpia_reference_label().alias("dpia_reference"),
        "number",
        catalog_url().alias("catalog_url"),
        compliance_url().alias("compliance_url"),
    )


def document_team_matches(documents: DataFrame, directory: DataFrame, match: str = "exact") -> DataFrame:
    return document_teams(documents, directory, match).select("doc_id", "number", "team_id", "team_name", "area_name")


def activity_team_entries(activities: DataFrame, directory: DataFrame) -> DataFrame:
    acts = active(activities).select("activity_id", "team_ids")
    entries = explode_ids_outer(acts, "team_ids", _lookup(directory))
    return entries.select("activity_id", "pos", "team_id", "team_name", "area_name")


def activity_systems_text(activities: DataFrame) -> DataFrame:
    names = system_names("systems")
    return active(activities).select(
        "activity_id",
        F.size(json_array("systems")).alias("n_systems"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("systems_text"),
    )


def linked_documents_sorted(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct links with document numbers, sorted by number text descending (NULLs last).

    The ids after it let Spark split the many links without a number over several tasks.
    """
    pairs = links.select("activity_id", "doc_id").distinct()
    docs = active(documents).select(F.col("doc_id").alias("_doc_key"), doc_no("number").alias("doc_no"))
    joined = pairs.join(docs, pairs["doc_id"] == docs["_doc_key"], "left")
    return joined.select("activity_id", "doc_id", "doc_no").orderBy(F.col("doc_no").desc_nulls_last(), "activity_id", "doc_id")


def criteria_per_document(answers: DataFrame) -> DataFrame:
    """Per (document, requirement, criterion) over active answers: whether any answer is
    met, documented, and both.  Partial aggregation keeps hot documents cheap."""
    def flag(c):
        return F.max(F.when(c, 1).otherwise(0))

    return active(answers).groupBy("doc_id", "requirement_no", "criterion_id").agg(
        flag(F.col("met")).alias("_met"),
        flag(F.col("documented")).alias("_documented"),
        flag(F.col("met") & F.col("documented")).alias("_both"),
    )


def team_compliance_summary(directory: DataFrame, documents: DataFrame, answers: DataFrame) -> DataFrame:
    """Per directory team: active documents owned, their distinct active criteria, and
    how many of those have an answer that is met and documented."""
    owned = team_names_by_list(
        active(documents).select("doc_id", "team_ids").distinct(), "doc_id", "team_ids", directory.select("team_id")
    ).distinct()
    per_doc = criteria_per_document(answers).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_criteria"), F.sum("_both").alias("_met_documented")
    )
    per_team = (
        owned.join(per_doc, "doc_id", "left")
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.coalesce(F.sum("_criteria"), F.lit(0)).cast("bigint").alias("criteria"),
            F.coalesce(F.sum("_met_documented"), F.lit(0)).cast("bigint").alias("met_documented"),
        )
    )
    out = directory.select("team_id", "team_name", "area_name").join(per_team, "team_id", "left")
    return out.select(
        "team_id",
        "team_name",
        "area_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("documents", "criteria", "met_documented")],
    )


def activities_without_documents(activities: DataFrame, links: DataFrame, documents: DataFrame) -> DataFrame:
    acts = active(activities)
    live_docs = active(documents).select("doc_id").distinct()
    covered = links.select("activity_id", "doc_id").join(live_docs, "doc_id", "left_semi").select("activity_id")
    link_counts = links.groupBy("activity_id").agg(F.count(F.lit(1)).alias("links"))
    uncovered = acts.join(covered, "activity_id", "left_anti").join(link_counts, "activity_id", "left")
    return uncovered.select(
        "activity_id",
        activity_no("number").alias("activity_no"),
        "name",
        "department",
        F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("links"),
    )


def dpia_gaps(activities: DataFrame) -> DataFrame:
    need, ref = F.col("dpia_needed"), F.col("dpia_ref")
    gap = F.when(need & ref.isNull(), F.lit("reference missing")).when(need.isNull(), F.lit("need unknown"))
    return active(activities).select(
        "activity_id", activity_no("number").alias("activity_no"), "department", gap.alias("gap")
    ).where(F.col("gap").isNotNull())


def activity_dpia_labels(activities: DataFrame) -> DataFrame:
    return activities.select(
        "activity_id", dpia_need_label().alias("dpia_need"), dpia_reference_label().alias("dpia_reference")
    )


def answer_requirement_labels(answers: DataFrame, documents: DataFrame) -> DataFrame:
    docs = active(documents).select("doc_id", "number")
    joined = active(answers).join(docs, "doc_id", "inner")
    return joined.select(
        "doc_id",
        doc_no("number").alias("doc_no"),
        criterion_label().alias("criterion"),
        "met",
        "documented",
        requirement_status().alias("requirement_status"),
    )


def latest_answer_versions(answers: DataFrame) -> DataFrame:
    """Newest version per (document, requirement, criterion); ties prefer active rows."""
    newest = F.max(
        F.struct(
            F.col("changed_at").alias("changed_at"),
            F.col("active").alias("active"),
            F.col("criterion_status").alias("criterion_status"),
            F.col("met").alias("met"),
            F.col("documented").alias("documented"),
        )
    )
    grouped = answers.groupBy("doc_id", "requirement_no", "criterion_id").agg(
        newest.alias("_top"), F.count(F.lit(1)).alias("versions")
    )
    return grouped.select(
        "doc_id",
        "requirement_no",
        "criterion_id",
        "_top.criterion_status",
        "_top.met",
        "_top.documented",
        "_top.active",
        "_top.changed_at",
        "versions",
    )


def requirement_fulfilment_by_topic(answers: DataFrame, documents: DataFrame) -> DataFrame:
    live_docs = active(documents).select("doc_id")
    rows = active(answers).where(F.col("topic").isNotNull()).join(live_docs, "doc_id", "left_semi")
    def count_if(c):
        return F.count(F.when(c, 1))

    out = rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("answers"),
        count_if(F.col("met")).alias("met"),
        count_if(F.col("documented")).alias("documented"),
        count_if(F.col("met") & F.col("documented")).alias("met_and_documented"),
    )
    return out.withColumn("met_share", F.col("met") / F.col("answers"))


def document_answer_coverage(documents: DataFrame, answers: DataFrame) -> DataFrame:
    docs = active(documents).groupBy("doc_id").agg(F.min("number").alias("_number"))
    per_doc = criteria_per_document(answers).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("criteria"),
        F.sum("_met").alias("met"),
        F.sum("_documented").alias("documented"),
        (F.count(F.lit(1)) - F.sum("_both")).alias("open_criteria"),
    )
    out = docs.join(per_doc, "doc_id", "left")
    return out.select(
        "doc_id",
        doc_no("_number").alias("doc_no"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("criteria", "met", "documented", "open_criteria")],
    )


def compliance_follow_up(
    documents: DataFrame, answers: DataFrame, directory: DataFrame, memberships: DataFrame, leading: str = "Leadership"
) -> DataFrame:
    """Whom to ask about each active document with open criteria: its teams and their leaders.

    ``memberships`` has the team ids of its rows.  A team without a leader and a document
    without a known team stay, with NULLs.
    """
    open_docs = document_answer_coverage(documents, answers).where("open_criteria > 0").select("doc_id", "doc_no", "open_criteria")
    owners = active(documents).select("doc_id", F.explode("team_ids").alias("team_id")).distinct()
    teams = owners.join(directory.select("team_id", "team_name", "area_name"), "team_id")
    leads = (F.col("role_type") == leading) | (F.col("role_type2") == leading)
    leaders = memberships.where((F.col("level") == TEAM_LEVEL) & leads).select("team_id", "person_key", "person_name").distinct()
    contacts = teams.join(leaders, "team_id", "left")
    return open_docs.join(contacts, "doc_id", "left").select(
        "doc_id", "doc_no", "open_criteria", "team_id", "team_name", "area_name", "person_key", "person_name"
    )


def compliance_progress_by_department(activities: DataFrame, links: DataFrame) -> DataFrame:
    acts = active(activities).select("activity_id", "department")
    rows = links.distinct().join(acts, "activity_id", "inner")
    out = rows.groupBy("department").agg(
        F.count_distinct("activity_id").alias("activities"),
        F.count(F.lit(1)).alias("links"),
        *[F.sum(c).alias(c) for c in ("n_relevant", "n_documented", "n_in_progress", "n_not_started")],
    )
    share = F.when(F.col("n_relevant") != 0, F.col("n_documented") / F.col("n_relevant"))
    return out.withColumn("documented_share", share)


def teams_without_compliance(directory: DataFrame, documents: DataFrame, activities: DataFrame) -> DataFrame:
    owned = (
        active(documents)
        .select(F.explode("team_ids").alias("team_id"))
        .unionByName(active(activities).select(F.explode("team_ids").alias("team_id")))
        .distinct()
    )
    teams = directory.where(F.col("team_status") == "ACTIVE").select("team_id", "team_name", "area_name")
    return teams.join(owned, "team_id", "left_anti")


def build_document_criteria(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return document_criteria(src.table("compliance_docs"), src.table("criterion_answers"), current_directory(src))


def build_document_criteria_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document-criteria report with owning teams matched by id containment in the joined list."""
    src = Sources(spark, source_dir)
    return document_criteria(
        src.table("compliance_docs"), src.table("criterion_answers"), current_directory(src), match="substring"
    )


def build_activity_document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return activity_document_links(
        src.table("processing_activities"), src.table("doc_activity_links"), src.table("compliance_docs"), current_directory(src)
    )


def build_activity_document_links_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity-document link report with owning teams matched by id containment in the joined list."""
    src = Sources(spark, source_dir)
    return activity_document_links(
        src.table("processing_activities"),
        src.table("doc_activity_links"),
        src.table("compliance_docs"),
        current_directory(src),
        match="substring",
    )


def build_activity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return activity_rollup(
        src.table("processing_activities"), src.table("doc_activity_links"), src.table("compliance_docs"), current_directory(src)
    )


def build_document_team_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active documents resolved to their owning directory teams by exact id."""
    src = Sources(spark, source_dir)
    return document_team_matches(src.table("compliance_docs"), current_directory(src))


def build_document_team_matches_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active documents resolved to directory teams whose id occurs in the joined team list."""
    src = Sources(spark, source_dir)
    return document_team_matches(src.table("compliance_docs"), current_directory(src), match="substring")


def build_activity_team_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per team-list entry of every active activity, resolved against the directory."""
    src = Sources(spark, source_dir)
    return activity_team_entries(src.table("processing_activities"), current_directory(src))


def build_activity_systems_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active activity's system short names in order, and the number of listed systems."""
    return activity_systems_text(Sources(spark, source_dir).table("processing_activities"))


def build_linked_documents_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return linked_documents_sorted(src.table("doc_activity_links"), src.table("compliance_docs"))


def build_team_compliance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return team_compliance_summary(current_directory(src), src.table("compliance_docs"), src.table("criterion_answers"))


def build_activities_without_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active processing activities linked to no active compliance document, with their link counts."""
    src = Sources(spark, source_dir)
    return activities_without_documents(
        src.table("processing_activities"), src.table("doc_activity_links"), src.table("compliance_docs")
    )


def build_dpia_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active activities whose impact-assessment need is unknown, or needed without a reference."""
    return dpia_gaps(Sources(spark, source_dir).table("processing_activities"))


def build_activity_dpia_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impact-assessment need and reference labels of every processing activity."""
    return activity_dpia_labels(Sources(spark, source_dir).table("processing_activities"))


def build_answer_requirement_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active answers of active documents with document number, criterion label and requirement status."""
    src = Sources(spark, source_dir)
    return answer_requirement_labels(src.table("criterion_answers"), src.table("compliance_docs"))


def build_latest_answer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_answer_versions(Sources(spark, source_dir).table("criterion_answers"))


def build_requirement_fulfilment_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: active answers of active documents that are met, documented, or both."""
    src = Sources(spark, source_dir)
    return requirement_fulfilment_by_topic(src.table("criterion_answers"), src.table("compliance_docs"))


def build_document_answer_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active document: criteria answered, met, documented and still open."""
    src = Sources(spark, source_dir)
    return document_answer_coverage(src.table("compliance_docs"), src.table("criterion_answers"))


def build_compliance_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active documents with open criteria, their owning teams and the leaders to contact."""
    src = Sources(spark, source_dir)
    members = current_memberships(src, with_ids=True)
    return compliance_follow_up(src.table("compliance_docs"), src.table("criterion_answers"), current_directory(src), members)


def build_compliance_progress_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct document links of active activities summed per activity department."""
    src = Sources(spark, source_dir)
    return compliance_progress_by_department(src.table("processing_activities"), src.table("doc_activity_links"))


def build_teams_without_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active directory teams owning no active compliance document and no active activity."""
    src = Sources(spark, source_dir)
    return teams_without_compliance(current_directory(src), src.table("compliance_docs"), src.table("processing_activities"))
