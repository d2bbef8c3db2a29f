"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the pieces of the packed sequences.  :func:`run` writes every
stage's result to the shared scratch folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.llm.exact_dedup import exact_duplicates, text_sha256
from orgledger.llm.mixing import mix_sources
from orgledger.llm.packing import pack_documents
from orgledger.llm.quality import fit_quality, quality_score
from orgledger.llm.queries import training_labels, vocabulary_path
from orgledger.llm.scratch import Scratch
from orgledger.llm.simhash import fingerprints, near_duplicates
from orgledger.sources.tables import read_table

#: Stands for a missing id, so that documents without one aren't lost in joins.
NO_ID = -(1 << 63)


def _kept_rows(docs: DataFrame, kept: DataFrame, group: Column) -> DataFrame:
    """One document for each ``doc_id`` and ``group`` in ``kept``; ``group`` tells a document's group from its text.

    The id alone doesn't tell the row, as it may be missing or repeated with another text.
    """
    key = F.coalesce("doc_id", F.lit(NO_ID))
    rows = docs.withColumns({"_id": key, "_group": group})
    keys = kept.select(key.alias("_id"), F.col("group").alias("_group")).distinct()
    return rows.join(keys, ["_id", "_group"], "left_semi").dropDuplicates(["_id", "_group"]).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor."""
    model = fit_quality(docs, training_labels(read_table(spark, source_dir, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the newest of documents with equal texts."""
    groups = exact_duplicates(docs, Scratch(spark, "exact")).withColumnRenamed("text_sha256", "group")
    return _kept_rows(docs, groups.where("kept"), text_sha256(F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates(docs, Scratch(spark, "simhash"), shingle=3, distance=3).withColumnRenamed("fingerprint", "group")
    fingerprint = F.lower(F.lpad(F.hex(fingerprints(F.col("text"), 3)), 16, "0"))
    return _kept_rows(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), fingerprint)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights.

    A document that the mix takes in part is there if that part is half of it or more.
    """
    mixed = mix_sources(docs, Scratch(spark, "mix"))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a delivery; returns the pieces of the packed sequences."""
    docs, scratch = read_table(spark, source_dir, "documents"), Scratch(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, source_dir), f"stage-{i}")
        if i:
            scratch.drop(f"stage-{i - 1}")
    return docs
