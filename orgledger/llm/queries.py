"""The operators over the tables of a delivery: each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.llm import chat_format, html_text, mixing, packing, quality, simhash, topk_search, url_filter
from orgledger.llm.context_mixing import score_texts
from orgledger.llm.exact_dedup import exact_duplicates
from orgledger.llm.filter_audit import audit_filters
from orgledger.llm.scratch import Scratch
from orgledger.sources.tables import read_table

#: The whole of ``com`` is allowed and French and Spanish pages of ``net`` aren't; one site's English pages only under www.
URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def vocabulary_path() -> str:
    """The token ranks in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL, redirects and canonical links."""
    pages = read_table(spark, source_dir, "pages")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), url_filter.page_links(pages), URL_RULES, Scratch(spark, "urls"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five rows most like each fiftieth vector, by inner product of integer weights."""
    vectors = read_table(spark, source_dir, "embeddings")
    rows = vectors.select(F.col("vec_id").alias("id"), topk_search.quantised(F.col("embedding")).alias("weights")).where("weights is not null")
    return topk_search.top_k(rows, rows.where(F.col("id") % 50 == 0), k=5)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), Scratch(spark, "simhash"), shingle=3, distance=3)


def _held_out() -> Column:
    """A third of the documents, by id, whose labels are only for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~_held_out())


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; a third of the ids is held out for testing."""
    docs = read_table(spark, source_dir, "documents")
    model = quality.fit_quality(docs, training_labels(read_table(spark, source_dir, "labels")))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"), Scratch(spark, "exact"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), vocabulary_path())


def chat_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the training text of each conversation, as digests."""
    written = chat_format.format_conversations(turns).withColumns({"written": chat_format.training_text(F.col("segments")), "learned": chat_format.loss_text(F.col("segments"))})
    read = written.withColumn("turns", chat_format.read_turns(F.col("written")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("written").cast("long").alias("formatted_chars"),
        "in_order",
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, Scratch(spark, "mix")).select("doc_id", "source", "size", "source_size", "target", "taken")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), Scratch(spark, "audit"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is, by a model that a tenth of the ids is held out from."""
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(True))
    scored = score_texts(read_table(spark, source_dir, "documents").select("doc_id", learn.alias("learn"), "text"), Scratch(spark, "likelihood"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", (-F.log10(F.lit(2.0)) * F.col("bits")).alias("score"))
