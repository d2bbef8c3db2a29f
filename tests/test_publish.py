"""Published tables and views: descriptions, atomic replacement, read-back equality."""

from __future__ import annotations

import tempfile
from threading import Event, Thread

import pytest
from pyspark.sql import functions as F

from orgledger.plans import compliance, directory, jobs
from orgledger.sources.publish import materialize_table, table_description
from tests.compare import same_rows, spark_rows


def test_publish_team_directory_round_trip(spark, sf_small):
    table = jobs.build_publish_team_directory(spark, sf_small)
    assert same_rows(spark_rows(table), spark_rows(directory.build_team_directory(spark, sf_small)))
    description, columns = table_description(spark, f"{jobs.MART_DATABASE}.team_directory")
    assert description == jobs.TABLE_DESCRIPTIONS["team_directory"]
    assert columns["team_id"] == jobs.COLUMN_DESCRIPTIONS["team_id"]
    again = jobs.build_publish_team_directory(spark, sf_small)
    assert same_rows(spark_rows(again), spark_rows(table))


def test_failed_replace_keeps_previous_version(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.range(5).withColumnRenamed("id", "n")
    materialize_table(spark, first, "publish_tests.numbers", location, "numbers")
    # A build that fails part-way through writing its rows.
    broken = spark.range(10).withColumnRenamed("id", "n").where(F.assert_true(F.col("n") < 3).isNull())
    with pytest.raises(Exception):
        materialize_table(spark, broken, "publish_tests.numbers", location, "numbers")
    assert sorted(r.n for r in spark.table("publish_tests.numbers").collect()) == [0, 1, 2, 3, 4]


def test_workforce_rebuild_counts(spark, sf_small):
    counts = {r.mart: r.row_count for r in jobs.build_workforce_rebuild(spark, sf_small).collect()}
    assert set(counts) == set(jobs.TABLE_DESCRIPTIONS)
    assert counts["memberships"] == directory.build_memberships(spark, sf_small).count()
    _, columns = table_description(spark, f"{jobs.MART_DATABASE}.memberships")
    assert columns["person_key"]


def test_compliance_views_are_registered(spark, sf_small):
    counts = {r.view_name: r.row_count for r in jobs.build_compliance_views_publish(spark, sf_small).collect()}
    assert set(counts) == {"document_criteria", "activity_document_links", "activity_rollup"}
    for name, n in counts.items():
        assert spark.table(name).count() == n
        report = getattr(compliance, f"build_{name}")(spark, sf_small)
        assert same_rows(spark_rows(spark.table(name)), spark_rows(report.select(spark.table(name).columns))), name


def test_views_follow_their_tables(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = ("compliance_docs", "criterion_answers", "processing_activities", "doc_activity_links", "team_extract", "area_extract")
    for table in tables:
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")

    def counts():
        return {name: spark.table(name).count() for name in jobs.COMPLIANCE_VIEWS}

    jobs.build_compliance_views_publish(spark, folder)
    before = counts()
    for table, change in (("criterion_answers", {}), ("processing_activities", {"activity_id": F.concat(F.lit("new-"), "activity_id")})):
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").withColumns(change).write.mode("append").parquet(f"{folder}/{table}.parquet")
    added = counts()
    assert added["document_criteria"] == 2 * before["document_criteria"]
    assert added["activity_document_links"] > before["activity_document_links"] and added["activity_rollup"] == 2 * before["activity_rollup"]
    for table in ("criterion_answers", "processing_activities"):
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").limit(0).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    assert set(counts().values()) == {0}


def test_replacing_a_table_replaces_columns_and_comments(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old, new = spark.createDataFrame([(1, 2)], "a int, b int"), spark.createDataFrame([("x", 3)], "a string, c int")
    materialize_table(spark, old, "publish_tests.replaced", location, "old", {"a": "old a", "b": "old b"})
    table = materialize_table(spark, new, "publish_tests.replaced", location, "new", {"c": "new c"})
    assert table.columns == ["a", "c"] and [tuple(r) for r in table.collect()] == [("x", 3)]
    assert table_description(spark, "publish_tests.replaced") == ("new", {"a": None, "c": "new c"})


def test_reader_sees_whole_versions_while_a_table_is_replaced(spark):
    location, stop, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp"), Event(), []

    def version(i):
        return spark.range(1000).selectExpr(f"{i} AS version", f"id AS {'even' if i % 2 == 0 else 'odd'}", *[f"{i} AS again_{i}"])

    def read():
        session = spark.newSession()
        while not stop.is_set():
            try:
                table = session.table("publish_tests.polled")
                seen.append((tuple(table.columns), {tuple(r) for r in table.groupBy("version").count().collect()}))
            except Exception as error:
                seen.append((str(error), None))

    materialize_table(spark, version(0), "publish_tests.polled", location)
    reader = Thread(target=read)
    reader.start()
    for i in range(1, 8):
        materialize_table(spark, version(i), "publish_tests.polled", location, f"it's version {i}")
    stop.set()
    reader.join()
    assert seen and all(rows == {(int(columns[2][6:]), 1000)} for columns, rows in seen), seen
    assert table_description(spark, "publish_tests.polled")[0] == "it's version 7"


def test_job_that_stops_before_the_switch_keeps_the_table(spark, monkeypatch):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    materialize_table(spark, spark.range(3), "publish_tests.kept", location)
    with monkeypatch.context() as patched:
        patched.setattr("orgledger.sources.publish._point", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            materialize_table(spark, spark.range(9), "publish_tests.kept", location)
    assert spark.table("publish_tests.kept").count() == 3


def test_another_session_reads_the_views(spark, sf_tiny):
    jobs.build_compliance_views_publish(spark, sf_tiny)
    other = spark.newSession()
    assert {name: other.table(name).count() for name in jobs.COMPLIANCE_VIEWS} == {name: spark.table(name).count() for name in jobs.COMPLIANCE_VIEWS}


def test_failed_history_update_leaves_every_mart(spark, sf_tiny):
    class BrokenClusters(directory.Sources):
        def table(self, name):
            rows = super().table(name)
            return rows.withColumn("name", F.raise_error(F.lit("unreadable extract"))) if name == "cluster_extract" else rows

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = {r.mart: r.row_count for r in jobs.workforce_rebuild(spark, directory.Sources(spark, sf_tiny), location, "kept_marts").collect()}
    texts = {name: spark.sql(f"SHOW CREATE TABLE kept_marts.{name}").first()[0] for name in before}
    with pytest.raises(Exception, match="unreadable extract"):
        jobs.workforce_rebuild(spark, BrokenClusters(spark, sf_tiny), f"{location}/again", "kept_marts")
    assert {name: spark.sql(f"SHOW CREATE TABLE kept_marts.{name}").first()[0] for name in before} == texts
