"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from orgledger.functions.time import tenure_days
from orgledger.plans import approx, directory, workforce


def test_persons_by_area_exact_for_small_groups(spark, sf_small):
    got = {tuple(r[:3]): r[3] for r in approx.build_approx_persons_by_area(spark, sf_small).collect()}
    want = {tuple(r[:3]): r[3] for r in workforce.build_area_gender_employment(spark, sf_small).collect()}
    assert set(got) == set(want)
    for group, exact in want.items():
        if exact < 100:
            assert got[group] == exact
        else:
            assert abs(got[group] - exact) <= 0.05 * exact


def test_distinct_sketch_on_large_groups(spark):
    # Made-up keys: three groups with 50, 20 000 and 200 000 distinct values, repeated.
    rows = spark.range(0, 600_000).select(
        F.when(F.col("id") < 100, F.lit("small")).when(F.col("id") < 100_000, F.lit("mid")).otherwise(F.lit("big")).alias("g"),
        F.when(F.col("id") < 100, F.col("id") % 50)
        .when(F.col("id") < 100_000, F.col("id") % 20_000)
        .otherwise(F.col("id") % 200_000)
        .cast("string")
        .alias("k"),
    )
    got = rows.groupBy("g").agg(approx.approx_distinct("k").alias("n"), F.count_distinct("k").alias("x")).collect()
    for r in got:
        assert abs(r.n - r.x) <= 0.05 * r.x, r
    assert {r.g: r.n for r in got}["small"] == 50


def test_distinct_docs_per_requirement(spark, sf_small):
    answers = spark.read.parquet(f"{sf_small}/criterion_answers.parquet")
    exact = {r[0]: (r[1], r[2]) for r in answers.groupBy("requirement_no").agg(F.count("*"), F.count_distinct("doc_id")).collect()}
    for r in approx.build_approx_distinct_docs_per_requirement(spark, sf_small).collect():
        answers_n, docs_n = exact[r.requirement_no]
        assert r.answers == answers_n
        assert abs(r.docs - docs_n) <= 0.05 * docs_n


def test_tenure_quantiles_rank_error(spark, sf_small):
    members = directory.build_memberships(spark, sf_small)
    days = members.where(F.col("start_date").isNotNull()).select(
        "area_name", tenure_days("start_date", workforce.AS_OF).alias("d")
    )
    values: dict[str, list[int]] = {}
    for r in days.collect():
        values.setdefault(r.area_name, []).append(r.d)
    for r in approx.build_approx_tenure_median_by_area(spark, sf_small).collect():
        group = sorted(values[r.area_name])
        n = len(group)
        assert r.members == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, (r.area_name, q, got)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
