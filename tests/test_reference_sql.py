"""Every report that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import diff, normalise, same_rows, spark_rows
from tests.conftest import duckdb_connection

SQL_DIR = Path(__file__).resolve().parents[1] / "orgledger" / "plans" / "sql"
MODULES = [
    "orgledger.plans.directory",
    "orgledger.plans.workforce",
    "orgledger.plans.compliance",
    "orgledger.plans.quality",
    "orgledger.plans.trends",
    "orgledger.plans.history",
    "orgledger.plans.jobs",
    "orgledger.streaming.answers_stream",
    "orgledger.streaming.history_stream",
    "orgledger.streaming.headcount_stream",
    "orgledger.streaming.links_stream",
]
ORDERED = {"linked_documents_sorted": "doc_no"}


def builder(name: str):
    for module in MODULES:
        found = getattr(importlib.import_module(module), f"build_{name}", None)
        if found is not None:
            return found
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def check(spark, source_dir: str, name: str):
    df = builder(name)(spark, source_dir)
    con = duckdb_connection(source_dir)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = normalise(result.fetchall())
    assert df.columns == columns, f"{name}: columns {df.columns} vs {columns}"
    actual = spark_rows(df)
    assert same_rows(actual, expected), f"{name}: {diff(actual, expected)}"
    if name in ORDERED:
        col = columns.index(ORDERED[name])
        assert [r[col] for r in actual] == [r[col] for r in expected], f"{name}: order differs"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    check(spark, sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
