"""Stores that keep rows by key, and archives of deliveries with changing columns."""

from __future__ import annotations

from pathlib import Path

import pytest

from orgledger.sources.archive import Archive
from orgledger.sources.store import KeyedStore


def test_update_leaves_other_buckets_alone(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["k"], buckets=8)
    assert store.read() is None
    model = {k: [(k, n) for n in range(2)] for k in (*range(40), None)}
    store.update(spark.createDataFrame([r for rows in model.values() for r in rows], "k long, v long"))
    first = {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in Path(tmp_path).rglob("*.parquet")}
    for new, gone in (([(3, 7), (None, 8)], [5]), ([], [3]), ([(90, 1)], [])):
        store.update(spark.createDataFrame(new, "k long, v long"), replaced=spark.createDataFrame([(k,) for k in gone], "k long"))
        model = {k: rows for k, rows in model.items() if k not in gone and k not in dict(new)} | {r[0]: [r] for r in new}
        newest = max(tmp_path.iterdir())
        assert len(list(newest.glob("_bucket=*"))) <= len(new) + len(gone)
        assert sorted(map(str, map(tuple, store.read().collect()))) == sorted(str(r) for rows in model.values() for r in rows)
    assert first.items() <= {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in Path(tmp_path).rglob("*.parquet")}.items()
    with pytest.raises(ValueError, match="8 buckets"):
        KeyedStore(spark, str(tmp_path), ["k"], buckets=4).read()


def test_rows_can_all_go(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["k"], buckets=2)
    store.update(spark.createDataFrame([(1, "a")], "k long, v string"))
    store.update(spark.createDataFrame([], "k long, v string"), replaced=spark.createDataFrame([(1,)], "k long"))
    assert store.read().columns == ["k", "v"] and store.read().isEmpty()


def test_versions_stay_readable_while_columns_change(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    assert archive.add(spark.createDataFrame([(1, "a"), (1, "a")], "n int, `odd.name` string")) == 1
    assert archive.add(spark.createDataFrame([], "n int, `odd.name` string")) == 2
    assert archive.add(spark.createDataFrame([(1 << 40, 1.5)], "N long, extra double")) == 3
    assert archive.add(spark.createDataFrame([(2, 0.5)], "n smallint, extra float")) == 4
    old, new = archive.read(2), archive.read(4)
    assert (old.dtypes, new.dtypes) == ([("n", "int"), ("odd.name", "string")], [("n", "bigint"), ("odd.name", "string"), ("extra", "double")])
    assert [tuple(r) for r in old.collect()] == [(1, "a"), (1, "a")]
    assert sorted(map(str, map(tuple, new.collect()))) == sorted(map(str, [(1, "a", None), (1, "a", None), (1 << 40, None, 1.5), (2, None, 0.5)]))
    profile = {(r.version, r.column_name): (r.column_type, r.row_count, r.filled) for r in archive.profile().collect()}
    assert len(profile) == 2 + 2 + 3 + 3
    assert profile[2, "odd.name"] == ("string", 2, 2) and profile[3, "extra"] == ("double", 3, 1) and profile[4, "n"] == ("bigint", 4, 4)


def test_refused_and_stopped_deliveries_change_nothing(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(spark.createDataFrame([(1,)], "n int"))
    with pytest.raises(ValueError, match="column n was int and can't become string"):
        archive.add(spark.createDataFrame([("1",)], "n string"))
    spark.createDataFrame([(2,)], "n int").write.parquet(archive.store.begin())  # stopped before it was finished
    assert archive.versions() == 1 and [tuple(r) for r in archive.read(1).collect()] == [(1,)]
    with pytest.raises(ValueError, match="versions 1 to 1"):
        archive.read(2)
