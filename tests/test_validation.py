"""Input checks: extract validation, strict staging, and the role dimension."""

from __future__ import annotations

import datetime as dt

import pytest

from orgledger.plans.history import quarantine_rows, validation_reasons
from orgledger.sources.roles import load_seed_csv, role_codes_checked
from orgledger.sources.store import VersionedStore
from orgledger.sources.staging import stage_with_timestamp

RUN = dt.datetime(2024, 9, 2, tzinfo=dt.timezone.utc)


def test_validation_reasons(spark):
    # Made-up extract rows breaking each rule once, plus exact copies and a valid row.
    rows = spark.createDataFrame(
        [
            (None, "x", "2024-01-01T00:00:00", RUN),
            ("d", "one", "2024-01-01T00:00:00", RUN),
            ("d", "two", "2024-01-01T00:00:00", RUN),
            ("n", "x", None, RUN),
            ("b", "x", "not a time", RUN),
            ("ok", "x", "2024-01-01T00:00:00.123456", RUN),
            ("ok", "x", "2024-01-01T00:00:00.123456", RUN),
        ],
        "id string, name string, modified string, extracted_at timestamp",
    )
    got = sorted((r.id or "", r.reason) for r in validation_reasons(rows).where("reason is not null").collect())
    assert got == [("", "null_id"), ("b", "bad_modified"), ("d", "duplicate_id"), ("d", "duplicate_id"), ("n", "null_modified")]


def test_staging_reads_utc_and_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2024-09-02T01:02:03",), ("2024-09-02T01:02:03.5",), (None,)], "modified string")
    staged = [r.modified_ts for r in stage_with_timestamp(good).collect()]
    assert staged[0].replace(tzinfo=None) == dt.datetime(2024, 9, 2, 1, 2, 3)
    assert staged[2] is None
    bad = spark.createDataFrame([("yesterday",)], "modified string")
    with pytest.raises(Exception):
        stage_with_timestamp(bad).collect()


def test_role_codes_must_be_unique(spark):
    fine = spark.createDataFrame([("a", "A", "T"), ("b", "B", "T")], "code string, role string, role_type string")
    assert sorted(r.code for r in role_codes_checked(fine).collect()) == ["a", "b"]
    repeated = spark.createDataFrame([("a", "A", "T"), ("b", "A", "T")], "code string, role string, role_type string")
    with pytest.raises(Exception):
        role_codes_checked(repeated).collect()
    with pytest.raises(Exception):
        role_codes_checked(repeated).count()
    with pytest.raises(Exception):
        role_codes_checked(repeated).select("role", "role_type").collect()


def test_an_empty_extract_fails_and_quarantine_is_stored(spark, tmp_path):
    schema = "id string, modified string, extracted_at timestamp"
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(ValueError):
        quarantine_rows(spark.createDataFrame([], schema), store)
    quarantine_rows(spark.createDataFrame([("a", None, RUN), ("b", "2024-01-01T00:00:00", RUN)], schema), store)
    assert [(r.id, r.reason) for r in store.read_latest().collect()] == [("a", "null_modified")]


def test_seed_csv_keeps_text(spark, tmp_path):
    # A made-up role dimension as a seed file, with a non-ASCII code.
    path = tmp_path / "roles.csv"
    path.write_text("code,role,role_type\ndeveloper,Developer,Engineering\nmåltidsansvarlig,Måltidsansvarlig,Other\n", encoding="utf-8")
    got = sorted(tuple(r) for r in load_seed_csv(spark, str(path)).collect())
    assert got == [("developer", "Developer", "Engineering"), ("måltidsansvarlig", "Måltidsansvarlig", "Other")]
