"""The guarded history job against the plain-Python model, applied to the accepted runs."""

from __future__ import annotations

import datetime as dt
import random

from orgledger.plans.guard import guarded_run
from tests.compare import normalise, same_rows, spark_rows
from tests.history_model import replay

UTC = dt.timezone.utc


def test_refuses_broken_runs_and_continues(spark, tmp_path):
    draw = random.Random(2)
    runs, rows = {}, []
    for day, share in enumerate((1, 0.9, 0.2, 0.8, 0, 0.9, 0.55, 0.3), 1):
        run = dt.datetime(2024, 1, day, tzinfo=UTC)
        delivered = [{"id": f"k{i}", "modified": draw.choice((None, f"2024-01-0{draw.randrange(1, 9)}T01:00:00"))} for i in range(60) if draw.random() < share]
        runs[run] = delivered
        rows += [(r["id"], r["modified"], run) for r in delivered] * 2
    expected, accepted = [], {}
    for run, delivered in runs.items():
        now = [v for v in replay(accepted)[0] if v["valid_to"] is None]
        missing = len({v["id"] for v in now} - {r["id"] for r in delivered})
        if not delivered or 2 * missing > len(now):
            expected.append(("team", run, True, len(now), missing, 0, 0, len(now)))
            continue
        accepted[run] = delivered
        versions, changes = replay(accepted)
        inserted = sum(c[2] == "insert" for c in changes)
        expected.append(("team", run, False, len(now), missing, inserted, len(changes) - inserted, sum(v["valid_to"] is None for v in versions)))
    assert {e[2] for e in expected} == {True, False}
    extracts = {"team": spark.createDataFrame(rows, "id string, modified string, extracted_at timestamp")}
    due = {"team": [int(run.timestamp() * 1e6) for run in runs]}
    found = spark_rows(guarded_run(spark, extracts, due, str(tmp_path)))
    assert same_rows(found, normalise(expected)), (found, normalise(expected))
