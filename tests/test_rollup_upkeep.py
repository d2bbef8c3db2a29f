"""The refreshed rollup against a full rebuild, over random changes of every input."""

from __future__ import annotations

import random

from orgledger.plans.compliance import ACTIVITY_ROLLUP_COLUMNS, activity_rollup
from orgledger.plans.rollup_upkeep import StoredRollup
from tests.compare import diff, same_rows, spark_rows

ACTIVITY = (
    "activity_id string, number long, name string, status string, active boolean, purpose_code string, purpose string, department string, "
    "sections array<struct<name:string>>, team_ids array<string>, systems string, dpia_needed boolean, dpia_ref string"
)


def made_up(draw: random.Random, kind: str, i: int):
    teams = draw.choice((None, [], [f"t{draw.randrange(8)}" for _ in range(draw.randrange(1, 4))]))
    if kind == "activities":
        systems = draw.choice((None, "[]", '[{"shortName": "A"}]', '[{"shortName": "B"}, {}]', '[{"short'))
        return (f"a{i}", i, f"activity {i}", None, draw.random() < 0.9, "P", "p", None, [("s",)], teams, systems, draw.choice((None, True, False)), None)
    if kind == "documents":
        return (f"d{i}", i, teams, draw.random() < 0.8)
    return (f"t{i}", draw.choice(("red", "blue", "green")), draw.choice((None, "north", "south")))


def test_refresh_equals_rebuild(spark, tmp_path):
    draw = random.Random(4)
    sizes = {"activities": 30, "documents": 20, "teams": 8}
    tables = {kind: {i: made_up(draw, kind, i) for i in range(n)} for kind, n in sizes.items()}
    tables["links"] = {i: (f"a{draw.randrange(34)}", f"d{draw.randrange(22)}") for i in range(40)}
    schemas = {"activities": ACTIVITY, "documents": "doc_id string, number long, team_ids array<string>, active boolean", "teams": "team_id string, team_name string, area_name string", "links": "activity_id string, doc_id string"}

    def frames(rows: dict) -> dict:
        return {kind: spark.createDataFrame(list(rows[kind].values()), schemas[kind]).coalesce(1) for kind in rows}

    def inputs() -> list:
        now = frames(tables)
        return [now[k] for k in ("activities", "links", "documents", "teams")]

    stored = StoredRollup(spark, str(tmp_path), buckets=4)
    stored.build(*inputs())
    seen = set()
    for kinds in (["documents"], ["teams"], ["activities", "links"], []):
        before = {r[-1]: r for r in spark_rows(stored.read())}
        changed = {kind: {} for kind in kinds if kind != "teams"}
        for kind in kinds:
            for i in draw.sample(range(sizes.get(kind, 40) + 3), 11):
                old = tables[kind].get(i)
                tables[kind][i] = (f"a{draw.randrange(34)}", f"d{draw.randrange(22)}") if kind == "links" else made_up(draw, kind, i)
                if kind != "teams":
                    changed[kind] |= {(i, "new"): tables[kind][i]} | ({(i, "old"): old} if old else {})
        changes = stored.refresh(*inputs(), frames(changed))
        got, want = spark_rows(stored.read()), spark_rows(activity_rollup(*inputs()))
        assert same_rows(got, want), diff(got, want)
        now = {r[-1]: r for r in want}
        expected = [("added" if k not in before else "removed" if k not in now else "changed", *now.get(k, before.get(k))) for k in before.keys() | now.keys() if before.get(k) != now.get(k)]
        assert changes.columns == ["change", *ACTIVITY_ROLLUP_COLUMNS]
        assert same_rows(spark_rows(changes), expected)
        assert stored.refresh(*inputs(), frames(changed)).isEmpty()
        seen |= {r[0] for r in expected}
    assert seen == {"added", "changed", "removed"}
