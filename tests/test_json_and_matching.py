"""Member-list flattening and team-list matching on deliberately malformed rows."""

from __future__ import annotations

import random
import re

from orgledger.operators.matching import match_id_list, texts_holding_ids
from tests.plan_text import broadcasts_exploded_rows
from orgledger.operators.members import member_entries

# Made-up member lists covering the ways a delivered list can be broken.
LISTS = [
    ("ok", '[{"ident": "A1", "roles": ["DEV", "TL"]}, {"ident": "A1", "roles": []}]'),
    ("truncated", '[{"ident": "A1", "ro'),
    ("empty_text", ""),
    ("null", None),
    ("empty_list", "[]"),
    ("object", '{"ident": "A1"}'),
    ("repeated_key", '[{"ident": "A1", "ident": "A2"}]'),
    ("odd_elements", '[{"ident": 12, "roles": "DEV"}, {"ident": {"x": 1}, "roles": [{"y": 2}, "B"]}, "text", null, {"roles": null}]'),
    ("non_ascii", '[{"ident": "Å1", "roles": ["MÅLTIDSANSVARLIG"], "note": "låner ut"}]'),
]


def test_member_entries(spark):
    df = spark.createDataFrame(LISTS, "owner string, members string")
    got = sorted(
        (r.owner, r.pos, r.person_key, r.role_code, r.role_code2, r.n_roles)
        for r in member_entries(df, keep=["owner"]).collect()
    )
    assert got == [
        ("non_ascii", 0, "Å1", "måltidsansvarlig", None, 1),
        ("odd_elements", 0, "12", None, None, None),
        ("odd_elements", 1, None, None, "b", 2),
        ("odd_elements", 2, None, None, None, None),
        ("odd_elements", 3, None, None, None, None),
        ("odd_elements", 4, None, None, None, None),
        ("ok", 0, "A1", "dev", "tl", 2),
        ("ok", 1, "A1", None, None, 0),
    ]


def test_match_modes(spark):
    docs = spark.createDataFrame(
        [("d1", ["t1", "t10", "t10"]), ("d2", []), ("d3", None), ("d4", ["T1", "zz"]), ("d4", ["T1", "zz"]), ("d5", ["x_y"])],
        "doc_id string, team_ids array<string>",
    )
    teams = spark.createDataFrame([("t1", "A"), ("t10", "B"), ("x_y", "C"), ("x%", "D")], "team_id string, team_name string")

    def run(mode):
        out = match_id_list(docs, "team_ids", ["doc_id"], teams, mode=mode)
        return sorted((r.doc_id, r.team_id) for r in out.collect())

    none = None
    assert run("exact") == sorted(
        [("d1", "t1"), ("d1", "t10"), ("d2", none), ("d3", none), ("d4", none), ("d4", none), ("d5", "x_y")],
        key=repr,
    )
    assert run("substring") == sorted(
        [("d1", "t1"), ("d1", "t10"), ("d2", none), ("d3", none), ("d4", none), ("d4", none), ("d5", "x%"), ("d5", "x_y")],
        key=repr,
    )


def test_wildcard_only_id_matches_every_list(spark):
    docs = spark.createDataFrame([("d1", ["t1"]), ("d2", []), ("d3", None)], "doc_id string, team_ids array<string>")
    teams = spark.createDataFrame([("t1", "A"), ("%", "Any")], "team_id string, team_name string")
    out = match_id_list(docs, "team_ids", ["doc_id"], teams, mode="substring")
    got = sorted((r.doc_id, r.team_id) for r in out.collect())
    assert got == sorted([("d1", "%"), ("d1", "t1"), ("d2", "%"), ("d3", None)], key=repr)


def test_rows_without_key_still_get_one_result_each(spark):
    docs = spark.createDataFrame([(None, ["t1"]), (None, ["zz"])], "doc_id string, team_ids array<string>")
    teams = spark.createDataFrame([("t1", "A")], "team_id string, team_name string")
    for mode in ("exact", "substring"):
        got = sorted((r.team_ids[0], r.team_id) for r in match_id_list(docs, "team_ids", ["doc_id"], teams, mode=mode).collect())
        assert got == sorted([("t1", "t1"), ("zz", None)], key=repr), mode


def test_ids_in_texts_equal_trying_each_pair(spark):
    draw = random.Random(8)
    ids = {f"team_{i:04d}" for i in range(0, 60, 7)} | {"".join(draw.choices("ab_%é.", k=draw.randrange(0, 12))) for _ in range(60)} | {"long-id-with-1-end", "long-id-with-2-end"}
    texts = {", ".join(draw.choices(sorted(ids) + ["team-0007", "zz", "TEAM_0007"], k=draw.randrange(0, 5))) for _ in range(80)}

    def like(text: str, value: str) -> bool:
        pattern = "".join({"_": ".", "%": ".*"}.get(c, re.escape(c)) for c in value)
        return re.search(pattern, text, re.DOTALL) is not None

    frames = [spark.createDataFrame([(v,) for v in values], f"{name} string") for values, name in ((texts, "text"), ([*ids, None], "id"))]
    found = [tuple(r) for r in texts_holding_ids(*frames).collect()]
    assert sorted(found) == sorted((t, i) for t in texts for i in ids if like(t, i))


def test_ids_with_text_need_no_nested_loop(spark):
    ids = spark.range(300).selectExpr("format_string('team_%04d', id) id")
    plan = texts_holding_ids(ids.withColumnRenamed("id", "text"), ids)
    assert plan.count() == 300
    assert "NestedLoop" not in plan._jdf.queryExecution().toString() and "Cartesian" not in plan._jdf.queryExecution().toString()


def test_grams_of_texts_are_not_collected_for_a_broadcast(spark):
    ids = spark.range(300).selectExpr("format_string('team_%04d', id) id")
    assert not broadcasts_exploded_rows(texts_holding_ids(ids.withColumnRenamed("id", "text"), ids))
