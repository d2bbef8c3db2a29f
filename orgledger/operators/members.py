"""Flattening the member lists that teams and areas deliver as JSON text.

A member list looks like ``[{"ident": "A000123", "roles": ["DEVELOPER", ...]}, ...]``.
Each array element becomes one row; unreadable text, text that is not an array, and
objects repeating a key give no rows.  A person listed twice gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.functions.json import json_array, json_list_size, json_text


def member_entries(df: DataFrame, keep: list[str], members: str = "members", with_roles: bool = True) -> DataFrame:
    """One row per element of ``members``: the ``keep`` columns plus

    ``pos`` (0-based), ``person_key`` (the element's scalar ``ident``), ``role_code`` and
    ``role_code2`` (first and second role, lower-cased) and ``n_roles`` (length of
    ``roles`` when it is an array).  Runs per row, with no shuffle.
    """
    exploded = df.select(*keep, F.posexplode(json_array(members)).alias("pos", "_member"))
    cols = [*keep, "pos", json_text("_member", "$.ident").alias("person_key")]
    if with_roles:
        cols += [
            F.lower(json_text("_member", "$.roles[0]")).alias("role_code"),
            F.lower(json_text("_member", "$.roles[1]")).alias("role_code2"),
            json_list_size("_member", "$.roles").alias("n_roles"),
        ]
    return exploded.select(cols)
