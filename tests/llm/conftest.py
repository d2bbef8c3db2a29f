"""Small tables for the operators, and a scratch folder."""

from __future__ import annotations

import pytest

from orgledger.llm.scratch import Scratch


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


def table(spark, schema: str, rows: list[tuple], **extra):
    """A table with columns that operators use inside too, to show that such names do no harm."""
    clash = {"component": "x", "node": "y", "key": "z", **extra}
    return spark.createDataFrame([(*r, *clash.values()) for r in rows], schema + "".join(f", {c} string" for c in clash))
