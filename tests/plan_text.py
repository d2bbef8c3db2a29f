"""What the text of a physical plan says about its joins."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def broadcast_parts(df: DataFrame) -> list[str]:
    """The part of the plan below each broadcast, before any of it has run."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [re.search(r"\w", line).start() if re.search(r"\w", line) else 0 for line in lines]
    parts = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
            parts.append("\n".join(lines[i:end]))
    return parts


def broadcasts_exploded_rows(df: DataFrame) -> bool:
    """Whether rows made from lists or texts, which are many more than Spark expects, go to the driver."""
    return any("Generate" in part for part in broadcast_parts(df))
