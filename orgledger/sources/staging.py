"""Staging: every delivered column plus the modification time as a timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orgledger.functions.time import utc_timestamp


def stage_with_timestamp(df: DataFrame, source: str = "modified", target: str = "modified_ts") -> DataFrame:
    """Add ``target`` = ``source`` read as an ISO instant (UTC when no zone is given).

    NULL stays NULL; text that is not a timestamp fails the job instead of becoming NULL.
    """
    return df.withColumn(target, utc_timestamp(source))
