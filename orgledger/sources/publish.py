"""Publishing results: tables that are replaced in one step, and views evaluated on read.

Both are names in the catalog that every session sees.  A table's name stands for one folder that
never changes; replacing the table writes a new folder and points the name to it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from orgledger.sources.store import VersionedStore
from orgledger.sources.tables import table_path


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _point(spark: SparkSession, name: str, query: str, description: str = "", columns: list[str] | None = None, comments: dict[str, str] | None = None) -> DataFrame:
    """Let a catalog name stand for a query from now on: rows, columns and descriptions change in one step."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
    described = [f"`{c}`" + (f" COMMENT {_text(comments[c])}" if comments and c in comments else "") for c in columns or ()]
    listed = f" ({', '.join(described)})" if described else ""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)}{listed} COMMENT {_text(description)} AS {query}")
    return spark.table(name)


def materialize_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    description: str = "",
    column_comments: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``table`` with the rows, columns and descriptions of ``df``; returns the table as read back.

    The rows go to a new folder under ``location``.  Only after that write has committed does the
    table's name point to it, in one catalog step.  A reader gets the whole old table or the whole
    new one, also if columns change, and a build that fails or stops changes nothing.  Earlier
    folders stay for readers that have begun with them.

    A table that something else made under this name isn't touched: Spark refuses to replace it.
    """
    store = VersionedStore(spark, location)
    folder = store.begin()
    df.write.mode("errorifexists").parquet(folder)
    store.finish(folder)
    return _point(spark, table, f"SELECT * FROM parquet.`{folder}`", description, df.columns, column_comments)


def materialize_view(spark: SparkSession, name: str, query: str, source_dir: str) -> DataFrame:
    """Publish a query as a view that reads the source tables anew each time it is read, in any session.

    ``query`` is Spark SQL that names tables as ``{table}``.  The view keeps its text, not a
    plan, so files that are added or replaced later are seen without publishing it again.
    """
    tables = {t: f"parquet.`{table_path(source_dir, t)}`" for t in re.findall(r"\{(\w+)\}", query)}
    return _point(spark, name, query.format(**tables))


def table_description(spark: SparkSession, table: str) -> tuple[str | None, dict[str, str]]:
    """(table description, column descriptions) as stored in the catalog."""
    info = spark.catalog.getTable(table)
    cols = {c.name: c.description for c in spark.catalog.listColumns(table)}
    return info.description, cols
