"""The role dimension: code, display name and role type.

Lookups go both ways (code to name in the membership report, name to type in the
role mix), so codes and display names must each be unique.  The check runs inside the
plan that uses the table: the job fails before a lookup can return two answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgledger.sources.tables import read_table


def role_codes_checked(roles: DataFrame) -> DataFrame:
    """The role rows unchanged, failing the job if a code or a display name repeats."""
    by_code = Window.partitionBy("code")
    by_name = Window.partitionBy("role")
    checked = roles.select(
        "code",
        "role",
        "role_type",
        F.count(F.lit(1)).over(by_code).alias("_codes"),
        F.count(F.lit(1)).over(by_name).alias("_names"),
    )
    unique = (F.col("_codes") == 1) & (F.col("_names") == 1)
    # A filter holds whichever columns are read afterwards, and for a count too.
    guard = F.assert_true(unique, "role_codes: code or display name repeated").isNull()
    return checked.where(guard).select("code", "role", "role_type")


ROLE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("role_type", T.StringType()),
    ]
)


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType = ROLE_SCHEMA, sep: str = ",") -> DataFrame:
    """Load a UTF-8 CSV dimension with a header row, typed by ``schema`` (no inference).

    Parsing is strict: a malformed line fails the job rather than becoming NULLs.  The
    role dimension loaded this way is checked like the delivered table.
    """
    df = spark.read.csv(path, schema=schema, sep=sep, header=True, encoding="UTF-8", mode="FAILFAST")
    return role_codes_checked(df) if schema == ROLE_SCHEMA else df


def load_role_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return role_codes_checked(read_table(spark, source_dir, "role_codes"))
