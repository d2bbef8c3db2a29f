"""An archive of deliveries whose columns change over time, with every version readable."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructField, StructType

from orgledger.sources.store import VersionedStore

#: Types in which each holds every value of those before it.
WIDENING = ((ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType()))


def wider_type(a: DataType, b: DataType) -> DataType | None:
    """The type that holds the values of both, or None."""
    if a == b:
        return a
    for types in WIDENING:
        if a in types and b in types:
            return max(a, b, key=types.index)
    return None


def reconciled(schemas: list[StructType]) -> StructType:
    """All columns in order of appearance, each in its widest type; upper and lower case in names are the same.

    Raises ``ValueError`` if a column has types of which none holds the values of the others.
    """
    fields: dict[str, StructField] = {}
    for field in (f for schema in schemas for f in schema):
        known = fields.setdefault(field.name.lower(), field)
        wide = wider_type(known.dataType, field.dataType)
        if wide is None:
            raise ValueError(f"column {field.name} was {known.dataType.simpleString()} and can't become {field.dataType.simpleString()}")
        fields[field.name.lower()] = StructField(known.name, wide)
    return StructType(list(fields.values()))


class Archive:
    """Deliveries in the order in which they came, each stored once as it was.

    The columns and types of each delivery are logged beside its rows.  Version n is what the
    first n deliveries hold, in the columns and types known by then, so later deliveries don't
    change it.  A delivery becomes visible when it is completely written.
    """

    LOG = "_SCHEMA"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def _deliveries(self) -> list[tuple[str, StructType]]:
        folders = [path for _, _, path in self.store._committed()]
        return [(f, StructType.fromJson(json.loads(self.store.read_mark(f, self.LOG)))) for f in folders]

    def versions(self) -> int:
        return len(self._deliveries())

    def add(self, rows: DataFrame) -> int:
        """Store a delivery and return its version; refuses one whose types don't go with the earlier ones."""
        known = self._deliveries()
        reconciled([*(schema for _, schema in known), rows.schema])
        folder = self.store.begin()
        rows.write.parquet(folder)
        self.store.mark(folder, self.LOG, rows.schema.json())
        self.store.finish(folder)
        return len(known) + 1

    def read(self, version: int) -> DataFrame:
        """The rows of deliveries 1 to ``version``; a column that a delivery lacked is null in its rows.

        Deliveries with the same columns and types are read as one.
        """
        deliveries = self._deliveries()
        if not 1 <= version <= len(deliveries):
            raise ValueError(f"there are versions 1 to {len(deliveries)}, not {version}")
        target = reconciled([schema for _, schema in deliveries[:version]])
        alike: dict[str, tuple[StructType, list[str]]] = {}
        for folder, schema in deliveries[:version]:
            alike.setdefault(schema.json(), (schema, []))[1].append(folder)
        parts = []
        for schema, folders in alike.values():
            names = {f.name.lower(): f.name for f in schema}
            columns = [(F.col(f"`{names[f.name.lower()]}`") if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in target]
            parts.append(self.spark.read.schema(schema).parquet(*folders).select(columns))
        return reduce(DataFrame.unionAll, parts)

    def profile(self) -> DataFrame:
        """Per version and column: its type, the version's rows, and how many of them have a value."""

        def columns_of(version: int) -> DataFrame:
            rows = self.read(version)
            counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(rows.schema)])
            listed = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), F.col("_rows").alias("row_count"), F.col(f"_{i}").alias("filled")) for i, f in enumerate(rows.schema)]
            return counts.select(F.lit(version).alias("version"), F.inline(F.array(*listed)))

        return reduce(DataFrame.unionAll, [columns_of(v) for v in range(1, self.versions() + 1)])
