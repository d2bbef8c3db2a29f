"""Versioned storage: every write goes to a new folder and becomes visible only when complete.

Parquet folders cannot be updated in place, and overwriting a folder that the same plan
reads destroys it.  A :class:`VersionedStore` therefore writes each new version of a
dataset to its own sub-folder and, after Spark's write has committed, adds a marker
file.  Readers take the newest folder that has a marker, so a stopped or failed write
is never read.  One writer per store is assumed (the scheduled job).

Listing and marker files go through Hadoop's FileSystem API, so the same code works on
local disk, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
#: Marks a version that holds a whole history, whatever was committed before.
WHOLE = "_WHOLE"


def _micros(ts) -> int:
    if ts is None:
        return 0
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        return int(ts.timestamp() * 1_000_000)
    return int(ts)


class VersionedStore:
    """Append-only sequence of complete dataset versions under ``root``.

    Version folders are named ``v<sequence>-<run micros>-<token>``; the sequence orders
    versions, the run time records which extract run produced them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> list[tuple[int, int, str]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            parts = name.split("-")
            if len(parts) != 3 or not parts[0].startswith("v"):
                continue
            if not self._fs.exists(self._Path(status.getPath(), MARKER)):
                continue
            found.append((int(parts[0][1:]), int(parts[1]), status.getPath().toString()))
        return sorted(found)

    def latest(self) -> tuple[int, str] | None:
        """(run micros, folder) of the newest complete version, or None."""
        versions = self._committed()
        if not versions:
            return None
        _, run, path = versions[-1]
        return run, path

    def latest_run_micros(self) -> int | None:
        found = self.latest()
        return None if found is None else found[0]

    def read_latest(self) -> DataFrame | None:
        found = self.latest()
        return None if found is None else self.spark.read.parquet(found[1])

    def begin(self, run_time=None) -> str:
        """Folder for a new version (not visible until :meth:`finish`)."""
        versions = self._committed()
        seq = versions[-1][0] + 1 if versions else 1
        folder = f"{self.root}/v{seq:08d}-{_micros(run_time)}-{uuid.uuid4().hex[:8]}"
        self._written.add(self._Path(folder).getName())
        return folder

    def mark(self, folder: str, name: str, text: str = "") -> None:
        """Write a small file beside a version's data, which readers of the data skip."""
        stream = self._fs.create(self._Path(folder, name), True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def read_mark(self, folder: str, name: str) -> str:
        stream = self._fs.open(self._Path(folder, name))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def finish(self, folder: str) -> None:
        self.mark(folder, MARKER)

    def drop(self, folders: list[str]) -> list[str]:
        """Remove those of ``folders`` that this object wrote; returns the others."""
        own = [f for f in folders if self._Path(f).getName() in self._written]
        for folder in own:
            self._fs.delete(self._Path(folder), True)
        return [f for f in folders if f not in own]

    def commit(self, df: DataFrame, run_time=None) -> DataFrame:
        """Write ``df`` as the newest version and return it read back from storage.

        Reading back cuts the lineage, so a later step never recomputes earlier runs.
        """
        folder = self.begin(run_time)
        df.write.mode("errorifexists").parquet(folder)
        self.finish(folder)
        return self.spark.read.parquet(folder)


class KeyedStore:
    """Rows by key, spread over buckets, of which an update rewrites only those that it touches.

    Rows that share a key are replaced together.  A version folder holds the buckets that its
    update touched, and a note that names them; a bucket's rows are those of the newest version
    that holds it.  ``buckets`` must stay the same for one ``root``.
    """

    BUCKET = "_bucket"
    NOTE = "_BUCKETS"

    def __init__(self, spark: SparkSession, root: str, key: list[str], buckets: int = 32):
        self.spark = spark
        self.key = key
        self.buckets = buckets
        self.store = VersionedStore(spark, root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _newest(self) -> tuple[StructType | None, dict[int, str]]:
        """The columns of the newest version, and the folder that holds each bucket's rows."""
        schema, folders = None, {}
        for _, _, path in self.store._committed():
            note = json.loads(self.store.read_mark(path, self.NOTE))
            if note["buckets"] != self.buckets:
                raise ValueError(f"{self.store.root} has {note['buckets']} buckets, not {self.buckets}")
            schema = StructType.fromJson(note["schema"])
            folders |= {bucket: f"{path}/{self.BUCKET}={bucket}" for bucket in note["touched"]}
        return schema, folders

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None before the first update."""
        schema, folders = self._newest()
        if schema is None:
            return None
        wanted = [path for bucket, path in folders.items() if buckets is None or bucket in buckets]
        paths = [path for path in wanted if self.store._fs.exists(self.store._Path(path))]  # a bucket may have lost all rows
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Put ``rows`` in place of the stored rows with their keys.

        Stored rows with a key of ``replaced`` go too, whether or not ``rows`` has that key.
        """
        rows = rows.persist()
        try:
            keys = rows.select(*self.key)
            keys = (keys if replaced is None else keys.unionByName(replaced.select(*self.key))).distinct()
            touched = sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())
            stored = self.read(touched)
            if stored is None:
                result = rows
            else:
                gone = keys.select(*[F.col(c).alias(f"_gone{i}") for i, c in enumerate(self.key)])
                same = [F.col(c).eqNullSafe(F.col(f"_gone{i}")) for i, c in enumerate(self.key)]
                result = stored.join(gone, same, "left_anti").unionByName(rows, allowMissingColumns=True)
            folder = self.store.begin()
            result.withColumn(self.BUCKET, self._bucket()).repartition(self.BUCKET).write.partitionBy(self.BUCKET).parquet(folder)
            self.store.mark(folder, self.NOTE, json.dumps({"buckets": self.buckets, "touched": touched, "schema": result.schema.jsonValue()}))
            self.store.finish(folder)
        finally:
            rows.unpersist()


class HistoryStore:
    """A type-2 history kept as open versions plus immutable deltas of closed versions.

    Each commit is one Spark write into a new version folder, partitioned by state:
    ``_state=open`` holds every open version after the run and ``_state=closed`` the
    versions that run closed (closed versions never change again).  The history at a
    commit is its open part plus the closed parts of every committed version up to it,
    so a run rewrites only the live versions, never the whole past.  A folder without
    its commit marker (a stopped write) is ignored.
    """

    STATE = "_state"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def latest_run_micros(self) -> int | None:
        return self.store.latest_run_micros()

    def commit(self, open_versions: DataFrame, newly_closed: DataFrame, run_time=None) -> None:
        both = open_versions.withColumn(self.STATE, F.lit("open")).unionByName(
            newly_closed.withColumn(self.STATE, F.lit("closed")), allowMissingColumns=True
        )
        folder = self.store.begin(run_time)
        both.write.mode("errorifexists").partitionBy(self.STATE).parquet(folder)
        self.store.finish(folder)

    def replace(self, history: DataFrame, run_time=None) -> None:
        """Commit a whole history in place of all commits so far, as of ``run_time`` or the newest one's run."""
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        folder = self.store.begin(run_time or self.latest_run_micros())
        history.withColumn(self.STATE, state).write.mode("errorifexists").partitionBy(self.STATE).parquet(folder)
        self.store.mark(folder, WHOLE)
        self.store.finish(folder)

    def latest_counts(self) -> tuple[int, int]:
        """How many open versions the newest commit has, and how many it closed."""
        states = {r[self.STATE]: r["count"] for r in self.store.read_latest().groupBy(self.STATE).count().collect()}
        return states.get("open", 0), states.get("closed", 0)

    def _folders(self) -> tuple[list[str], list[str]]:
        """Folders of commits: those that a later :meth:`replace` stands for, and those in use."""
        paths = [path for _, _, path in self.store._committed()]
        for i in range(len(paths) - 1, 0, -1):
            if self.store._fs.exists(self.store._Path(paths[i], WHOLE)):
                return paths[:i], paths[i:]
        return [], paths

    def drop_replaced(self) -> list[str]:
        """Remove the commits that a whole history replaced, if this object wrote them.

        Returns the folders that earlier processes wrote: they hold old data until whoever
        runs the store removes them.
        """
        return self.store.drop(self._folders()[0])

    def _parts(self, state: str) -> list[str]:
        committed = self._folders()[1]
        if state == "open":
            committed = committed[-1:]
        paths = [f"{path}/{self.STATE}={state}" for path in committed]
        return [p for p in paths if self.store._fs.exists(self.store._Path(p))]

    def _read(self, paths: list[str], schema=None) -> DataFrame | None:
        if not paths:
            return None
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def _open_paths(self) -> list[str]:
        return self._parts("open")

    def read_open(self) -> DataFrame | None:
        """Open versions of the newest commit (empty, not None, once anything was stored).

        One write produced the folder, so its files share a schema and none is merged.
        """
        paths = self._open_paths()
        if paths:
            return self.spark.read.parquet(*paths)
        closed = self.read_closed()
        return None if closed is None else closed.limit(0)

    def read_closed(self) -> DataFrame | None:
        """Closed versions of every commit so far.

        Open rows are carried forward by column name, so the newest open part has every
        column any closed version has; its schema reads all closed parts without a
        footer-merging job (columns added later read as NULL in older parts).
        """
        paths = self._open_paths()
        schema = self.spark.read.parquet(*paths).schema if paths else None
        return self._read(self._parts("closed"), schema)

    def read_history(self) -> DataFrame | None:
        open_versions = self.read_open()
        closed = self.read_closed()
        if open_versions is None:
            return None
        if closed is None:
            return open_versions
        merged = closed.unionByName(open_versions, allowMissingColumns=True)
        return merged.select(*open_versions.columns, *[c for c in closed.columns if c not in open_versions.columns])
