"""Document lengths from flat files of token ids that have no index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgledger.llm.scratch import Scratch

ENDS = "file string, size long, block long, ends binary, n_ends long, last_end long"
DOCUMENTS = "file string, document long, start long, n_tokens long"
#: Results of one block that are handed on at once.
AT_ONCE = 1 << 16


def file_blocks(spark: SparkSession, folder: str, width: int, block_bytes: int) -> DataFrame:
    """A row for each block of the files in ``folder``: ``file``, ``size`` in ids, ``block``.

    Only names and sizes are listed.  Hidden files (``_`` or ``.`` first) are left out.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size"))
    per_block = block_bytes // width
    return files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("size") / per_block) - 1))))


def _separators(separator: int, width: int, block_bytes: int):
    """For ``mapInPandas``: where each block holds the separator, counted in ids from the file's start."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        per_block = block_bytes // width
        for batch in batches:
            for file, size, block in zip(batch["file"], batch["size"], batch["block"]):
                start = block * per_block
                store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                with store.open_input_file(path) as data:
                    ids = np.frombuffer(data.read_at(min(per_block, size - start) * width, start * width), dtype=f"<u{width}")
                ends = start + np.flatnonzero(ids == separator)
                found = {"file": file, "size": size, "block": block, "ends": ends.astype("<i8").tobytes(), "n_ends": len(ends), "last_end": ends[-1] if len(ends) else None}
                yield pd.DataFrame([found]).astype({"last_end": "Int64"})

    return find


def _lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file, ends, first, before in zip(batch["file"], batch["ends"], batch["documents_before"], batch["end_before"]):
            ends = np.frombuffer(ends, "<i8")
            starts = np.append(before + 1, ends[:-1] + 1)
            for i in range(0, len(ends), AT_ONCE):
                part = slice(i, i + AT_ONCE)
                yield pd.DataFrame({"file": file, "document": first + np.arange(len(ends))[part], "start": starts[part], "n_tokens": (ends - starts)[part]})


def count_document_tokens(folder: str, separator: int, scratch: Scratch, width: int = 2, block_bytes: int = 1 << 23) -> DataFrame:
    """One row per document of each flat token file: ``file``, ``document`` (from 0 in its
    file), ``start`` and ``n_tokens``, both in ids, the separator not counted.

    A file holds unsigned little-endian ids of ``width`` bytes; ``separator`` ends a document.
    Ids after the last separator are a document too.  Two separators in a row hold an empty
    document, and an empty file has none.  Bytes that make no whole id at the end are left out.

    Files are read in blocks by many tasks, each of which searches its block as one array.
    The documents that run across blocks are stitched by a prefix scan: over the blocks of a
    file, how many separators came before and where the last one was.
    """
    blocks = file_blocks(scratch.spark, folder, width, block_bytes)
    found = scratch.keep(blocks.repartition("file", "block").mapInPandas(_separators(separator, width, block_bytes), ENDS), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select(
        "file",
        "block",
        F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("end_before"),
    )
    whole = found.where("n_ends > 0").join(before, ["file", "block"]).select("file", "ends", "documents_before", "end_before").mapInPandas(_lengths, DOCUMENTS)
    after = found.groupBy("file").agg(F.sum("n_ends").alias("document"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("start"), F.max("size").alias("size"))
    return whole.union(after.where("start < size").select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens")))
