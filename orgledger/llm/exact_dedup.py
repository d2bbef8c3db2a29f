"""Groups of equal texts, from an index of live digests behind a cuckoo filter."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orgledger.llm.scratch import Scratch

GROUPS = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Digests with a value each, in buckets of four, found through short tags.

    A digest can lie in two buckets, told by the digest and its tag.  A lookup compares tags
    first, and verifies a hit against the digest stored beside it.  When an insertion finds
    no room after many moves, the buckets are doubled and filled again from the stored digests.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._clear(1 << max(1, (buckets - 1).bit_length()))

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * self.SLOTS)  # 0: free
        self.stored: list[tuple[bytes, object] | None] = [None] * (buckets * self.SLOTS)

    def __len__(self) -> int:
        return self.size

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little") | 1 << 16
        bucket = int.from_bytes(digest[2:10], "little") & self.mask
        return tag, bucket, self._other(bucket, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self.mask

    def _find(self, digest: bytes) -> int:
        tag, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._find(digest)
        return None if slot < 0 else self.stored[slot][1]

    def delete(self, digest: bytes) -> object | None:
        """Remove a digest; its value, or None if it isn't there."""
        slot = self._find(digest)
        if slot < 0:
            return None
        value = self.stored[slot][1]
        self.tags[slot], self.stored[slot] = 0, None
        self.size -= 1
        return value

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that isn't there yet."""
        self.size += 1
        entry = (digest, value)
        tag, bucket, second = self._places(digest)
        for move in range(self.MOVES):
            for b in (bucket, second):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.stored[slot] = tag, entry
                        return
            slot = second * self.SLOTS + move % self.SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.stored[slot] = self.stored[slot], entry
            bucket = second
            second = self._other(bucket, tag)
        entries = [*filter(None, self.stored), entry]
        self._clear(2 * (self.mask + 1))
        self.size = 0
        for e in entries:
            self.insert(*e)

    def items(self) -> Iterator[tuple[bytes, object]]:
        return filter(None, self.stored)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None or b is not None and b > a else a


def merged_groups(most: int = 500_000):
    """For ``mapInArrow``: one row per digest from rows of digest, id to keep and size.

    The index holds the one live document of each text; a newer copy replaces it.  An index of
    ``most`` digests is passed on and begun anew with the digest of the last row alone.  So rows
    sorted by digest give one row for each, however many there are; otherwise a digest may come
    several times, and its rows are merged again later.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()

        def rows() -> Iterator[pa.RecordBatch]:
            entries = index.items()
            while part := list(islice(entries, 10_000)):
                columns = [pa.array([d for d, _ in part], pa.binary()), *[pa.array([v[n] for _, v in part], pa.int64()) for n in (0, 1)]]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "keep_id", "group_size"])

        for batch in batches:
            for digest, doc_id, size in zip(*(c.to_pylist() for c in batch.columns)):
                live = index.delete(digest)
                index.insert(digest, (doc_id, size) if live is None else (_larger(live[0], doc_id), live[1] + size))
            if len(index) >= most:
                last = index.delete(digest)
                yield from rows()
                index = CuckooIndex()
                index.insert(digest, last)
        yield from rows()

    return merge


def _digest(text: bytes | None) -> bytes:
    return hashlib.sha256((text or b"").lower()).digest()


@F.pandas_udf(StringType())
def _text_digests(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: _digest(t).hex(), na_action=None)


def text_sha256(text: Column) -> Column:
    """The digest by which :func:`exact_duplicates` groups texts, as it returns it."""
    return _text_digests(text.cast("binary"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        digests = [_digest(t) for t in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary())], ["doc_id", "digest"])


def exact_duplicates(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal if they are so with A-Z taken as a-z; null counts as empty.  The largest
    id of a group stays.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Rows that repeat an id with an equal text each count, and are all marked
    as kept if that id stays.  An id that is null stays only if its group has no other.

    Texts are read once; from there on only ids and digests move.  Each partition merges its
    copies before the shuffle, so a text that fills a third of the table adds one row for each.
    After it digests come sorted, so an index never holds more than a fixed number of them.
    """
    digests = scratch.keep(
        docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(_digests, "doc_id long, digest binary"), "digests"
    )
    first = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")).mapInArrow(merged_groups(), GROUPS)
    groups = first.repartition("digest").sortWithinPartitions("digest").mapInArrow(merged_groups(), GROUPS)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
