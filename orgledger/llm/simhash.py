"""Groups of near-duplicate documents by SimHash, with candidates filtered on a ring."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import and_, or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orgledger.llm.components import connected_components
from orgledger.llm.scratch import Scratch

BITS = 64
SEED = 42
#: Shingles that are counted at once, so that a very long text needs little memory.
AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash over word shingles of an UTF-8 text, A-Z taken as a-z; 0 if it has no word.

    Words are what ASCII white space separates.  A bit is set if it is set in the XXH64 of
    more than half of the shingles, repeats included.  A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else iter([b" ".join(words)])
    total, n = np.zeros(BITS, dtype=np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, n, AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, AT_ONCE)], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of every text, as a signed long."""

    @F.pandas_udf(LongType())
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text.cast("binary"))


def _mask(start: int, end: int) -> int:
    mask = (1 << end) - (1 << start)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(distance: int) -> list[tuple[int, int]]:
    cuts = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return list(zip(cuts, cuts[1:]))


def _keys(bits: Column, distance: int) -> Column:
    """What two fingerprints share if a chain can start: ``start`` and the ``shared`` bits.

    The chain's first segment is equal and its second differs in one bit at most, so one half
    of the second is equal too.
    """
    segments, keys = _segments(distance), []
    for i, first in enumerate(segments):
        low, high = segments[(i + 1) % len(segments)]
        for half in ((low, (low + high) // 2), ((low + high) // 2, high)):
            shared = bits.bitwiseAND(F.lit(_mask(*first) | _mask(*half)))
            keys.append(F.struct(F.lit(len(keys)).alias("slot"), shared.alias("shared")))
    return F.array(*keys)


def _chain_holds(slot: Column, differing: Column, distance: int) -> Column:
    """Whether all chains from the slot's first segment on stay within their budgets.

    With ``distance + 1`` segments on a ring, two fingerprints within ``distance`` bits have a
    segment from which any l consecutive ones differ in at most l * distance / (distance + 1)
    bits together, that is in fewer than l.  The longest chain is the whole fingerprint.
    """
    segments = _segments(distance)

    def within(start: int, length: int) -> Column:
        chain = reduce(or_, [_mask(*segments[(start + j) % len(segments)]) for j in range(length)])
        return F.bit_count(differing.bitwiseAND(F.lit(chain))) < length

    starts = [(F.floor(slot / 2) == i) & reduce(and_, [within(i, n) for n in range(1, len(segments) + 1)]) for i in range(len(segments))]
    return reduce(or_, starts)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``distance`` bits, by ids.

    ``prints`` has one row per ``fingerprint`` with an ``id`` for it.  Links are found by an
    equality join; a pair that several keys share may repeat.
    """
    if distance < 1:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    keyed = prints.select("id", "fingerprint", F.explode(_keys(F.col("fingerprint"), distance)).alias("key")).select("id", "fingerprint", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    close = _chain_holds(F.col("a.slot"), F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")), distance)
    on = (F.col("a.slot") == F.col("b.slot")) & (F.col("a.shared") == F.col("b.shared")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    return a.join(b, on & close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most ``distance`` bits lead to, itself included.

    Null and empty texts have fingerprint 0, which links like any other.  Repeated rows are
    documents of one fingerprint.  A document without an id belongs to the component of its
    fingerprint, if that has an id.

    Texts are read once.  Copies share a fingerprint and are one node in the search for links,
    so a group of copies costs no more than one document.
    """
    prints = scratch.keep(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct")
    found = connected_components(near_links(distinct, distance), scratch)
    groups = distinct.join(found, distinct["id"] == found["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
