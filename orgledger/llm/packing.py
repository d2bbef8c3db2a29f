"""Pack tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.tokens import TextEncoder

#: The string that the vocabulary's own tokenizer reads as one id.
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: Sequence[int], k: int) -> list[list[int]]:
    """Deal items into ``k`` windows of nearly equal sums (Karmarkar and Karp, multiway).

    Every item starts as a partition of its own.  The two partitions with the largest
    imbalance are merged, the fullest window of one with the emptiest of the other, until one
    partition is left.  Windows that no item reached are empty lists.
    """
    order = count()
    heap = [(-size, next(order), [(size, i)]) for i, size in enumerate(sizes)]  # windows by falling sum, empty ones left out
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = k - len(b)
        both = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[alone:], reversed(b))]
        windows = sorted([*a[:alone], *both, *b[: len(b) - len(both)]], key=lambda w: -w[0])
        heapq.heappush(heap, ((windows[-1][0] if len(windows) == k else 0) - windows[0][0], next(order), windows))
    windows = []
    for _, tree in heap[0][2] if heap else []:
        items, left = [], [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left.extend(node)
            else:
                items.append(node)
        windows.append(sorted(items))
    return windows + [[] for _ in range(k - len(windows))]


def windows_within(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """The fewest windows, from the least possible number up, whose sums all fit."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = differencing(sizes, k)
        if max(sum(sizes[i] for i in w) for w in windows) <= capacity:
            return windows
        k += 1


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048, piece: int = 512, block: int = 1 << 18, doc_id: str = "doc_id", text: str = "text", special: Mapping[str, int] = SPECIAL) -> DataFrame:
    """Where every piece of every document lies in sequences of at most ``capacity`` tokens.

    A document is its text's ids from the file ``vocabulary``, with one id for each ``special``
    string in it, then ``end_id``; a null text is empty.  Documents are cut: what fills a sequence becomes one, and the rest is cut into
    pieces of at most ``piece`` tokens.  Each ``block`` of tokens is dealt into windows with
    :func:`windows_within`; smaller pieces give fuller windows.  Returns ``doc_id``, ``start``
    (tokens of the document before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in the sequence).

    Documents are packed where they are read, without a shuffle: a task holds one block and
    numbers its sequences within its partition, so a task that runs again gives the same rows.
    Every row is a document of its own, also if ids repeat or are null.  An empty table gives
    no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, special)
        sequence = count(TaskContext.get().partitionId() << 33)
        waiting, tokens = [], 0

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            out = []
            for window in windows:
                number, offset = next(sequence), 0
                for doc, start, length, crc, total in window:
                    out.append((doc, start, length, crc, total, number, offset))
                    offset += length
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        def packed() -> pa.RecordBatch:
            return rows([[waiting[i] for i in w] for w in windows_within([p[2] for p in waiting], capacity)])

        for batch in batches:
            full = []
            for doc, content in zip(*(c.to_pylist() for c in batch.columns)):
                ids = array("I", [*encoder.encode(content or ""), end_id]).tobytes()
                total, start = len(ids) // 4, 0
                while start < total:
                    length = capacity if total - start >= capacity else min(piece, total - start)
                    cut = (doc, start, length, crc32(memoryview(ids)[4 * start : 4 * (start + length)]), total)
                    if length == capacity:
                        full.append([cut])
                    else:
                        waiting.append(cut)
                        tokens += length
                    start += length
                if tokens >= block:
                    yield packed()
                    waiting, tokens = [], 0
            if full:
                yield rows(full)
        if waiting:
            yield packed()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pack, PIECES)
