import hashlib
import random

import pyarrow as pa

from orgledger.llm import exact_dedup
from orgledger.llm.exact_dedup import CuckooIndex, exact_duplicates, merged_groups

from .conftest import table


def test_index_follows_a_dictionary():
    rng, index, known = random.Random(5), CuckooIndex(buckets=2), {}
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for step in range(20_000):
        digest = rng.choice(digests)
        assert index.get(digest) == known.get(digest)
        if digest in known:
            assert index.delete(digest) == known.pop(digest)
        else:
            index.insert(digest, step)
            known[digest] = step
    assert dict(index.items()) == known and len(index) == len(known)
    assert index.delete(b"0" * 32) is None


def test_a_tag_alone_is_no_hit():
    index, digest = CuckooIndex(), hashlib.sha256(b"a").digest()
    index.insert(digest, 1)
    assert index.get(digest[:-1] + b"?") is None


def test_sorted_rows_need_a_small_index_only(monkeypatch):
    sizes = []

    class Watched(CuckooIndex):
        def insert(self, digest, value):
            super().insert(digest, value)
            sizes.append(len(self))

    monkeypatch.setattr(exact_dedup, "CuckooIndex", Watched)
    rng = random.Random(6)
    rows = sorted((hashlib.sha256(b"%d" % rng.randrange(300)).digest(), i, rng.randrange(1, 4)) for i in range(2000))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 50])], ["digest", "keep_id", "group_size"]) for i in range(0, 2000, 50)]
    expected = {}
    for digest, i, size in rows:
        newest, total = expected.get(digest, (i, 0))
        expected[digest] = (max(newest, i), total + size)
    found = [row for batch in merged_groups(most=40)(iter(batches)) for row in zip(*(c.to_pylist() for c in batch.columns))]
    assert len(found) == len(expected) and {d: v for d, *v in found} == {d: list(v) for d, v in expected.items()}
    assert max(sizes) < 40 + 50


def test_groups(spark, scratch):
    long_text = "Long text. " * 100_000
    rows = [(5, "A b"), (9, "a B"), (2, "a b"), (3, "É"), (4, "é"), (6, None), (7, ""), (8, long_text), (8, long_text), (None, "a b"), (None, "alone"), (10, "a  b")]
    got = exact_duplicates(table(spark, "doc_id long, text string", rows, digest="old", keep_id="old").repartition(3), scratch).collect()
    groups = {}
    for doc_id, text in rows:
        key = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(key, []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_no_documents(spark, scratch):
    assert exact_duplicates(table(spark, "doc_id long, text string", []), scratch).collect() == []
