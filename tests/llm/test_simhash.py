import random

import xxhash

from orgledger.llm import simhash
from orgledger.llm.simhash import fingerprint, near_duplicates, near_links

from .conftest import table


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    texts = [None, "", " \n", "One", "one two", "É É a", "one two three", "a b c d", "a a a a a a", "x\x1fy z\x85w q", "w " * 200_000 + "end"]
    assert [fingerprint(t and t.encode()) % 2**64 for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_texts_lose_no_shingle_between_parts(monkeypatch):
    monkeypatch.setattr(simhash, "AT_ONCE", 7)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghij", k=n)) for n in range(1, 60)]
    assert [fingerprint(t.encode()) % 2**64 for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_equal_all_pairs_within_the_distance(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(8)}
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(s, s) for s in signed], "id long, fingerprint long")
    for distance in (0, 1, 3, 4):
        found = {frozenset(r) for r in near_links(df, distance).collect()}
        assert found == {frozenset((a, b)) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= distance}, distance


def test_groups(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    near = words[:399] + ["other"]
    texts = {9: " ".join(words), 4: " ".join(near), 7: " ".join(words).upper(), 5: None, 3: "", 8: "quite another text here"}
    assert (plain_fingerprint(texts[9]) ^ plain_fingerprint(texts[4])).bit_count() <= 3
    rows = [*texts.items(), (8, texts[8]), (None, texts[9])]
    got = near_duplicates(table(spark, "doc_id long, text string", rows, fingerprint="old"), scratch).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got) == [(-1, 4), (3, 3), (4, 4), (5, 3), (7, 4), (8, 8), (8, 8), (9, 4)]
    assert {r.fingerprint for r in got} == {f"{plain_fingerprint(t):016x}" for _, t in rows}


def test_no_documents(spark, scratch):
    assert near_duplicates(table(spark, "doc_id long, text string", []), scratch).collect() == []
