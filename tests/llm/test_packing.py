import os
import random
from collections import defaultdict
from itertools import islice
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from orgledger.llm.packing import SPECIAL, differencing, pack_documents, windows_within
from orgledger.llm.queries import vocabulary_path
from orgledger.llm.tokens import TextEncoder

from .conftest import table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary_path()), "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer_library(tokenizer, sf_small):
    import pyarrow.parquet as pq

    rng = random.Random(1)
    texts = ["".join(rng.choices(" \n\ta.é1'ts$\u3000\xa0", k=rng.randint(0, 14))) for _ in range(5000)]
    texts += [t for t in islice(pq.read_table(os.path.join(sf_small, "documents.parquet"))["text"].to_pylist(), 300) if t]
    texts += ["<|endoftext|>", "a <|endoftext|>  <|endoftext|>\n b", "<|endoftext"]
    encoder = TextEncoder(vocabulary_path(), SPECIAL)
    assert [encoder.encode(t) for t in texts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_differencing_deals_every_item_once_and_evenly():
    rng = random.Random(2)
    for k in (1, 2, 7, 40):
        sizes = [rng.randint(1, 500) for _ in range(k * 6)]
        windows = differencing(sizes, k)
        sums = [sum(sizes[i] for i in w) for w in windows]
        assert sorted(i for w in windows for i in w) == list(range(len(sizes))) and len(windows) == k
        assert max(sums) - min(sums) <= 150
    assert differencing([3, 2], 4) == [[0], [1], [], []] and differencing([], 2) == [[], []]


def test_window_count_rises_until_all_fit():
    assert len(windows_within([6, 6, 6], 10)) == 3  # two windows would hold the sum but not the items


def test_pieces_cover_every_document(spark, tokenizer):
    texts = {1: None, 2: "", 3: "word " * 9000, 4: "a  b\n c <|endoftext|>", 5: "short"} | {i: f"text {i} " * (i % 90) for i in range(6, 400)}
    rows = [*texts.items(), (5, "short")]
    pieces = pack_documents(table(spark, "doc_id long, text string", rows, length="old").repartition(2), vocabulary_path()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert sorted(by_doc) == sorted(texts)
    assert [tuple(p)[:5] for p in by_doc.pop(5)] == [(5, 0, 2, crc32(np.array([*tokenizer.encode("short").ids, 1], "<u4").tobytes()), 2)] * 2
    for doc_id, cuts in by_doc.items():
        ids, at = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(cuts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_little_padding(spark, sf_small):
    pieces = pack_documents(spark.read.parquet(os.path.join(sf_small, "documents.parquet")), vocabulary_path())
    tokens, sequences = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert tokens / sequences / 2048 > 0.98


def test_no_documents(spark):
    assert pack_documents(table(spark, "doc_id long, text string", []), vocabulary_path()).collect() == []
