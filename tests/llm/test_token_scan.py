import os

import numpy as np

from orgledger.llm.token_scan import count_document_tokens


def test_lengths_over_many_blocks(spark, scratch, tmp_path):
    rng = np.random.default_rng(2)
    files = {
        "plain": rng.integers(0, 9, 5000),
        "rare": np.where(rng.random(5000) < 0.001, 0, 5),
        "none": np.full(700, 3),
        "ends": np.array([1, 2, 0]),
        "runs": np.zeros(300, dtype=int),
        "empty": np.array([], dtype=int),
    }
    expected = set()
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype("<u2").tobytes() + b"?" * (name == "plain"))
        cuts = np.flatnonzero(ids == 0).tolist()
        starts, ends = [0, *[c + 1 for c in cuts]], [*cuts, len(ids)]
        expected |= {(name, i, s, e - s) for i, (s, e) in enumerate(zip(starts, ends)) if i < len(cuts) or s < e}
    found = count_document_tokens(str(tmp_path), 0, scratch, width=2, block_bytes=128).collect()
    assert len(found) == len(expected)
    assert {(os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in found} == expected


def test_wide_ids_and_a_separator_across_no_boundary(spark, scratch, tmp_path):
    # The separator's bytes also occur between two ids, where they mean nothing.
    (tmp_path / "f").write_bytes(np.array([0x0001FFFF, 0x00020001, 1, 7], dtype="<u4").tobytes())
    found = count_document_tokens(str(tmp_path), 1, scratch, width=4, block_bytes=8).collect()
    assert sorted((r.document, r.start, r.n_tokens) for r in found) == [(0, 0, 2), (1, 3, 1)]
