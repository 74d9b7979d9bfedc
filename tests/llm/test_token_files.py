"""Token counts of documents that cross blocks and files."""

from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.llm.token_files import count_tokens


@pytest.mark.parametrize("width", [2, 4])
@pytest.mark.parametrize("block", [8, 64, 1 << 20])
def test_documents_across_blocks_and_files(spark, tmp_path, width, block):
    rng = np.random.default_rng(block)
    sizes = [0, 0, 500, 1, *rng.integers(0, 30, 60).tolist(), 7]
    stream = np.concatenate([np.r_[rng.integers(1, 60_000, n), 0] for n in sizes])[:-1].astype(f"<u{width}")
    for i, part in enumerate(np.split(stream, [3, 3, 200, 900])):
        part.tofile(tmp_path / f"part-{i}.bin")
    got = count_tokens(spark, str(tmp_path), 0, width, block).orderBy("start").collect()
    assert [r.tokens for r in got] == sizes
    assert [r.start for r in got] == np.cumsum([0, *(n + 1 for n in sizes[:-1])]).tolist()
    assert [r.ended for r in got] == [True] * (len(sizes) - 1) + [False]


def test_no_tokens(spark, tmp_path):
    (tmp_path / "empty.bin").write_bytes(b"")
    assert count_tokens(spark, str(tmp_path), 0).count() == 0


def test_bytes_that_make_no_whole_id_do_not_matter(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(bytes([5, 0, 9, 0, 7, 0, 1]))
    rows = count_tokens(spark, str(tmp_path), 9).collect()
    assert sorted((r.start, r.tokens, r.ended) for r in rows) == [(0, 1, True), (2, 1, False)]
