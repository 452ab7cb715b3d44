from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from petalwise.llm.shingles import _summaries, _WordHashes, shingle_set


def test_summaries_hold_one_set_at_a_time():
    words = [f"word{i}" for i in range(500)]
    draw = random.Random(1)
    texts = [" ".join(draw.choices(words, k=2000)) for _ in range(200)]
    hashes = _WordHashes()
    sizes = [len(shingle_set(t, hashes)) for t in texts]
    column = pa.array([*texts, None, ""])
    _summaries(column[:2])
    tracemalloc.start()
    try:
        found = _summaries(column)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.field("n_shingles").to_pylist() == [*sizes, 0, 0]
    assert found.field("content").null_count == 2
    assert peak < 8 * sum(sizes) / 2  # all sets together take 8 bytes for each shingle
