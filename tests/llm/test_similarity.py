"""Steps of the search for near duplicates."""

import pyarrow as pa

from safra.llm.similarity import COMMON_TOGETHER, _set_sizes


def test_common_shingles_are_counted_across_batches():
    texts = [f"a common line {i}" for i in range(COMMON_TOGETHER)]
    batches = [pa.record_batch({"doc_id": [i], "key": [i], "text_hash": [i], "text": [t]}) for i, t in enumerate(texts)]
    rows = pa.Table.from_batches(list(_set_sizes(3)(iter(batches)))).to_pylist()
    assert [r["n"] for r in rows if r["token"] is None] == [2] * COMMON_TOGETHER
    assert [r["n"] for r in rows if r["token"] is not None] == [COMMON_TOGETHER]
