"""Tables saved between steps."""

import pyarrow as pa

from safra.llm.storage import BATCH_BYTES, saved


def test_python_gets_small_batches_while_a_table_is_saved(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    before = spark.conf.get(BATCH_BYTES)
    docs = spark.range(0, 10_000, 1, 1).selectExpr("id", "repeat('word ', 400) as text")
    found = saved(docs.mapInArrow(sizes, "rows long, bytes long"), "test-batches").collect()
    assert sum(r["rows"] for r in found) == 10_000
    assert max(r["bytes"] for r in found) < 5_000_000
    assert spark.conf.get(BATCH_BYTES) == before
