"""Sizes of the batches that go to Python workers and come back from them."""

import pyarrow as pa

from placeloom.functions.batches import row_batches
from placeloom.session import ARROW_BYTES, materialize


def test_short_texts_fill_a_batch_too():
    rows = [(i, ["ab"] * 1000) for i in range(500)]
    got = list(row_batches(iter(rows), pa.schema([("id", pa.int64()), ("texts", pa.list_(pa.string()))]), most_bytes=1 << 20))
    # A list of a thousand short texts takes over 50 KB.
    assert max(b.num_rows for b in got) <= 20
    assert [tuple(r.values()) for b in got for r in b.to_pylist()] == rows


def test_materialized_passes_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    pages = spark.range(0, 300, 1, 1).selectExpr("repeat('x', 100000) as body")
    got = materialize(pages.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r.n for r in got) == 300 and max(r.size for r in got) < 9 << 20
    assert spark.conf.get(ARROW_BYTES, None) is None

    # A limit that the session has already stays.
    spark.conf.set(ARROW_BYTES, str(1 << 20))
    try:
        got = materialize(pages.mapInArrow(sizes, "n long, size long"), "sizes").collect()
        assert sum(r.n for r in got) == 300 and max(r.size for r in got) < 2 << 20
        assert spark.conf.get(ARROW_BYTES) == str(1 << 20)
    finally:
        spark.conf.unset(ARROW_BYTES)
