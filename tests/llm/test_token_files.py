"""Token files: exact round trips, places, order, checkpoints and checksums."""

import os
import struct
import zlib

import numpy as np
import pytest

from placeloom.llm import token_files
from placeloom.llm.range_coder import CHECKPOINT_ROWS, LANES, FrequencyTable, decode, encode
from placeloom.llm.token_counts import load_tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (513, 3), (5000, 2000), (700_000, 40_000)])
def test_coder_round_trip_from_every_checkpoint(n, top):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), top).astype(np.int64) + 2
    table = FrequencyTable(*np.unique(ids, return_counts=True))
    coded = encode(ids, table)
    assert (decode(coded, table) == ids).all()
    for k in range(len(coded.at)):
        assert (decode(coded, table, k) == ids[k * CHECKPOINT_ROWS * LANES:]).all()


def test_files_hold_the_library_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 200)
    rows = [(7, "the cat"), (3, None), (-1, ""), (12, "Hello\nworld <|endoftext|> é" * 40), (5, "a b c"), (5, "a b c"), (None, "no id"), (400, "x" * 4000)]
    rows += [(i, f"row {i} has its own words") for i in range(20, 80)]
    docs = spark.createDataFrame([(a, b, 0) for a, b in rows], "doc_id long, text string, start int")
    token_files.write_token_files(docs, FILE, f"{scratch}/out", end_id=2)
    assert len([f for f in os.listdir(f"{scratch}/out/ids") if f.startswith("part")]) > 1
    got = sorted(token_files.read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    tokenizer, start = load_tokenizer(open(FILE).read()), 0
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_no_documents(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), FILE, f"{scratch}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_damage_is_found():
    table = FrequencyTable(np.array([1, 2]), np.array([3, 1]))
    block = bytearray(token_files.pack_block([4, None], [np.array([1, 2]), np.array([1])], table))
    assert token_files.unpack_block(memoryview(block), table)[0] == [4, None]
    block[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.unpack_block(memoryview(block), table)
