"""Segmentation against the model's own library, dropout, and exact round trips."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from placeloom.llm import merge_dropout, pieces
from placeloom.llm.merge_dropout import Vocabulary, segment
from placeloom.llm.pieces import _units, decode_pieces, encode_pieces
from placeloom.llm.segmentations import Segmentations

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ROWS = [(1, "The quick  brown fox.\nIt jumped over 12 dogs   "), (2, None), (3, ""), (4, " lead\ttab\x00 ▁ mark"), (5, "日本語 😀 naïve é"), (6, "x" * 5000),
        (7, " "), (8, "\n\n"), (None, "no id here"), (1, "the same id"), (9, "word " * 2000)]


def test_without_dropout_pieces_are_the_library_s(spark):
    library = SentencePieceProcessor(model_file=FILE)
    got = encode_pieces(spark.createDataFrame([(t, i, "x") for i, t in ROWS], "text string, doc_id long, pieces string"), FILE, rate=0.0).collect()
    assert len(got) == len(ROWS)
    for r in got:
        if "▁" not in (r.text or ""):
            assert r.pieces == library.encode(r.text or "")


def test_dropout_varies_and_loses_nothing(spark):
    docs = spark.createDataFrame([*ROWS, *((i, "international organisations everywhere") for i in range(100, 130))], "doc_id long, text string")
    got, other = (decode_pieces(encode_pieces(docs, FILE, rate=0.3, seed=s), FILE).collect() for s in (1, 2))
    assert all(r.decoded == (r.text or "") for r in got + other)
    assert got == decode_pieces(encode_pieces(docs, FILE, rate=0.3, seed=1), FILE).collect()
    assert [r.pieces for r in got] != [r.pieces for r in other]
    assert len({tuple(r.pieces) for r in got if r.doc_id and r.doc_id >= 100}) > 1


def test_every_place_has_its_own_dropout(spark):
    docs = spark.createDataFrame([(i, "internationalisation " * 200) for i in range(3)], "doc_id long, text string")
    rows = decode_pieces(encode_pieces(docs, FILE, rate=0.3), FILE).collect()
    texts = Vocabulary.load(open(FILE, "rb").read()).texts
    forms = [b"|".join(texts[p] for p in r.pieces).replace(b"| ", b"\n").split(b"\n") for r in rows]
    assert all(r.decoded == r.text for r in rows) and all(len(set(f)) > 10 for f in forms) and forms[0] != forms[1]


def test_no_documents(spark):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), FILE), FILE).count() == 0


def test_join_finds_every_pair_and_no_other():
    vocabulary = Vocabulary.load(open(FILE, "rb").read())
    n = len(vocabulary.texts)
    known = dict(zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist()))
    left, right = np.random.default_rng(1).integers(-1, n, (2, 200_000)).astype(np.int32)
    left, right = np.append(left, vocabulary.pairs // n), np.append(right, vocabulary.pairs % n)
    want = [-1 if a < 0 or b < 0 else known.get(a * n + b, -1) for a, b in zip(left.tolist(), right.tolist())]
    assert vocabulary.join(left, right).tolist() == want
    assert all(vocabulary.texts[i // n] + vocabulary.texts[i % n] == vocabulary.texts[j] for i, j in known.items())


def test_batch_and_heap_agree(monkeypatch):
    vocabulary = Vocabulary.load(open(FILE, "rb").read())

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(alphabet="aeinrst hx▁é", max_size=30), min_size=1, max_size=5), st.sampled_from([0.0, 0.2, 1.0]))
    def check(texts, rate):
        words = [w.decode() for t in texts for w in _units(t.encode())]
        monkeypatch.setattr(merge_dropout, "LONG", 48)
        one = segment(words, vocabulary, rate, 5)
        monkeypatch.setattr(merge_dropout, "LONG", 0)
        two = segment(words, vocabulary, rate, 5)
        assert all(np.array_equal(a, b) for a, b in zip(one, two))
    check()


def test_known_segmentations_change_nothing():
    vocabulary = Vocabulary.load(open(FILE, "rb").read())
    random = np.random.default_rng(1)
    words = ([" international", " the", " ", "\n", " naïve", " 日本語", " x▁y", " " + "long" * 20, " organisations"] * 300)
    for rate in (0.1, 0.5, 1.0):
        known = Segmentations(vocabulary, rate, most=50)
        for _ in range(3):
            keys = random.integers(0, 1 << 63, len(words), np.uint64)
            got, expected = known.pieces([w.encode() for w in words], keys), segment(words, vocabulary, rate, keys)
            assert all(np.array_equal(a, b) for a, b in zip(got, expected))
    assert [len(x) for x in known.pieces([], np.zeros(0, np.uint64))] == [0, 0]


def test_a_column_named_decoded_is_replaced(spark):
    docs = encode_pieces(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), FILE)
    again = decode_pieces(decode_pieces(docs, FILE), FILE)
    assert again.columns == ["doc_id", "text", "pieces", "decoded"] and again.first().decoded == "some text"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.integers(0, 4), max_size=7).map(lambda ids: [0, *ids])), max_size=8), st.integers(0, 3))
def test_texts_of_a_batch_are_those_of_their_pieces(rows, first):
    texts = [b" ", b"", " é".encode(), b"word", b"\n"]
    sizes = np.array([len(t) for t in texts])
    spellings = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes
    got = pieces._decode(pa.array(rows, pa.list_(pa.int32()))[first:], *spellings).to_pylist()
    assert got == [b"".join(texts[i] for i in row or [])[1:].decode() for row in rows[first:]]
