"""Token counts against the tokenizer library's own."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm.token_counts import load_tokenizer, token_counts, whole_tokens, word_encoder
from placeloom.llm.word_tables import WordTable

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t", "Hello, WORLD! it's 2024", "a<|endoftext|>b <|startoftext|>", "naïve café x", "éa ́b",
       "İstanbul ΟΔΟΣ", "word\x1cother", "日本語 テスト", "😀😀 ok", "x" * 5000, "I'LL don't'S", "ab " * 3000]


def test_counts_equal_the_library(spark):
    tokenizer = load_tokenizer(open(FILE).read())
    rows = list(enumerate(ODD)) + [(3, ODD[3]), (None, "null id")]
    got = token_counts(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_tokens string"), FILE, 10).collect()
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 10) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_any_text_counts_as_in_the_library():
    definition = open(FILE).read()
    tokenizer = load_tokenizer(definition)
    table = WordTable(word_encoder(definition, whole_tokens(definition)), most_words=50)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text() | st.text("aeS'é1ÑLtİ.,$ȿ\u00ad"), max_size=4))
    def check(texts):
        texts = [t.encode("utf-8", "replace").decode() for t in texts]
        expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert table.counts([t.encode() for t in texts]).tolist() == [len(ids) for ids in expected]
        assert table.ids([t.encode() for t in texts])[0].tolist() == [i for ids in expected for i in ids]
    check()


def test_a_full_table_keeps_words_that_come_again():
    asked = []

    def encode(words):
        asked.extend(words)
        return np.array([len(w) for w in words]), np.ones(len(words), np.int64)

    table = WordTable(encode, most_words=20)
    for i in range(12):
        text = b"often again often again " + b" ".join(b"%d" % n for n in range(10 ** i, 10 ** i + 8))
        assert table.ids([text])[0].tolist() == [len(w) for w in text.split()]
        assert len(table.numbers) <= 30
    assert asked.count("often") == asked.count("again") == 1
