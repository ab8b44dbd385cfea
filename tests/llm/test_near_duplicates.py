"""Near-duplicates against all pairs of small documents that the tests make up."""

import random
import re

import pyarrow as pa
import pytest

from placeloom.llm import near_duplicates as near
from placeloom.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, percent):
    sets = {}
    for i, text in rows:
        if i is not None:
            sets.setdefault(i, []).append(shingles(text))
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and any(
        x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice("xyzuvw") * rng.randrange(1, 6)
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    rows, i = [], 0
    for size, copies in ((120, 40), (300, 25), (60, 10), (6, 4)):
        base = [rng.choice("abcdefghij") * rng.randrange(1, 9) + str(rng.randrange(50)) for _ in range(size)]
        for _ in range(copies):
            rows.append((i := i + 1, changed(rng, base, rng.randrange(0, 1 + size // 40))))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "One  two"), (904, "one\ttwo"), (905, "one two three")]
    rows += [rows[3], (None, rows[0][1]), (906, "Éa  b c d e"), (907, "éa  b c d e")]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "doc_id long, text string, component_id string, n_shingles int")
    got = near_duplicates(frame, percent).collect()
    expected = brute(rows, percent)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(shingles(t)) for i, t in rows if i is not None}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_texts_under_one_id_are_judged_by_themselves(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (1, two), (1, two), (2, one), (3, three), (3, two), (None, one), (None, one)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted([(1, one, 0), (1, two, 0), (3, three, 0), (None, one, 0), (None, one, 0)], key=str)


def test_sets_are_handed_on_in_small_batches():
    texts = [" ".join(f"w{i * 7 + k}" for k in range(300)) for i in range(3000)]
    whole = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts)], ["doc_id", "text"])
    sets = list(near._full_sets(5)(iter([whole])))
    one = pa.Table.from_batches(sets).combine_chunks().to_batches()[0]
    profiles = list(near._profiles(iter([one.append_column("lonely", pa.nulls(3000, pa.list_(pa.int64())))])))
    for batches in (sets, profiles):
        assert [i for b in batches for i in b.column(0).to_pylist()] == list(range(3000))
        assert max(b.nbytes for b in batches) < 2 << 20
    assert {n for b in profiles for n in b.column(1).to_pylist()} == {296}
