"""Repetition measures against plain counting, text by text."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from placeloom.llm.quality import MOST_REPEATED, _measure, keep_good, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")

    def covered(n):
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(runs)
        return {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(n)}

    seen, again = set(), []
    for line in (text or "").split("\n"):
        if WORD.search(line):
            if line in seen:
                again.append(line)
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(again), len(covered(3)),
            *(sum(len(words[i]) for i in covered(n)) for n in MOST_REPEATED), sum(map(len, again)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n#\t|", max_size=80)), max_size=6))
@example(["\n", "a", None, "a\n", "\na\na", ""])
def test_measures_equal_plain_counting(texts):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
    got = [tuple(r.values())[1:] for out in _measure(iter([batch])) for r in out.to_pylist()]
    assert got == [brute(t) for t in texts]


def test_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(200))
    rows = [(1, clean), (2, " ".join(["same old thing"] * 60)), (3, "short"), (4, None), (5, "\n".join([clean[:400]] * 3) + clean), (1, clean), (None, clean)]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, kept boolean")
    got = quality(docs).collect()
    assert [(r.doc_id, r.base_failed, r.kept) for r in got] == [
        (1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, True, False), (1, False, True), (None, False, True)]
    good = keep_good(docs)
    assert good.columns == docs.columns and sorted(map(tuple, good.collect()), key=str) == sorted([(1, clean, True), (1, clean, True), (None, clean, True)], key=str)
    assert quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_measures_come_back_from_python(spark):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    plan = keep_good(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
