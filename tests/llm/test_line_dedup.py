"""Line dedup against comparing every line with every earlier one."""

import random

from placeloom.llm.line_dedup import LEAST_WORDS, dedup_lines


def near(a, b):
    if (len(a) < LEAST_WORDS) != (len(b) < LEAST_WORDS):
        return False
    if len(a) < LEAST_WORDS:
        a, b = list(" ".join(a)), list(" ".join(b))
    if len(a) > len(b):
        a, b = b, a
    if min(len(a), len(b)) < LEAST_WORDS or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(rows):
    lines = {(i is not None, i or 0, p): line.split() for i, t in rows for p, line in enumerate((t or "").split("\n")) if line.split()}
    gone = {at for at, words in lines.items() if any(b < at and (words == other or near(words, other)) for b, other in lines.items())}
    return [(i, t if t is None else "\n".join(line for p, line in enumerate(t.split("\n")) if (i is not None, i or 0, p) not in gone)) for i, t in rows]


def test_lines_equal_all_pairs(spark):
    rng = random.Random(2)
    lines = [" ".join(rng.choice("abcdefg") for _ in range(rng.choice([1, 3, 9, 10, 11, 12, 30]))) for _ in range(40)]

    def edited(line):
        words = line.split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([[], ["x"], ["new"]])
            words = words or ["z"]
        return rng.choice([" ", "  "]).join(words)

    rows = [(i, "\n".join(edited(rng.choice(lines)) for _ in range(rng.randrange(1, 8)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (None, lines[0] + "\nonly here"), (103, "a b a b a b a b a b\nb a b a b a b a b a"), rows[0]]
    docs = spark.createDataFrame([(t, i, "extra", 5) for i, t in rows], "text string, doc_id long, place string, n int")
    got = dedup_lines(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(brute(rows), key=str)


def test_short_lines_one_character_apart(spark):
    lines = ["Copyright 2023 Acme Inc.", "Copyright 2024 Acme Inc.", "Copyright 2024  Acme Inc", "Copyright 2024 Other Inc.", "Page 1", "Page 2", "abcdefghij", "a b c d e f g h i j"]
    got = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(got, key=lambda r: r.doc_id)] == [lines[0], "", "", *lines[3:]]


def test_no_documents_and_a_very_long_line(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long = " ".join(f"w{i}" for i in range(20_000))
    got = dedup_lines(spark.createDataFrame([(1, long), (2, long.replace("w500 ", "v "))], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: long, 2: ""}
