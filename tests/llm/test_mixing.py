"""Apportionment against handing out block after block, and mixtures against their targets."""

import random
import re
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from placeloom.llm import mixing
from placeloom.llm.mixing import apportion, mixture, targets


def one_by_one(shares, blocks):
    got = [0] * len(shares)
    for _ in range(blocks if any(shares) else 0):
        got[max(range(len(shares)), key=lambda i: (Fraction(shares[i], 2 * got[i] + 1), -i))] += 1
    return got


def test_apportionment_equals_one_block_at_a_time(spark):
    rng = random.Random(5)
    groups = [([rng.choice([0, 1, 5, rng.randrange(1, 1000)]) for _ in range(rng.randrange(1, 12))], rng.randrange(60)) for _ in range(60)]
    groups += [([1, 1, 1], 2), ([0, 0], 0), ([1000, 1], 3), ([3, 1, 1, 1, 1, 1], 4)]
    groups = [(shares, n if any(shares) else 0) for shares, n in groups]
    rows = [(g, i, float(s), n) for g, (shares, n) in enumerate(groups) for i, s in enumerate(shares)]
    parties = spark.createDataFrame(rows, "g int, i int, share double, n int")
    got = defaultdict(dict)
    for r in apportion(parties, F.col("n"), "share", ["g"], "i", "quota").collect():
        got[r.g][r.i] = r.quota
    assert [[got[g][i] for i in range(len(s))] for g, (s, _) in enumerate(groups)] == [one_by_one(s, n) for s, n in groups]


def shared_out(sizes, weights, most):
    left, free, out = sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in over or free:
            out[i] = most * sizes[i] if over else unit * weights[i]
        if not over:
            break
        left -= sum(most * sizes[i] for i in over)
        free -= over
    return out


def test_targets_stop_at_the_limit(spark):
    rng = random.Random(6)
    for sizes in ([0, 0], [5], [1, 1000, 50], [rng.choice([0, 3, 10_000]) for _ in range(20)], [rng.randrange(1, 10 ** rng.randrange(1, 6)) for _ in range(30)]):
        weights = [1.0 + i % 3 for i in range(len(sizes))]
        table = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "place int, source_size long, weight double")
        got = [r.target for r in targets(table).orderBy("place").collect()]
        assert all(abs(a - b) < 1e-6 * max(1, b) for a, b in zip(got, shared_out(sizes, weights, 3)))


def test_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SIZE", 2000)
    rng = random.Random(7)
    rows = [(i, " ".join(["word"] * rng.randrange(200)) + rng.choice(["", "\n", "\x0b\x1c é"]), rng.choice(["a", "a", "a", "B", "é", None, "tiny" if i < 9 else "a"])) for i in range(900)]
    rows += [(None, "one two", "a"), (900, None, "a"), (900, "", None), (7, "x " * 9, "a"), (7, "x " * 9, "a"), (901, "long " * 30_000, "B"), (902, None, "empty")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    got = mixture(docs.repartition(5)).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    per_source = defaultdict(int)
    for _, text, source in rows:
        per_source[source] += size(text)
    names = sorted(per_source, key=lambda s: (s is None, (s or "").encode()))
    target = dict(zip(names, shared_out([per_source[s] for s in names], [1 + i % 3 for i in range(len(names))], 3)))
    assert sorted((r.doc_id or -1, r.size, r.source_size, round(r.target, 3)) for r in got) == sorted((i or -1, size(t), per_source[s], round(target[s], 3)) for i, t, s in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    taken = defaultdict(int)
    for r in got:
        taken[r.source_size] += r.taken
    assert all(abs(taken[per_source[s]] - target[s]) <= 16 + .002 * target[s] for s in names)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixture(docs.repartition(2)).collect()), key=str)
    assert mixture(docs.limit(0)).count() == 0
