"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

from placeloom.llm.phrases import phrases


def brute(rows, top, least):
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -s))
    return sorted(out)


def made_up_texts(seed, n=400):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["é", "Ab", "aB", "Ünit", "\x1c", "x-y"]
    known = ["new york city", "new york", "ad hoc", "of the", "in spite of", "san marino"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(known) if rng.random() < .3 else words[min(int(rng.expovariate(.15)), len(words) - 1)] for _ in range(rng.randrange(30))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", " ", "\t ", ", ", ".", "\n"]) for p in parts), rng.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (None, None), (" ?! ", "fr")]


def test_equals_counting_everything(spark):
    rows = made_up_texts(1) + [("so long " * 40_000, "long")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, a int, phrase string").repartition(3)
    for top, least in ((2000, 10), (3, 2)):
        assert sorted(map(tuple, phrases(docs, top, least).collect())) == brute(rows, top, least), (top, least)


def test_empty(spark):
    assert phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
