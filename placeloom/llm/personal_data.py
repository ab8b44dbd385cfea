"""Personal data in texts: fixed patterns for well-known kinds, and a learned classifier for secrets they don't name.

Passwords, keys and account codes have no pattern of their own.  Every word with a
digit that no fixed pattern covers is a candidate.  Labelers that look at its
shape, at the words around it (a gazetteer), at its context and at how letters and
digits mix vote on it.  Their reliabilities are estimated from all candidates of
the corpus, and a classifier trained on the outcome decides on each candidate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm.weak_labels import estimate, train
from placeloom.session import Workspace

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is entered at its start only; inside it the outcome would be the same.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\S+")
LONG_WORD = 200

#: Words that announce a secret or a person's code, and words that announce a plain number.
TELLING = frozenset("password passwd passwort pass pwd token secret key apikey api_key login pin account iban ssn passport phone tel mobile fax".split())
PLAIN = frozenset("version v page chapter section figure table article year vol no nr number step part line copyright".split())


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(place of the kind in KINDS, start, end), in this order."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((0, start, found.end()))
        end = found.end() if found else at + 1
        at = text.find("@", end)
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                out.append((1, *m.span()))
        for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    out.append((kind, *m.span()))
    return out


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """(start, end, votes, features) of words with a digit outside ``taken``; votes are y, n or - and features 1 or 0."""
    out = []
    if not DIGIT.search(text):
        return out
    taken, k, before = sorted((a, b) for _, a, b in taken), 0, ["", ""]
    reach = 0
    for m in WORD.finditer(text):
        word = m[0]
        if DIGIT.search(word):
            while k < len(taken) and taken[k][0] < m.end():
                reach = max(reach, taken[k][1])
                k += 1
            if reach <= m.start():
                name, sign, value = word.rpartition("=") if "=" in word.rstrip("=") else word.rpartition(":") if ":" in word.rstrip(":") else ("", "", word)
                core = value.strip("\"'.,;:!?()[]{}<>")
                if len(core) >= 4 and DIGIT.search(core):
                    start = m.start() + len(name) + len(sign) + value.index(core)
                    said = [w.strip("\"'.,;:=(").lower() for w in (name, *before)]
                    out.append((start, start + len(core), *_judge(core, said, bool(sign) or before[0] in ("=", ":") or value[0] in "\"'")))
        before = [word[-LONG_WORD:], before[0]]
    return out


def _judge(core: str, said: list[str], assigned: bool) -> tuple[str, str]:
    digits = sum(c.isdigit() for c in core)
    letters = sum(c.isalpha() for c in core)
    turns = len(re.findall(r"(?<=[0-9])(?=[^\W\d_])|(?<=[^\W\d_])(?=[0-9])", core))
    number = re.fullmatch(r"[0-9]+(?:[.,:/-][0-9]+)*%?", core)
    shape = "y" if digits + letters >= 12 and digits >= 2 and letters >= 2 or re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", core) else "n" if number or len(core) < 8 else "-"
    gazetteer = "y" if TELLING & {*said} else "n" if PLAIN & {*said} else "-"
    context = "y" if assigned else "-" if letters else "n"
    mixed = "y" if turns >= 3 else "n" if turns <= 1 else "-"
    features = (len(core) >= 8, len(core) >= 12, len(core) >= 18, turns >= 2, turns >= 5, bool(number), assigned, bool(TELLING & {*said}), 2 * digits > len(core))
    return shape + gazetteer + context + mixed, "".join("01"[f] for f in features)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    more = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string()), ("features", pa.string())]))
    for batch in batches:
        counts, bases, extra = [[] for _ in KINDS], [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = base_spans(text)
            for k, n in enumerate(counts):
                n.append(sum(s[0] == k for s in spans))
            bases.append(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans))
            extra.append([dict(zip(("start", "end", "votes", "features"), c)) for c in candidates(text, spans)])
        sums = [hashlib.sha256(b.encode()).hexdigest() for b in bases]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(sums, pa.string()), pa.array(bases, pa.string()), pa.array(extra, more)],
                                         ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "candidates"])


def learn(patterns: list[tuple[str, str, int]]) -> list[str]:
    """The features that mean a secret, from (votes, features, count) of all candidates."""
    if not patterns:
        return []
    votes = np.array([["-ny".index(v) - 1 for v in p[0]] for p in patterns])
    features = np.array([[int(f) for f in p[1]] for p in patterns])
    counts = np.array([p[2] for p in patterns], float)
    weights = train(features, estimate(votes, counts), counts)
    return sorted({p[1] for p, score in zip(patterns, features @ weights[:-1] + weights[-1]) if score > 0})


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_secret) for each row of ``docs``.

    ``spans`` lists kind:start:end in code points, the end exclusive, by kind and
    start; the kind of learned spans is ``secret``, and comes last.
    ``base_sha256`` is the checksum of the same list without them.  A null or
    empty text has no spans.  Ids may be null or repeated, and other columns
    aren't read.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = work.save(texts.mapInArrow(_find, f"doc_id {kind}, " + "".join(f"n_{k} bigint, " for k in KINDS)
                                       + "base_sha256 string, base string, candidates array<struct<start: bigint, end: bigint, votes: string, features: string>>"), "found")
    # Votes and features are a few letters each, so there are at most some thousand patterns.
    patterns = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()
    secret = learn(sorted(map(tuple, patterns.collect())))
    chosen = F.filter("candidates", lambda c: c["features"].isin(secret) if secret else F.lit(False))
    listed = F.transform(chosen, lambda c: F.concat_ws(":", F.lit("secret"), c["start"].cast("string"), c["end"].cast("string")))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
                        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), listed).alias("spans"), F.size(chosen).cast("bigint").alias("n_secret"))
