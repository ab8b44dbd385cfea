"""Fixed patterns against plain regular expressions, and the learned part on made-up secrets held out of any list."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm.personal_data import KINDS, _luhn, base_spans, personal_data
from placeloom.llm.weak_labels import estimate

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((k, *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(alphabet="a@.-+1 ", max_size=40), st.text(alphabet="0123456789.+ -()", max_size=60), st.text(max_size=30)))
def test_fixed_patterns(text):
    assert base_spans(text) == plain(text)


def test_known_numbers_and_long_runs():
    # Made-up contact data and a well-known test card number.
    text = "é a.b+c@mail.example.com, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111, +1 (229) 555-4838"
    assert [KINDS[k] for k, _, _ in base_spans(text)] == ["email", "ip", "card", "phone"]
    for unit in ("1", "a", "a@", "1.", "+1(", "@"):
        base_spans(unit * 200_000)


def test_secrets_are_learned(spark):
    rng = random.Random(4)
    secret = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows, expected = [], set()
    for i in range(300):
        text = rng.choice(["see version 2.0 on page 1234 please", "in 1999 there were 12,500 of them", "no numbers at all"])
        if i % 3 == 0:  # passwords and keys made up for this test
            text += rng.choice([f" password={secret(18)}", f' token = "{secret(40)}"', f" AKIA{secret(16).upper()}"]) + " and more"
            expected.add(i)
        rows.append((i, text))
    rows += [(900, None), (901, ""), (None, "a@b.cc"), (0, rows[0][1])]
    got = personal_data(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_ip int")).collect()
    found = {r.doc_id for r in got if r.n_secret}
    assert len(got) == len(rows) and found <= expected and len(found) > 0.95 * len(expected)
    one = next(r for r in got if r.doc_id is None)
    assert (one.spans, one.base_sha256, one.n_email) == ("email:0:6", hashlib.sha256(b"email:0:6").hexdigest(), 1)
    assert next(r for r in got if r.doc_id == 900).spans == ""


def test_no_documents(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reliable_labelers_outweigh_noise():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    votes = np.column_stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.85, 0.55)]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    belief = estimate(votes, np.ones(4000))
    assert ((belief > 0.5) == truth).mean() > 0.93
