"""Archives: every page comes back, equal payloads are stored once."""

import base64
import hashlib

import pytest

from placeloom.llm.web_archives import read_archives, write_archives

ROWS = [(5, "http://a.example/x", "<p>same</p>"), (2, "http://b.example/", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://c.example/", None),
        (3, "http://d.example/\r\nX-Made-Up: 1", ""), (4, "http://é.example/", "é\r\n\r\nWARC/1.1\r\n" * 3), (4, "http://é.example/", "é\r\n\r\nWARC/1.1\r\n" * 3),
        (None, "http://e.example/", "<p>same</p>"), (7, "http://f.example/", "x" * 300_000)]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip(spark, scratch, min_bytes):
    pages = spark.createDataFrame([(*r, "extra") for r in ROWS], "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/warc", min_bytes)
    got = read_archives(spark, f"{scratch}/warc").collect()
    expected = []
    for page, _, html in ROWS:
        data = (html or "").encode()
        same = [p for p, _, h in ROWS if p is not None and (h or "").encode() == data]
        original = min(same) if len(data) >= min_bytes and page is not None and min(same) != page else None
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if original is None else "revisit",
                         original, data if original is None else None))
    key = lambda r: (r[0] or 0, r[1])
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload) for r in got], key=key) == sorted(expected, key=key)
    assert {r.page_id: r.url for r in got}[3] == "http://d.example/%0D%0AX-Made-Up:%201"


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
