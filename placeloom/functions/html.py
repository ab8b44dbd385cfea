"""Lenient HTML flattening for the page operators, run inside Python workers.

A captured page is flattened into rows Spark can filter, rank and join: anchor
rows (href, resolved URL, classes, text), and one row with the page's texts and its
price mentions.  The tree rules
follow the common lenient reading of ``html.parser`` event streams:

* character references are decoded, and adjacent text stays one text node;
* void elements (``br``, ``img``, ...) never open, so they contain nothing;
* an unclosed element contains everything that follows it;
* an end tag closes the most recent open element of that name and every
  element opened after it; an end tag with no open match is ignored;
* the document itself is the top ancestor;
* script, style and comment contents are text for price search and ancestor
  texts, but make no elements, and are left out of anchor text; whether an
  anchor speaks of a menu doesn't depend on text in template, rt or rp either.

An ancestor's texts are a range of the page's text list, and an anchor's text is
a range of one joined string, so a page's row grows with the page and not with
its nesting, however many elements are left unclosed.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, repeat
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import types as T

from placeloom.functions.batches import row_batches

# Elements that never hold content (HTML void elements, including obsolete ones).
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
])

PRICE_RE = re.compile(r"\$\d+(?:\.\d{2})?")
_WRITTEN = re.compile(r"(?:\d|[.,](?=\d))+")
DESCRIPTION_CHARS = 200
#: How long a text that names an item is.
NAME_MIN, NAME_MAX = 3, 99
_MENU = re.compile("menu", re.IGNORECASE)
#: A start tag whose attributes, if any, are all in double quotes.
_PLAIN_TAG = re.compile(r'<([A-Za-z][A-Za-z0-9]*)(?:[ \n]+[A-Za-z][A-Za-z0-9-]*="[^"]*")*>')
_PLAIN_END = re.compile(r"</([A-Za-z][A-Za-z0-9]*)>")

TEXT, RAW, COMMENT, ASIDE = 0, 1, 2, 3  # plain text; script/style content; comment; text inside ASIDE_ELEMENTS

# Elements whose text a reader doesn't see in place: page templates and reading aids.
ASIDE_ELEMENTS = frozenset(["template", "rt", "rp"])


class _Element:
    __slots__ = ("name", "attrs", "start", "end")

    def __init__(self, name, attrs, start):
        self.name = name
        self.attrs = attrs
        self.start = start
        self.end = None


class FlatDocument(HTMLParser):
    """Parse a page once into text nodes, element ranges, anchors and price mentions."""

    def __init__(self, track_text: bool = True):
        super().__init__(convert_charrefs=True)
        self.track_text = track_text
        self.nodes: list[str] = []
        self.kinds: list[int] = []
        self.root = _Element("[document]", {}, 0)
        self.stack: list[_Element] = [self.root]
        self.anchors: list[_Element] = []
        self.mentions: list[tuple[int, tuple[_Element, ...]]] = []
        self._pending: list[str] = []
        self._pending_kind = TEXT
        self._open: Counter[str] = Counter()  # open elements by name

    # -- text handling
    def _flush(self):
        if self._pending:
            text = "".join(self._pending)
            self._pending = []
            self._add_node(text, self._pending_kind)

    def _add_node(self, text: str, kind: int):
        idx = len(self.nodes)
        self.nodes.append(text)
        self.kinds.append(kind)
        if PRICE_RE.search(text):
            chain = tuple(reversed(self.stack[-3:]))
            self.mentions.append((idx, chain))

    def handle_data(self, data):
        if not self.track_text:
            return
        kind = RAW if self.stack[-1].name in ("script", "style") else self._plain()
        if self._pending and kind != self._pending_kind:
            self._flush()
        self._pending_kind = kind
        self._pending.append(data)

    def _plain(self) -> int:
        return ASIDE if any(self._open[name] for name in ASIDE_ELEMENTS) else TEXT

    def handle_comment(self, data):
        self._flush()
        if self.track_text:
            self._add_node(data, COMMENT)

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA["):
            self._add_node(data[len("CDATA["):], self._plain())

    def parse_html_declaration(self, i):
        """Read ``<![`` that opens no CDATA section as a comment up to the next ``>``."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            end = self.rawdata.find(">", i)
            end = len(self.rawdata) if end < 0 else end
            self.handle_comment(self.rawdata[i + 2:end])
            return min(end + 1, len(self.rawdata))
        return super().parse_html_declaration(i)

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    # -- elements
    def parse_starttag(self, i):
        """Read over a plain tag at once: only the attributes of anchors matter, and most tags are others."""
        plain = _PLAIN_TAG.match(self.rawdata, i)
        tag = plain and plain[1].lower()
        if not plain or tag == "a" or tag in self.CDATA_CONTENT_ELEMENTS:
            return super().parse_starttag(i)
        self.handle_starttag(tag, ())
        return plain.end()

    def parse_endtag(self, i):
        plain = None if self.cdata_elem else _PLAIN_END.match(self.rawdata, i)
        if not plain:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def updatepos(self, i, j):
        """Line numbers, which no one asks for, aren't counted."""
        return j

    def handle_starttag(self, tag, attrs):
        if not self.track_text and tag != "a":
            return
        self._flush()
        attr_map = {}
        for k, v in attrs:
            attr_map[k] = "" if v is None else v
        el = _Element(tag, attr_map, len(self.nodes))
        if tag == "a":
            self.anchors.append(el)
            if not self.track_text:
                return
        if tag in VOID_ELEMENTS:
            el.end = el.start
            return
        self.stack.append(el)
        self._open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._close(tag)

    def handle_endtag(self, tag):
        self._flush()
        self._close(tag)

    def _close(self, tag):
        if not self._open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name == tag:
                end = len(self.nodes)
                for el in self.stack[i:]:
                    el.end = end
                    self._open[el.name] -= 1
                del self.stack[i:]
                return

    def finish(self):
        self.close()
        self._flush()
        end = len(self.nodes)
        for el in self.stack:
            el.end = end
        self.stack = [self.root]
        return self


def parse(body: str, track_text: bool = True) -> FlatDocument:
    """Flatten one page; without ``track_text`` only elements and anchors are kept."""
    doc = FlatDocument(track_text)
    doc.feed(body)
    return doc.finish()


class _Joined:
    """The page's text nodes of some kinds as one string, in which an element's text is a range."""

    def __init__(self, doc: FlatDocument, kinds: tuple[int, ...]):
        parts = [t if k in kinds else "" for t, k in zip(doc.nodes, doc.kinds)]
        self.text = "".join(parts)
        self.at = [0, *accumulate(map(len, parts))]

    def of(self, el: _Element) -> str:
        return self.text[self.at[el.start]:self.at[el.end]]


def anchor_texts(doc: FlatDocument) -> list[str]:
    """The text of each anchor, joined as it stands."""
    joined = _Joined(doc, (TEXT, ASIDE))
    return [joined.of(el) for el in doc.anchors]


def menu_anchors(doc: FlatDocument) -> list[bool]:
    """Whether each anchor's text mentions ``menu``, in any case."""
    joined = _Joined(doc, (TEXT,))
    found = [m.start() for m in _MENU.finditer(joined.text)]
    first = [bisect.bisect_left(found, joined.at[el.start]) for el in doc.anchors]
    return [i < len(found) and found[i] + len("menu") <= joined.at[el.end] for i, el in zip(first, doc.anchors)]


def _start(short: list[str], span: tuple[int, int], matched: str) -> list[str]:
    """The first of an ancestor's texts other than the matched one: a name, and then what a description can hold."""
    out, size = [], 0
    for i in range(*span):
        if short[i] != matched:
            out.append(short[i])
            size += len(out[-1]) + 1 if len(out) > 1 else 0
            if size > DESCRIPTION_CHARS:
                break
    return out


def price_texts(doc: FlatDocument) -> tuple[list[str], list[tuple]]:
    """(texts, mentions): the page's non-blank texts, stripped, and its price mentions.

    A mention is the matched text, the range of ``texts`` within each of its nearest
    ancestors, and the first texts of these.
    """
    at, texts = [], []
    for i, text in enumerate(doc.nodes):
        if text := text.strip():
            at.append(i)
            texts.append(text)
    short = [" ".join(text.split())[:DESCRIPTION_CHARS] for text in texts] if doc.mentions else []
    mentions = []
    for node, chain in doc.mentions:
        matched = PRICE_RE.search(doc.nodes[node]).group(0)
        ranges = [(bisect.bisect_left(at, el.start), bisect.bisect_left(at, el.end)) for el in chain]
        mentions.append((matched, ranges, [_start(short, r, matched) for r in ranges]))
    return texts, mentions


def _name_node(doc: FlatDocument, filled: list[int], matched: str, chain: tuple[_Element, ...]) -> int | None:
    """The text node that names the item of a price: the first of its nearest ancestor in which that can be a name."""
    for el in chain:
        for i in range(bisect.bisect_left(filled, el.start), bisect.bisect_left(filled, el.end)):
            text = " ".join(doc.nodes[filled[i]].split())
            if text != matched:
                if NAME_MIN <= len(text) <= NAME_MAX:
                    return filled[i]
                break
    return None


def price_faults(doc: FlatDocument) -> list[tuple[str, list[str]]]:
    """For each price mention, the amount as the page writes it, and in what the item taken from it misquotes the page."""
    filled = [i for i, text in enumerate(doc.nodes) if text.strip()]
    named: set[int] = set()
    out = []
    for node, chain in doc.mentions:
        price = PRICE_RE.search(doc.nodes[node])
        written = _WRITTEN.match(doc.nodes[node], price.start() + 1)[0]
        name = _name_node(doc, filled, price[0], chain)
        faults = [] if name is None else [fault for fault, holds in (
            ("price_cut", written != price[0][1:]),
            ("price_in_name", name == node),
            ("hidden_text", bool({doc.kinds[node], doc.kinds[name]} & {RAW, COMMENT})),
            ("borrowed_name", name in named),
        ) if holds]
        named.add(name)
        out.append((written, faults))
    return out


PAGE_ROW_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("rec", T.StringType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("href_ord", T.IntegerType()),
    T.StructField("result_ord", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("resolved", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("menu_text", T.BooleanType()),
    T.StructField("quotes", T.ArrayType(T.StructType([T.StructField("written_price", T.StringType()), T.StructField("faults", T.ArrayType(T.StringType()))]))),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("mentions", T.ArrayType(T.StructType([
        T.StructField("matched_text", T.StringType()),
        T.StructField("ranges", T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("stop", T.IntegerType())]))),
        T.StructField("starts", T.ArrayType(T.ArrayType(T.StringType()))),
    ]))),
])

_ARROW_PAGE_ROW = pa.schema([
    ("capture_id", pa.int64()), ("rec", pa.string()), ("ord", pa.int32()),
    ("href_ord", pa.int32()), ("result_ord", pa.int32()), ("href", pa.string()),
    ("resolved", pa.string()), ("text", pa.string()), ("menu_text", pa.bool_()),
    ("quotes", pa.list_(pa.struct([("written_price", pa.string()), ("faults", pa.list_(pa.string()))]))),
    ("texts", pa.list_(pa.string())),
    ("mentions", pa.list_(pa.struct([("matched_text", pa.string()), ("ranges", pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))), ("starts", pa.list_(pa.list_(pa.string())))]))),
])


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` resolved against ``base`` as RFC 3986 has it."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        # A malformed host can't be joined, but the link still leads somewhere.
        return f"{base.partition(':')[0]}:{href}" if href.lstrip().startswith("//") else href


def page_rows(key: int, url: str | None, body: str, anchors: bool = True, texts: bool = False,
              mentions: bool = True, menu_flags: bool = True, results_only: bool = False) -> Iterator[tuple]:
    """Rows of PAGE_ROW_SCHEMA for one page: ``a`` for each anchor, and ``p`` for a page with price mentions.

    ``texts`` adds each anchor's text, and ``menu_flags`` whether that mentions ``menu``.
    ``results_only`` leaves out anchors that aren't search results.
    """
    doc = parse(body, track_text=mentions or texts or menu_flags)
    if anchors:
        href_n = 0
        result_n = 0
        text = anchor_texts(doc) if texts else repeat(None)
        menu = menu_anchors(doc) if menu_flags else repeat(None)
        for i, (el, said, flag) in enumerate(zip(doc.anchors, text, menu)):
            href = el.attrs.get("href")
            classes = el.attrs.get("class")
            is_result = classes is not None and (classes == "result__url" or "result__url" in classes.split())
            if is_result or not results_only:
                yield (key, "a", i,
                       href_n if href is not None else None,
                       result_n if is_result else None,
                       href, resolve(url, href) if texts or menu_flags else None, said, flag, None, None, None)
            if href is not None:
                href_n += 1
            if is_result:
                result_n += 1
    if mentions and doc.mentions:
        yield (key, "p", 0, None, None, None, None, None, None, price_faults(doc), *price_texts(doc))


def flatten_pages_fn(**options):
    """A mapInArrow function over (capture_id, url, body) batches, with the options of ``page_rows``."""
    def run(batches):
        pages = ((key.as_py(), url.as_py(), body.as_py()) for batch in batches for key, url, body in zip(*map(batch.column, ("capture_id", "url", "body"))))
        yield from row_batches((row for key, url, body in pages if body is not None for row in page_rows(key, url, body, **options)), _ARROW_PAGE_ROW)
    return run


MENTION_SCHEMA = "page_url string, node_ord int, matched_text string, price string, contexts array<array<string>>"
_ARROW_MENTION = pa.schema([("page_url", pa.string()), ("node_ord", pa.int32()), ("matched_text", pa.string()), ("price", pa.string()), ("contexts", pa.list_(pa.list_(pa.string())))])


def expand_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """page_url, texts, mentions -> one row per mention with the texts of its ancestors, those equal to the matched one left out."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for url, texts, mentions in zip(*batch.columns):
                url, texts = url.as_py(), texts.as_py()
                for i, m in enumerate(mentions.as_py()):
                    matched = m["matched_text"]
                    yield url, i, matched, matched[1:], [[t for t in texts[r["first"]:r["stop"]] if t != matched] for r in m["ranges"]]
    yield from row_batches(rows(), _ARROW_MENTION)
