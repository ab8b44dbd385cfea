"""Decode zipped place exports into member and record rows, in one distributed pass.

Input is a binary file listing (``path``, ``content``), as Spark's
``binaryFile`` source or a stored copy of it gives.  Each archive is opened in
memory inside a Python worker (no staging folder), every member is decoded
completely or not at all, and the pass emits one flat *entry* table:

* a ``bad_archive`` row for content that is not a readable ZIP;
* one head row per file member (``row_no`` NULL) with its format, size, the
  decoded header list and record count, or the decode error;
* one row per decoded record with its 0-based ``row_no`` and values aligned to
  the member's own header list.

Downstream operators only filter this table, so members, records and errors
come from the same scan.  Each archive is handled by one task; parallelism
follows the number of archive rows.
"""

from __future__ import annotations

import csv
import io
import json
import sys
import re
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeloom.functions.batches import row_batches

ENTRY_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
])

_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("format", pa.string()),
    ("bytes", pa.int64()), ("error", pa.string()), ("n_records", pa.int64()),
    ("row_no", pa.int64()), ("columns", pa.list_(pa.string())), ("values", pa.list_(pa.string())),
])

# Cell texts that pandas' CSV reader treats as missing by default.
CSV_NA_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
])


class DecodeError(Exception):
    pass


def member_format(name: str) -> str | None:
    """Decoder for a member name, by case-sensitive suffix."""
    if name.endswith(".csv"):
        return "csv"
    if name.endswith(".json") or name.endswith(".jsonl"):
        return "json"
    return None


def _csv_text(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise DecodeError("not utf-8") from exc
    return text[1:] if text.startswith("\ufeff") else text


def _csv_rows(text: str) -> Iterator[list[str]]:
    # By default a cell over 131,072 characters is an error.
    csv.field_size_limit(sys.maxsize)
    try:
        for r in csv.reader(io.StringIO(text, newline="")):
            if r:
                yield r
    except csv.Error as exc:
        raise DecodeError(str(exc)) from exc


def scan_csv(data: bytes) -> tuple[list[str], int, Callable[[], Iterator[list[str | None]]]]:
    """Validate a CSV member in one pass; return its header, record count and a re-reader.

    Missing tokens become None and short rows are padded; a row longer than
    the header, a missing header or invalid UTF-8 spoils the member.  Nothing
    but the text is held, so a large member costs its size once.
    """
    text = _csv_text(data)
    rows = _csv_rows(text)
    header = next(rows, None)
    if header is None:
        raise DecodeError("no header")
    width = len(header)
    n = 0
    for r in rows:
        if len(r) > width:
            raise DecodeError("row longer than header")
        n += 1

    def records() -> Iterator[list[str | None]]:
        it = _csv_rows(text)
        next(it)
        for r in it:
            vals = [None if c in CSV_NA_TOKENS else c for c in r]
            vals.extend([None] * (width - len(vals)))
            yield vals
    return header, n, records


def decode_csv(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a UTF-8 CSV member; missing tokens become None."""
    header, _, records = scan_csv(data)
    return header, list(records())


class _Num(str):
    """A JSON number kept as its source text."""


# JSON escapes can spell half of a character pair, which no UTF-8 text can hold.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return _LONE_SURROGATE.sub("\ufffd", str(v) if isinstance(v, str) else _compact(v))


def _compact(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def _loads(s: str):
    return json.loads(s, parse_int=_Num, parse_float=_Num, parse_constant=lambda c: _Num(c))


def scan_json(data: bytes) -> tuple[list[str], int, Callable[[], Iterator[list[str | None]]]]:
    """Validate a JSON or JSON-lines member; return its header (keys in first-seen order), count and a re-reader.

    JSON lines are parsed once to validate and collect keys and again to emit,
    so only the text is held; an array must be parsed whole.
    """
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise DecodeError("not utf-8") from exc
    header: dict[str, None] = {}
    try:
        if text[:1] == "[":
            objs = _loads(text)
            if not isinstance(objs, list):
                raise DecodeError("not an array")

            def source() -> Iterator:
                return iter(objs)
        else:
            lines = text.replace("\r\n", "\n").replace("\r", "\n")

            def source() -> Iterator:
                return (_loads(ln) for ln in lines.split("\n") if ln.strip())
        n = 0
        for o in source():
            if not isinstance(o, dict):
                raise DecodeError("record is not an object")
            for k, v in o.items():
                header.setdefault(k, None)
                if isinstance(v, (dict, list)):
                    _compact(v)  # nested too deep to write out is as bad as too deep to read
            n += 1
    except (ValueError, RecursionError) as exc:
        raise DecodeError(str(exc)) from exc
    cols = list(header)

    def records() -> Iterator[list[str | None]]:
        for o in source():
            yield [_json_text(o.get(c)) for c in cols]
    return [_json_text(c) for c in cols], n, records


def decode_json(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header (union of keys, first-seen order) and rows of a JSON or JSON-lines member."""
    cols, _, records = scan_json(data)
    return cols, list(records())


def _open_archive(content: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]] | None:
    """The archive and its file members by name, or None.

    Every member must extract, decoded or not, or the whole archive is bad; that check
    streams each member without keeping it.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        # A name stored twice keeps its later entry, as extracting the archive would.
        infos = list({i.filename: i for i in zf.infolist() if not i.is_dir()}.values())
        for info in infos:
            with zf.open(info) as fh:
                while fh.read(1 << 20):
                    pass
    except Exception:
        return None
    return zf, sorted(infos, key=lambda i: i.filename)


def list_archive(archive: str, content: bytes) -> Iterator[tuple]:
    """Entry tuples (see ENTRY_SCHEMA) for the members of one archive, without reading records."""
    opened = _open_archive(content)
    for info in opened[1] if opened else ():
        yield (archive, info.filename, member_format(info.filename), int(info.file_size), None, None, None, None, None)


def decode_archive(archive: str, content: bytes) -> Iterator[tuple]:
    """Entry tuples (see ENTRY_SCHEMA) for one archive; members are decoded one at a time."""
    opened = _open_archive(content)
    if opened is None:
        yield (archive, None, None, None, "bad_archive", None, None, None, None)
        return
    zf, infos = opened
    for info in infos:
        name = info.filename
        fmt = member_format(name)
        size = int(info.file_size)
        if fmt is None:
            yield (archive, name, None, size, None, None, None, None, None)
            continue
        try:
            cols, n, records = (scan_csv if fmt == "csv" else scan_json)(zf.read(info))
        except DecodeError:
            yield (archive, name, fmt, size, "bad_csv" if fmt == "csv" else "bad_json",
                   None, None, None, None)
            continue
        yield (archive, name, fmt, size, None, n, None, cols, None)
        for i, vals in enumerate(records()):
            yield (archive, name, fmt, size, None, n, i, cols, vals)


def _decode_batches(decode: Callable[[str, bytes], Iterator[tuple]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = ((path.as_py(), content.as_py() or b"") for batch in batches for path, content in zip(*map(batch.column, ("path", "content"))))
        yield from row_batches((row for archive in archives for row in decode(*archive)), _ARROW_SCHEMA)
    return run


def zip_archives(listing: DataFrame) -> DataFrame:
    """Rows of a binary file listing whose path ends in ``.zip`` (case-sensitive)."""
    return listing.filter(F.col("path").endswith(".zip")).select("path", "content")


def archive_entries(listing: DataFrame) -> DataFrame:
    """Decode every ``.zip`` row of a binary file listing into entry rows (ENTRY_SCHEMA)."""
    return zip_archives(listing).mapInArrow(_decode_batches(decode_archive), ENTRY_SCHEMA)


def member_heads(entries: DataFrame) -> DataFrame:
    """One row per file member (and per bad archive)."""
    return entries.filter(F.col("row_no").isNull())


def records(entries: DataFrame) -> DataFrame:
    """One row per decoded record: archive, member, row_no, columns, values."""
    return entries.filter(F.col("row_no").isNotNull()).select(
        "archive", "member", "row_no", "columns", "values")


def archive_member_listing(listing: DataFrame) -> DataFrame:
    """The members of every readable ``.zip`` row of a binary file listing; no record is decoded for it."""
    members = zip_archives(listing).mapInArrow(_decode_batches(list_archive), ENTRY_SCHEMA)
    return members.filter(F.col("member").isNotNull()).select(
        "archive", "member", "format", "bytes")
