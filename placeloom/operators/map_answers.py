"""Captured answers of the map service, unpacked into the element table that the school flow reads.

Each area's latest answer counts, even if it failed: elements of an older answer
may be gone from the map.  An answer is either taken whole or not at all, and an
area left out is listed with the reason.  Answers are parsed in Python, since
Spark's JSON reader accepts text that is cut off or followed by other text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.batches import row_batches
from placeloom.operators.captures import capture_index

KIND = "overpass"
ELEMENT_COLUMNS = ["area_id", "seq", "osm_type", "osm_id", "tags"]

_SCHEMA = "area_id bigint, seq bigint, osm_type string, osm_id bigint, tags map<string,string>, reason string"
_ARROW_SCHEMA = pa.schema([("area_id", pa.int64()), ("seq", pa.int64()), ("osm_type", pa.string()), ("osm_id", pa.int64()),
                           ("tags", pa.map_(pa.string(), pa.string())), ("reason", pa.string())])


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value) -> str | None:
    """A text as it is, other values as JSON; half a surrogate pair becomes a question mark."""
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)).encode("utf-8", "replace").decode()


def _whole(value) -> int | None:
    return value if type(value) is int and -(1 << 63) <= value < 1 << 63 else None


def read_answer(body: str | None) -> tuple[list[dict], str | None]:
    """(elements, None) of a usable answer, or no elements and the reason why it isn't one."""
    if body is None:
        return [], "no_body"
    try:
        answer = json.loads(body, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return [], "not_json"
    if not isinstance(answer, dict):
        return [], "not_an_object"
    elements = answer.get("elements", [])
    if not isinstance(elements, list) or not all(isinstance(e, dict) for e in elements):
        return [], "bad_elements"
    return elements, None


def _answer_rows(area_id: int, body: str | None) -> Iterator[tuple]:
    elements, reason = read_answer(body)
    if reason:
        yield area_id, None, None, None, None, reason
    for seq, element in enumerate(elements):
        tags = element.get("tags")
        tags = {_text(k): _text(v) for k, v in tags.items()} if isinstance(tags, dict) else {}
        yield area_id, seq, _text(element.get("type")), _whole(element.get("id")), list(tags.items()), None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for area_id, body in zip(*batch.columns) for row in _answer_rows(area_id.as_py(), body.as_py()))
    yield from row_batches(rows, _ARROW_SCHEMA)


def map_answers(map_captures: DataFrame) -> DataFrame:
    """One row per element of each area's latest answer, and one with a ``reason`` for each area whose latest answer is unusable.

    The areas are the request keys of kind ``overpass`` that are positive 64-bit
    numbers in plain digits.  ``seq`` is an element's place in the answer, from 0.
    Elements listed twice stay; one without tags has an empty map.  A tag that is no
    text keeps its JSON text.  Reasons: ``raised``, ``http_error``, ``no_body``,
    ``not_json``, ``not_an_object`` and ``bad_elements``.

    Only the latest answers' bodies are moved, each to a task by its capture id, so a
    large answer is parsed beside small ones.
    """
    log = map_captures.filter((F.col("kind") == KIND) & F.col("request_key").rlike(r"\A[1-9][0-9]{0,18}\z"))
    latest = capture_index(log).withColumn("area_id", F.col("request_key").try_cast("bigint")).filter("area_id is not null")
    failed = latest.filter("status is null or status >= 400").select(
        "area_id", F.when(F.col("status").isNull(), "raised").otherwise("http_error").alias("reason"))
    answered = latest.filter("status < 400").select("capture_id", "area_id")
    bodies = log.filter("status < 400").select("capture_id", "body").join(answered, "capture_id").dropDuplicates(["capture_id"])
    rows = bodies.select("area_id", "body").mapInArrow(_unpack, _SCHEMA)
    return rows.unionByName(failed, allowMissingColumns=True)


def answer_elements(answers: DataFrame) -> DataFrame:
    """The element table: area_id, seq, osm_type, osm_id, tags."""
    return answers.filter("reason is null").select(*ELEMENT_COLUMNS)


def unusable_areas(answers: DataFrame) -> DataFrame:
    """(area_id, reason) of each area whose latest answer gave no elements because it was unusable."""
    return answers.filter("reason is not null").select("area_id", "reason")
