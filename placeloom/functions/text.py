"""Column expressions for the text rules the directory jobs share.

Spark's ``trim`` removes only the space character and Java's ``\\s`` misses
no-break spaces, so stripping and collapsing use a Unicode-aware class that
also covers the information separators U+001C to U+001F, as Python's
``str.strip`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{WS}+|{WS}+$"
_RUNS = rf"(?U){WS}+"

# A readable price text: digits with an optional dot and digits.
READABLE_PRICE = r"^[0-9]+(\.[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` rules)."""
    return F.regexp_replace(col, _STRIP, "")


def collapse_ws(col: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(col, _RUNS, " ")


def squish(col: Column) -> Column:
    """Collapse white-space runs to one space and strip the ends."""
    return strip_ws(collapse_ws(col))


def form_encode(col: Column) -> Column:
    """Form-encode text: UTF-8 bytes, unreserved ``A-Za-z0-9_.-~`` kept, space as ``+``.

    Java's encoder keeps ``*`` and escapes ``~``; both are swapped back.
    """
    enc = F.url_encode(col)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _escape_stray_percent(col: Column) -> Column:
    return F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25")


def percent_decode(col: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8, keeping ``+`` and invalid escapes as they are."""
    return F.try_url_decode(F.replace(_escape_stray_percent(col), F.lit("+"), F.lit("%2B")))


def form_decode(col: Column) -> Column:
    """Decode a form-encoded value: ``+`` is a space, ``%XX`` are UTF-8 bytes."""
    return F.try_url_decode(_escape_stray_percent(col))


def url_host(col: Column, strip_port: bool = False, strip_www: bool = False) -> Column:
    """Host of a URL: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased.

    NULL when the text has no ``://``.  ``strip_port`` drops a ``:port`` suffix and
    ``strip_www`` one leading ``www.``.
    """
    at = F.instr(col, "://")
    rest = F.substr(col, at + 3, F.lit(1 << 30))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    if strip_port:
        host = F.regexp_replace(host, r":[0-9]*$", "")
    host = F.lower(host)
    if strip_www:
        host = F.regexp_replace(host, r"^www\.", "")
    return F.when(at > 0, host)
