"""The Spark text expressions agree with Python's string and URL semantics on generated text."""

import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeloom.functions.text import (collapse_ws, form_decode, form_encode, percent_decode, squish, strip_ws,
                                      url_host)

# Characters that stress the rules: white space of several kinds (including the separators
# U+001C..U+001F and no-break spaces), URL punctuation, escapes and non-ASCII letters.
ALPHABET = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\xa0 　​aZ09_.-~*+%&=/?#é€😀"

texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)

escaped = st.lists(
    st.lists(st.one_of(
        st.text(alphabet="ab+%zZ9 ", max_size=3),
        st.text(alphabet="é€😀a ~", min_size=1, max_size=2).map(lambda t: urllib.parse.quote(t, safe="")),
    ), max_size=5).map("".join),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@SETTINGS
@given(values=texts)
def test_strip_and_collapse_match_python(spark, values):
    assert _apply(spark, values, strip_ws) == [v.strip() for v in values]
    assert _apply(spark, values, collapse_ws) == [re.sub(r"\s+", " ", v) for v in values]
    assert _apply(spark, values, squish) == [re.sub(r"\s+", " ", v).strip() for v in values]


@SETTINGS
@given(values=texts)
def test_form_encoding_matches_python(spark, values):
    assert _apply(spark, values, form_encode) == [urllib.parse.quote_plus(v) for v in values]


@SETTINGS
@given(values=escaped)
def test_percent_and_form_decoding_match_python(spark, values):
    assert _apply(spark, values, percent_decode) == [urllib.parse.unquote(v) for v in values]
    assert _apply(spark, values, form_decode) == [urllib.parse.unquote_plus(v) for v in values]


def _model_unwrap(href):
    """The redirect rule written with Python's URL parser: path exactly /l/ and a non-empty uddg value."""
    try:
        parts = urllib.parse.urlsplit(href)
    except ValueError:
        return href
    if parts.path != "/l/":
        return href
    values = urllib.parse.parse_qs(parts.query).get("uddg")
    return values[0] if values else href


hrefs = st.lists(
    st.lists(st.sampled_from([
        "https:", "//s.example", "//[::1]", "//[bad", "//[bad]", "//[1.2.3.4]", "//[v1.x]", "/l/", "/x/", "l/", "?", "#", "&", "uddg=", "uddg=",
        "https%3A%2F%2Fdoordash.com%2Fstore%2F1", "a+b", "%zz", "rut=9", "=", ";p", "é", "%C3%A9",
    ]), max_size=7).map("".join),
    min_size=1, max_size=80)


@SETTINGS
@given(values=hrefs)
def test_redirect_unwrapping_matches_python_url_parsing(spark, values):
    from placeloom.operators.links import unwrap_redirect

    assert _apply(spark, values, unwrap_redirect) == [_model_unwrap(v) for v in values]


def test_bracketed_hosts(spark):
    from placeloom.operators.links import unwrap_redirect

    values = ["//[bad]/l/?uddg=x", "//[::1]/l/?uddg=x", "//[v1.x]/l/?uddg=x", "//[1.2.3.4]/l/?uddg=x",
              "//[bad/l/?uddg=x", "https://[2001:db8::1]:8080/l/?uddg=y+z"]
    assert _apply(spark, values, unwrap_redirect) == [_model_unwrap(v) for v in values]


def _model_host(url, strip_port, strip_www):
    """The host rule in plain Python: after the first '://', up to '/', '?', '#' or the end."""
    if "://" not in url:
        return None
    host = re.match(r"[^/?#]*", url.split("://", 1)[1]).group(0)
    if strip_port:
        host = re.sub(r":[0-9]*$", "", host)
    host = host.lower()
    if strip_www and host.startswith("www."):
        host = host[4:]
    return host


urls = st.lists(
    st.lists(st.sampled_from([
        "http", "HTTP", "://", "www.", "WWW.", "Shop.Example", "[::1]", ":8080", ":", "/menu", "?q=1", "#top",
        "user:pw@", "www.www.", "é", "x",
    ]), max_size=6).map("".join),
    min_size=1, max_size=80)


@SETTINGS
@given(values=urls)
def test_url_host_matches_the_python_rule(spark, values):
    for strip_port, strip_www in [(False, False), (True, True)]:
        got = _apply(spark, values, lambda c: url_host(c, strip_port=strip_port, strip_www=strip_www))
        assert got == [_model_host(v, strip_port, strip_www) for v in values]
