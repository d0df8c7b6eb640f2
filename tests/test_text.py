"""Tokenizing and HTML extraction."""

import pytest
from pyspark.sql import functions as F

from rankforge.functions.text import tokenize
from rankforge.operators.extract import drop_failed_records, html_extract
from tests import brute

TOKEN_CASES = [
    ("", [""]),
    (" ", []),
    ("A  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("The, the", ["the,", "the"]),
    ("a b", ["a b"]),
    ("a\x0bb", ["a", "b"]),
    ("ΣΑΣ Straße", ["σας", "straße"]),
    ("x\t\r\n", ["x"]),
]


@pytest.mark.parametrize("text,tokens", TOKEN_CASES)
def test_tokenize_cases(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "s string").select(tokenize(F.col("s")).alias("t")).first().t
    assert got == tokens
    assert brute.tokenize(text) == tokens


def test_tokenize_null_is_empty_text(spark):
    got = spark.createDataFrame([(None,)], "s string").select(tokenize(F.col("s")).alias("t")).first().t
    assert got == [""]


def test_tokenize_matches_ml_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer
    texts = ["Hello  World ", " lead", "", "   ", "tab\there", "Mixed CASE, punct."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    ml = Tokenizer(inputCol="s", outputCol="t").transform(df).select("t").collect()
    ours = df.select(tokenize(F.col("s")).alias("t")).collect()
    assert [r.t for r in ml] == [r.t for r in ours]


def _pages(spark, pages):
    # Made-up pages for the test.
    rows = [(f"r{i}", f"d{i}", "http://x.example/", p) for i, p in enumerate(pages)]
    return spark.createDataFrame(rows, "record_id string, trec_id string, target_uri string, payload binary")


HTML_CASES = [
    b"<html><head><title> A &amp; B </title></head><body><p>One</p><p>two</p></body></html>",
    b"<TITLE>Up</TITLE><SCRIPT>var x='</p>';</SCRIPT><P>Body</P>",
    b"no title <b>bo</b>ld and <i>it</i>alic<br>break",
    b"<!-- hidden <title>no</title> --><style>p{}</style>x &amp y &#65;&#x42; &nbsp;z",
    b"caf\xc3\xa9 \xff\xfe bad bytes",
    b"<title></title>\x0bvt\x0b",
    b"",
    b"<p>unclosed <div class='a'>text",
]


def test_html_extract_matches_rules(spark):
    got = {r.record_id: (r.title, r.content) for r in html_extract(_pages(spark, HTML_CASES)).collect()}
    for i, page in enumerate(HTML_CASES):
        assert got[f"r{i}"] == brute.extract(page), page


def test_html_extract_examples(spark):
    got = {r.record_id: (r.title, r.content) for r in html_extract(_pages(spark, HTML_CASES)).collect()}
    assert got["r0"] == ("A & B", "A & B One two")
    assert got["r1"] == ("Up", "Up Body")
    assert got["r2"] == ("", "no title bold and italic break")
    assert got["r3"][1] == "x & y AB  z"
    assert got["r4"][1] == "café �� bad bytes"
    assert got["r6"] == ("", "")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_html_extract_on_crawl(spark, request, which):
    from rankforge.plans.workload import FeatureWorkload
    tables = request.getfixturevalue(which)
    got = {r.record_id: (r.title, r.content)
           for r in FeatureWorkload(spark, tables).docs.select("record_id", "title", "content").collect()}
    docs, _ = brute.documents(tables)
    assert len(got) == len({d[0] for d in docs})
    for d in docs:
        assert got[d[0]] == (d[4], d[5])


def test_texts_are_decoded_once_in_small_batches(spark):
    docs = drop_failed_records(html_extract(_pages(spark, HTML_CASES)))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1
    assert "ArrowEvalPython" not in plan  # its batches hold thousands of pages
