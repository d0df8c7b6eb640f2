"""Damaged input is reported and never hides the sound rest."""

import gzip

import pytest

from rankforge.functions.html import decode_references, strip_hidden, strip_tags
from rankforge.sources.letor import letor_scan, read_letor_files


def record(name, body=b"text WARC/1.0 text", length=None):
    head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\n"
            f"Content-Length: {len(body) if length is None else length}\r\n\r\n")
    return head.encode() + body + b"\r\n\r\n"


# Made-up archives, each with one damaged record in the middle.
DAMAGED = [record("b", length="none"), record("b", length=3), record("b", length=10**9), b"no record at all\r\n\r\n"]


def test_references_beyond_any_character():
    assert decode_references("a &#" + "9" * 5000 + "; b &#x41; &amp; &#" + "0" * 5000 + "65;") == "a � b A & A"


def test_custom_tags_are_not_inline_tags(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("x<font-awesome-icon>y<b>z</b><script-x>kept</script-x>",)], "t string")
    assert df.select(strip_tags(strip_hidden(F.col("t")))).first()[0].split() == ["x", "yz", "kept"]


def test_letor_files_of_one_name_stay_apart(spark, tmp_path):
    for chunk in "12":
        (tmp_path / f"chunk={chunk}").mkdir()
        (tmp_path / f"chunk={chunk}" / "part.txt").write_text(f"1 qid:{chunk} 0:0.5 #docid = a=b\n2 qid:{chunk} 0:1 #docid = c\n")
    for path in (str(tmp_path), f"{tmp_path}/chunk=*"):
        lines = read_letor_files(spark, path)
        assert lines.select("source", "line_no").distinct().count() == 4
    assert {r.doc_id for r in letor_scan(lines).collect()} == {"a=b", "c"}


def test_any_column_of_a_malformed_line_stops_the_job(spark):
    lines = spark.createDataFrame([("f", 1, "1 qid:1 0:0.5 no comment")], "source string, line_no long, line string")
    for column in ("relevance", "doc_id", "features"):
        with pytest.raises(Exception, match="malformed LETOR line"):
            letor_scan(lines).select(column).collect()
