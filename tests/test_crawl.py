"""Crawl filters, audits, id lists, PageRank lines and judgments."""

import duckdb
import pytest
from pyspark.sql import functions as F

from rankforge.operators import crawl as C
from rankforge.operators.documents import document_fetches, document_index
from rankforge.plans import crawl as P
from rankforge.sources import lists as L
from rankforge.sources.tables import read_table
from rankforge.streaming.jobs import documents_table, merge_documents


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ["crawl_records", "id_list", "pagerank_lines", "judgments"]:
        con.execute(f"create view {t} as select * from '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_quarantine_and_guard_partition_the_crawl(spark, odd):
    records = read_table(spark, odd, "crawl_records")
    ids = L.doc_id_scan(read_table(spark, odd, "id_list"))
    n = records.count()
    kept = C.qualifying_records(records, ids).count()
    dropped = C.quarantined_records(records, ids).count()
    assert kept + dropped == n
    guard = P.oversize_filter(spark, odd).collect()
    assert len(guard) == kept
    assert all(r.content_length <= 1_000_000 or r.listed for r in guard)


def test_guard_boundary(spark):
    rows = [("r1", "a", 1_000_000), ("r2", "b", 1_000_001), ("r3", "c", 1_000_001), ("r4", None, 5)]
    records = spark.createDataFrame(rows, "record_id string, trec_id string, content_length bigint")
    ids = spark.createDataFrame([("c",), ("c",), ("b ",)], "doc_id string")
    kept = {r.record_id for r in C.qualifying_records(records, ids).collect()}
    assert kept == {"r1", "r3"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_file_stats_and_types_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in P.crawl_file_stats(spark, tables).collect())
    exp = _duck(tables, """select warc_file, count(*), count(*) filter (where warc_type = 'response'),
        count(trec_id), sum(content_length), min(warc_date), max(warc_date)
        from crawl_records group by 1 order by 1""")
    assert [g[:5] for g in got] == [tuple(e[:5]) for e in exp]
    types = {r.mime: (r.n_records, r.total_payload_bytes) for r in P.content_type_counts(spark, tables).collect()}
    exp_types = _duck(tables, """select case when regexp_matches(http_header, '(?im)^content-type[ \\t]*:') then
        split_part(lower(trim(regexp_extract(http_header, '(?im)^content-type[ \\t]*:([^\\r\\n]*)', 1))), ';', 1) end,
        count(*), sum(octet_length(payload)) from crawl_records group by 1""")
    assert types == {m: (n, b) for m, n, b in exp_types}


def test_mime_normalization(spark):
    rows = [("r1", "HTTP/1.1 200 OK\r\nContent-Type:  Text/HTML; charset=X\r\n", b"ab"),
            ("r2", "HTTP/1.1 200 OK\r\ncontent-type: text/html;charset=utf-8\r\n", b""),
            ("r3", "HTTP/1.1 302 Found\r\nLocation: /x\r\n", b""),
            ("r4", None, b"xyz")]
    df = spark.createDataFrame(rows, "record_id string, http_header string, payload binary") \
        .withColumn("target_uri", F.lit("http://h.example/"))
    got = {r.record_id: (r.mime, r.payload_length) for r in C.warc_http_summary(df).collect()}
    assert got == {"r1": ("text/html", 2), "r2": ("text/html", 0), "r3": (None, 0), "r4": (None, None)}


def test_host_counts(spark, odd):
    got = {r.host: (r.n_records, r.n_documents) for r in P.host_document_counts(spark, odd).collect()}
    exp = _duck(odd, """select regexp_extract(target_uri, '://([^/?#:]*)', 1), trec_id
        from crawl_records where warc_type = 'response' and trec_id is not null""")
    counts = {}
    for h, doc in exp:
        key = None if h is None else h.lower()
        n, docs = counts.get(key, (0, set()))
        counts[key] = (n + 1, docs | {doc})
    assert got == {h: (n, len(d)) for h, (n, d) in counts.items()}
    shares = [r.share for r in P.host_document_counts(spark, odd).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_id_list_untrimmed(spark, odd):
    got = sorted(r.doc_id for r in P.doc_id_scan(spark, odd).collect())
    exp = sorted(r[0] for r in _duck(odd, "select distinct doc_id from id_list"))
    assert got == exp


def test_pagerank_scan(spark, odd):
    import numpy as np
    got = P.pagerank_scan(spark, odd).collect()
    lines = [r[0] for r in _duck(odd, "select line from pagerank_lines")]
    assert len(got) == len(lines)
    exp = sorted((l.split(" ")[0], float(np.float32(l.split(" ")[1]))) for l in lines)
    assert sorted((r.doc_id, r.pagerank) for r in got) == exp


def test_pagerank_scan_rejects_bad_line(spark):
    bad = spark.createDataFrame([("d1 abc",)], "line string")
    with pytest.raises(Exception, match="malformed PageRank line"):
        L.pagerank_scan(bad).collect()


def test_qrels_round_trip(spark, odd, scratch):
    j = read_table(spark, odd, "judgments")
    L.qrels_lines(j).repartition(3).write.mode("overwrite").text(scratch)
    back = L.qrels_scan(L.read_lines(spark, scratch))
    assert sorted(back.collect()) == sorted(j.collect())
    bad = spark.createDataFrame([("1 0 d1",)], "line string")
    with pytest.raises(Exception, match="four fields"):
        L.qrels_scan(bad).collect()


def test_merged_documents_do_not_depend_on_the_batches(spark, odd, scratch):
    records = read_table(spark, odd, "crawl_records")
    whole = sorted(document_index(document_fetches(records)).collect())
    assert documents_table(spark, f"{scratch}/none").count() == 0
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=3)
    for batch in [parts[2], parts[0], parts[1], parts[0]]:
        merge_documents(batch, f"{scratch}/documents")
    assert sorted(documents_table(spark, f"{scratch}/documents").collect()) == whole


def test_current_record_tie_break(spark):
    rows = [("d", "r1", "2026-01-01 00:00:00"), ("d", "r2", "2026-01-01 00:00:00"), ("d", "r0", "2025-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "trec_id string, record_id string, warc_date string") \
        .withColumn("warc_date", F.to_timestamp("warc_date"))
    assert C.current_records(df).first().record_id == "r2"
