"""Damaged lines, merged and compared feature sets, wider sets, reranking and
web features."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankforge.operators import featuresets as D
from rankforge.operators.learning import ridge_score
from rankforge.operators.web import web_features
from rankforge.plans import crawl, jobs, letor, ranking
from rankforge.sources.letor import letor_scan, read_letor_files
from rankforge.sources.tables import CRAWL_RECORDS, read_table

# Made-up LETOR lines, most of them damaged on purpose.
DAMAGE = [
    ("1 qid:3 0:1.0 #docid = d1", None),
    ("1 qid:3 0:1.0 #docid = d1 \t ", None),
    ("-1 qid:3 x:-1.5e-3 :2. #docid = d1 inc = 1", None),
    ("1 qid:3 #docid=", None),
    ("1 qid:3 0:1.0", "comment"),
    ("1 qid:3 0:1.0 #docid = d1 #again", "comment"),
    ("", "comment"),
    (" 1 qid:3 0:1.0 #docid = d1", "relevance"),
    ("2147483648 qid:3 0:1.0 #docid = d1", "relevance"),
    ("+1 qid:3 0:1.0 #docid = d1", "relevance"),
    ("1 3 0:1.0 #docid = d1", "query"),
    ("1 #docid = d1", "query"),
    ("1 qid:9223372036854775808 0:1.0 #docid = d1", "query"),
    ("1 qid:3  0:1.0 #docid = d1", "feature"),
    ("1 qid:3 0:NaN #docid = d1", "feature"),
    ("1 qid:3 0:1e999 #docid = d1", "feature"),
    ("1 qid:3 0:1.0f #docid = d1", "feature"),
    ("1 qid:3 0:1:2 #docid = d1", "feature"),
    ("1 qid:3 1.0 #docid = d1", "feature"),
    ("1 qid:3 0:1.0 # docid = d1", "document"),
    ("1 qid:3 0:1.0 #docid =", "document"),
]
LINES = "source string, line_no bigint, line string"


def _lines(spark, texts, source="f"):
    return spark.createDataFrame([(source, i, t) for i, t in enumerate(texts)], LINES)


def test_damaged_lines_name_the_first_fault(spark):
    lines = _lines(spark, [t for t, _ in DAMAGE])
    got = {r.line_no: (r.line, r.reason) for r in D.damaged_lines(lines).collect()}
    assert got == {i: d for i, d in enumerate(DAMAGE) if d[1]}
    assert D.sound_entries(lines).count() == sum(r is None for _, r in DAMAGE)


def test_merge_replaces_whole_vectors_and_repeats_safely(spark):
    old = letor_scan(_lines(spark, ["1 qid:1 0:1 1:2 #docid = a", "2 qid:1 0:3 #docid = a", "0 qid:1 0:5 #docid = b"], "z"))
    new = letor_scan(_lines(spark, ["1 qid:1 1:8 #docid = a", "1 qid:1 1:9 #docid = a", "0 qid:2 1:4 #docid = B"], "a"))
    merged = D.merge_entries(old, new)
    got = {tuple(r)[:3]: r.features for r in merged.collect()}
    assert got == {(1, 1, "a"): [9.0], (1, 2, "a"): [3.0], (1, 0, "b"): [5.0], (2, 0, "B"): [4.0]}
    again = D.merge_entries(merged.selectExpr("'m' source", "0L line_no", "*"), new)
    assert {tuple(r)[:3]: r.features for r in again.collect()} == got


def test_comparison_of_constant_and_changed_features(spark):
    old = letor_scan(_lines(spark, ["1 qid:1 0:1 1:5 2:7 #docid = a", "1 qid:1 0:2 1:5 #docid = b", "1 qid:9 0:2 #docid = b"]))
    new = letor_scan(_lines(spark, ["1 qid:1 1:3 2:5 #docid = a", "1 qid:1 1:1 2:6 3:1 #docid = b"]))
    got = {r.feature: tuple(r)[1:] for r in D.compare_entries(old, new).collect()}
    assert got == {0: (2, 2, 0.5, 2.0, pytest.approx(-1.0)), 1: (2, 1, 0.5, 1.0, None)}
    assert D.compare_entries(old, new.limit(0)).count() == 0


def test_merge_job_writes_entries_and_quarantine(spark, scratch):
    _lines(spark, ["1 qid:1 0:1 #docid = a"]).select("line").write.text(f"{scratch}/old")
    _lines(spark, ["1 qid:1 0:2 #docid = a", "1 qid:1 0:x #docid = b"]).select("line").write.text(f"{scratch}/new")
    bad = letor.merge_letor_job(spark, f"{scratch}/old", f"{scratch}/new", f"{scratch}/out").collect()
    assert [(r.line, r.reason) for r in bad] == [("1 qid:1 0:x #docid = b", "feature")]
    assert spark.read.text(f"{scratch}/out/entries").first().value == "1 qid:1 0:2.0000000000 #docid = a"


def _scored(spark, tables):
    found = {}
    for r in ranking.ranking_features(spark, tables).collect():
        found.setdefault((r.query_id, r.doc_id), set()).add(tuple(round(x, 9) for x in r[3:]))
    return found


def test_wider_entries_agree_with_scored_pairs(spark, small, scratch):
    old = {tuple(r)[:3]: r.features for r in letor.dedupe_entries(spark, small).collect()}
    rows = ranking.extend_letor_features(spark, small).collect()
    docs = {r.doc_id for r in crawl.document_features(spark, small).collect()}
    topics = {r.query_id for r in read_table(spark, small, "topics").collect()}
    assert rows and {tuple(r)[:3] for r in rows} == {k for k in old if k[0] in topics and k[2] in docs}
    scored, compared = _scored(spark, small), 0
    for r in rows:
        assert r.features[:-11] == old[tuple(r)[:3]]
        if (r.query_id, r.doc_id) in scored:
            compared += 1
            assert tuple(round(x, 9) for x in r.features[-11:]) in scored[r.query_id, r.doc_id]
    assert compared
    t = lambda name: f"{small}/{name}.parquet"
    read_table(spark, small, "letor_lines").select("line").write.text(f"{scratch}/letor")
    jobs.extend_letor_job(spark, f"{scratch}/letor", t("crawl_records"), t("id_list"), t("pagerank_lines"), t("topics"), f"{scratch}/wide")
    assert letor_scan(read_letor_files(spark, f"{scratch}/wide")).count() == len(rows)


def test_reranking_follows_the_least_squares_ranker(spark, small):
    judged = ranking.ranking_features(spark, small).toPandas()
    x, y = judged.iloc[:, 3:].to_numpy(), judged["relevance"].to_numpy(float)
    # The penalty as eleven more rows; the intercept is not penalised.
    a = np.vstack([np.hstack([np.ones((len(x), 1)), x]), np.hstack([np.zeros((11, 1)), np.eye(11)])])
    weights = np.linalg.lstsq(a, np.concatenate([y, np.zeros(11)]), rcond=None)[0]
    candidates = {(r.query_id, r["rank"]): r for r in ranking.rerank_candidates(spark, small).collect()}
    got = ranking.learned_reranking(spark, small).collect()
    assert got and {(r.query_id, r.candidate_rank) for r in got} == set(candidates)
    by_query = {}
    for r in got:
        c = candidates[r.query_id, r.candidate_rank]
        assert c.doc_id == r.doc_id
        assert math.isclose(r.score, weights[0] + np.dot(weights[1:], c[3:]), abs_tol=1e-6)
        by_query.setdefault(r.query_id, []).append(r)
    for rows in by_query.values():
        order = sorted(rows, key=lambda r: (-round(r.score, 6), r.candidate_rank))
        assert [r["rank"] for r in order] == list(range(1, len(rows) + 1))


def test_ridge_without_rows_or_with_constant_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2), (1.0, 5.0, 4)], "a double, b double, y int")
    assert ridge_score(rows.limit(0), ["a", "b"], "y") is None
    assert rows.select(ridge_score(rows, ["a", "b"], "y")).first()[0] == pytest.approx(3.0)


def test_web_features_of_current_fetch(spark):
    # Made-up pages and links.
    day = lambda d: __import__("datetime").datetime(2020, 1, d)
    page = (b"<a href=x><A class='b'\nHREF = y><a name=href><abbr href=z><a data-href=q><a\n>href="
            b"<!-- <a href=c> --><script><a href=s></script><a <a href=t>")
    record = lambda i, kind, d, url, doc, body: (i, "f", 0, kind, day(d), url, doc, len(body), None, body)
    rows = [record("r1", "response", 1, "http://a.test/old", "d1", b"<a href=x>"),
            record("r2", "response", 2, "http://a.test/n\u00e9w/", "d1", page),
            record("r3", "response", 1, None, "d2", b""),
            record("m1", "metadata", 1, "http://b.test/", None, b"outlinks: http://A.test/1 http://a.test/2 http://b.test/"),
            record("m2", "metadata", 1, "http://c.test/", None, b"outlinks: http://a.test/1")]
    got = {r.doc_id: tuple(r)[1:] for r in web_features(spark.createDataFrame(rows, CRAWL_RECORDS)).collect()}
    assert got == {"d1": (18, 4, 4, 2), "d2": (None, None, 0, 0)}


def test_web_features_cover_every_document(spark, odd):
    got = crawl.document_web_features(spark, odd)
    assert got.count() == crawl.crawl_document_upsert(spark, odd).count()
    assert got.filter(F.col("n_links").isNull() | F.col("n_linking_hosts").isNull()).count() == 0
