"""Pair scores: golden values and the full feature table against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from rankforge.operators import scoring as S
from rankforge.operators import textmodel as T
from rankforge.operators import vectors as V
from rankforge.plans.workload import FeatureWorkload
from tests import brute

GOLDEN = [
    # query, doc, TF, IDF, TF-IDF, dot, BM25, okapi
    (1, "d1", 3, 1.427116, 4.281349, 1.937942, 2.341492, 1.594314),
    (1, "d2", 1, 1.427116, 1.427116, 0.510826, 0.556232, 0.556232),
    (1, "d3", 0, 1.427116, 0, 0, 0, 0),
    (2, "d3", 7, 2.343407, 16.403850, 6.008570, 4.950607, 1.923759),
    (2, "d4", 1, 2.343407, 2.343407, 0.510826, 0.676499, 0.676499),
    (3, "d1", 1, 0, 0, 0, 0, 0),
]


def test_golden_scores(spark):
    docs = spark.createDataFrame(
        [("d1", "the spark spark sql"), ("d2", "the spark rank"), ("d3", "the web web web page"),
         ("d4", "the page")], "doc_id string, content string")
    topics = spark.createDataFrame([(1, "spark sql"), (2, "web web page"), (3, "the unknown")],
                                   "query_id bigint, title string")
    tokens = T.field_tokens(docs, fields=("content",), keep=("doc_id",))
    model = T.fit_text_model(tokens)
    qvec = S.query_vectors(topics, model)
    pairs = spark.createDataFrame([(q, d) for q, d, *_ in GOLDEN], "query_id bigint, doc_id string")
    post = V.postings(tokens, model)
    scores = S.fill_scores(pairs, S.pair_scores(S.matched_terms(pairs, qvec, post), model.field_stats,
                                                fields=("content",)), fields=("content",))
    idf = {r.query_id: r.content_idf for r in S.idf_scores(topics, qvec, fields=("content",)).collect()}
    got = {(r.query_id, r.doc_id): r for r in scores.collect()}
    for q, d, tf, qidf, tfidf, dot, bm25, okapi in GOLDEN:
        r = got[(q, d)]
        assert r.content_tf == tf
        assert idf[q] == pytest.approx(qidf, abs=1e-6)
        assert r.content_tf * idf[q] == pytest.approx(tfidf, abs=1e-6)
        assert r.content_tfidf_dot == pytest.approx(dot, abs=1e-6)
        assert r.content_bm25 == pytest.approx(bm25, abs=1e-6)
        assert r.content_bm25_okapi == pytest.approx(okapi, abs=1e-6)


def test_log_and_pagerank_scale(spark):
    df = spark.createDataFrame([("1.5e-7",)], "s string").select(F.col("s").cast("float").alias("p"))
    scaled = df.select((F.col("p").cast("double") * 1e6).alias("x")).first().x
    assert round(scaled, 10) == 0.1500000053
    assert round(math.log(scaled + 1e-7), 10) == -1.8971192828
    assert round(math.log(0 + 1e-7), 10) == -16.1180956510


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("log", [True, False])
def test_ranking_features_match_brute_force(spark, request, which, log):
    tables = request.getfixturevalue(which)
    got = FeatureWorkload(spark, tables).ranking_features(log=log).collect()
    expected = brute.ranking_features(tables, log=log)
    assert len(got) == len(expected)

    def key(qid, doc, rel, feats):
        return (qid, doc, rel) + tuple(round(feats[c], 6) for c in S.FEATURES)

    got_keys = sorted(key(r.query_id, r.doc_id, r.relevance, r.asDict()) for r in got)
    exp_keys = sorted(key(*e) for e in expected)
    assert got_keys == exp_keys


def test_scoring_plan_has_no_python_or_cartesian(spark, small):
    w = FeatureWorkload(spark, small)
    plan = w.pair_scores._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
