"""Text model fit, persistence and vectors, against plain-Python counts."""

import math

import pytest

from rankforge.operators import textmodel as T
from rankforge.plans.workload import FeatureWorkload
from tests import brute


@pytest.mark.parametrize("which,cap", [("small", 262_144), ("odd", 262_144), ("small", 500)])
def test_fit_matches_counts(spark, request, which, cap):
    tables = request.getfixturevalue(which)
    w = FeatureWorkload(spark, tables, vocab_size=cap)
    got = {(r.field, r.term): r for r in w.model.table().collect()}
    docs, _ = brute.documents(tables)
    expected = brute.fit(docs, cap)
    assert len(got) == sum(len(v[0]) for v in expected.values())
    for field, (terms, n, avgdl) in expected.items():
        for term, (tid, cf, df, idf) in terms.items():
            r = got[(field, term)]
            assert (r.term_id, r.cf, r.df, r.n_docs) == (tid, cf, df, n)
            assert math.isclose(r.idf, idf, rel_tol=1e-12, abs_tol=1e-15)
            assert math.isclose(r.avg_length, avgdl, rel_tol=1e-12)


def test_vocabulary_ties_and_cap(spark):
    # Made-up documents: 'b' and 'c' tie on frequency, the cap cuts between them.
    docs = spark.createDataFrame([("1", "1", "a a b c", "t"), ("2", "2", "a b c d", "")],
                                 "record_id string, doc_id string, content string, title string")
    model = T.fit_text_model(T.field_tokens(docs), vocab_size=3)
    content = {r.term: r.term_id for r in model.term_stats.filter("field = 'content'").collect()}
    assert content == {"a": 0, "b": 1, "c": 2}
    title = {r.term: (r.term_id, r.df) for r in model.term_stats.filter("field = 'title'").collect()}
    assert title == {"": (0, 1), "t": (1, 1)}
    stats = {r.field: (r.n_docs, r.avg_length) for r in model.field_stats.collect()}
    assert stats == {"content": (2, 4.0), "title": (2, 1.0)}


def test_save_and_load_unchanged(spark, small, scratch):
    model = FeatureWorkload(spark, small).model
    model.save(scratch)
    model.save(scratch)
    loaded = T.TextModel.load(spark, scratch)
    assert sorted(loaded.table().collect()) == sorted(model.table().collect())


def test_term_vectors_match_counts(spark, small):
    from collections import Counter
    from rankforge.operators import vectors as V
    w = FeatureWorkload(spark, small)
    got = {(r.doc_id, r.field, r.term): (r.tf, r.tfidf) for r in V.tfidf_weights(w.postings).collect()}
    docs, ids = brute.documents(small)
    model = brute.fit(docs)
    expected = {}
    for doc_id, d in brute.current(docs, ids).items():
        for fi, field in ((5, "content"), (4, "title")):
            terms = model[field][0]
            for t, c in Counter(brute.tokenize(d[fi])).items():
                if t in terms:
                    expected[(doc_id, field, t)] = (c, c * terms[t][3])
    assert got.keys() == expected.keys()
    for k, (tf, tfidf) in expected.items():
        assert got[k][0] == tf and math.isclose(got[k][1], tfidf, rel_tol=1e-12, abs_tol=1e-15)


def test_sparse_vectors_sorted(spark, small):
    from rankforge.operators import vectors as V
    w = FeatureWorkload(spark, small)
    rows = V.document_term_vectors(w.listed_tokens, w.postings, w.model).collect()
    assert rows
    for r in rows:
        assert r.indices == sorted(r.indices) and len(r.indices) == len(r.tf) == len(r.tfidf)
