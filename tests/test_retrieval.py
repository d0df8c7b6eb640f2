"""Retrieval, reranking and language-model jobs against plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from rankforge.operators import scoring as S
from rankforge.operators.ranking import ranking_quality
from rankforge.plans import ranking
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def crawl(request):
    tables = request.getfixturevalue(request.param)
    docs, ids = brute.documents(tables)
    return tables, docs, ids, brute.fit(docs)


def content_bm25(query, doc, model):
    terms, _, average = model["content"]
    tokens = brute.tokenize(doc[5])
    counts, norm = Counter(tokens), brute.K1 * (1 - brute.B + brute.B * len(tokens) / average)
    return sum(terms[t][3] * counts[t] ** 2 * (brute.K1 + 1) / (counts[t] + norm)
               for t in set(brute.tokenize(query)) if t in terms and counts[t])


def rankings(tables, docs, model):
    """Per topic the (rounded score, document) pairs above 0, best first."""
    current = brute.current(docs)
    out = {}
    for topic in brute.table(tables, "topics").itertuples():
        scores = [(content_bm25(topic.title, doc, model), name) for name, doc in current.items()]
        out[topic.query_id] = sorted(((round(s, 9), name) for s, name in scores if s > 0), key=lambda x: (-x[0], x[1]))
    return out


def test_top_ten_and_evaluation(spark, crawl):
    tables, docs, _, model = crawl
    ranked = rankings(tables, docs, model)
    got = ranking.bm25_top10_retrieval(spark, tables).collect()
    assert len(got) == sum(min(len(r), 10) for r in ranked.values())
    for r in got:
        assert r.score == pytest.approx(ranked[r.query_id][r.rank - 1][0], abs=1e-6)
    relevant = defaultdict(set)
    for j in brute.table(tables, "judgments").itertuples():
        if j.relevance >= 1 and j.query_id in ranked:
            relevant[j.query_id].add(j.doc_id)
    rows = {r.query_id: r for r in ranking.bm25_retrieval_evaluation(spark, tables).collect()}
    assert rows.keys() == relevant.keys()
    for query, wanted in relevant.items():
        ranks = [n for n, (_, name) in enumerate(ranked[query], 1) if name in wanted]
        r = rows[query]
        assert (r.n_relevant, r.n_retrieved, r.n_relevant_retrieved) == (len(wanted), len(ranked[query]), len(ranks))
        assert r.precision_at_10 == pytest.approx(sum(n <= 10 for n in ranks) / 10)
        assert r.reciprocal_rank == pytest.approx(1 / ranks[0] if ranks else 0)
        assert r.average_precision == pytest.approx(sum(n / rank for n, rank in enumerate(ranks, 1)) / len(wanted))


def test_quality_of_a_ranking_with_ties(spark):
    scores = spark.createDataFrame([(1, "b", 1.0), (1, "a", 1.0 + 1e-12), (1, "c", 0.5), (2, "a", 1.0)],
                                   "query_id long, doc_id string, score double")
    wanted = spark.createDataFrame([(1, "b"), (1, "b"), (1, "c"), (1, "z"), (3, "a")], "query_id long, doc_id string")
    rows = {r.query_id: tuple(r)[1:] for r in ranking_quality(scores, wanted).collect()}
    assert rows == {1: (3, 3, 2, 0.2, 0.5, pytest.approx((1 / 2 + 2 / 3) / 3)), 3: (1, 0, 0, 0.0, 0.0, 0.0)}


def test_candidates_have_the_features_of_judged_pairs(spark, crawl):
    tables, docs, ids, model = crawl
    rows = ranking.rerank_candidates(spark, tables).collect()
    judged = {(r.query_id, r.doc_id): r for r in ranking.ranking_features(spark, tables).collect()}
    both = [(r, judged[r.query_id, r.doc_id]) for r in rows if (r.query_id, r.doc_id) in judged]
    assert both
    for r, j in both:
        assert [r[f] for f in S.FEATURES] == pytest.approx([j[f] for f in S.FEATURES], rel=1e-9)
    listed, featured = brute.current(docs, ids), {line.split(" ")[0] for line in brute.table(tables, "pagerank_lines")["line"]}
    per_query = defaultdict(list)
    for r in rows:
        per_query[r.query_id].append((r.rank, r.doc_id))
    for topic in brute.table(tables, "topics").itertuples():
        scores = {name: round(content_bm25(topic.title, doc, model), 9) for name, doc in listed.items() if name in featured}
        found = sorted(per_query[topic.query_id])
        assert [rank for rank, _ in found] == list(range(1, min(100, sum(s > 0 for s in scores.values())) + 1))
        assert [scores[name] for _, name in found] == pytest.approx(sorted(scores.values(), reverse=True)[:len(found)], abs=1e-8)


def test_language_model_counts_absent_terms(spark, crawl):
    tables, docs, ids, model = crawl
    listed = brute.current(docs, ids)
    titles = {t.query_id: t.title for t in brute.table(tables, "topics").itertuples()}
    rows = ranking.language_model_scores(spark, tables).collect()
    assert len(rows) == len({(q, d) for q, d, *_ in brute.ranking_features(tables)})
    for r in rows:
        for at, field in ((5, "content"), (4, "title")):
            terms, n, average = model[field]
            tokens = brute.tokenize(listed[r.doc_id][at])
            counts, total = Counter(tokens), round(n * average)
            expected = sum(q * math.log((counts[t] + 2000 * terms[t][1] / total) / (len(tokens) + 2000))
                           for t, q in Counter(brute.tokenize(titles[r.query_id])).items() if t in terms)
            assert r[f"{field}_lm"] == pytest.approx(expected, abs=1e-8)


def test_correlations(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0)], "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): (r.n_pairs, r.correlation) for r in S.correlations(rows, ("a", "b", "c")).collect()}
    assert got == {("a", "b"): (3, pytest.approx(0.997949, abs=1e-6)), ("a", "c"): (3, None), ("b", "c"): (3, None)}
    assert [r.correlation for r in S.correlations(rows.limit(0), ("a", "b", "c")).collect()] == [None] * 3


def test_joins_of_judgments(spark, crawl):
    """Judgments with their documents' features, and with their queries' text."""
    tables, docs, ids, _ = crawl
    listed = brute.current(docs, ids)
    featured = Counter(line.split(" ")[0] for line in brute.table(tables, "pagerank_lines")["line"])
    titles = {t.query_id: t.title for t in brute.table(tables, "topics").itertuples()}
    judged = [j for j in brute.table(tables, "judgments").itertuples() if j.doc_id in listed for _ in range(featured[j.doc_id])]
    expected = Counter((j.query_id, j.doc_id, j.relevance, len(brute.tokenize(listed[j.doc_id][5])),
                        len(brute.tokenize(listed[j.doc_id][4]))) for j in judged)
    assert Counter(tuple(r)[:5] for r in ranking.qrels_join(spark, tables).collect()) == expected
    expected = Counter((j.query_id, j.doc_id, j.relevance, titles[j.query_id]) for j in judged if j.query_id in titles)
    assert Counter(map(tuple, ranking.query_join(spark, tables).collect())) == expected
