"""Scoring jobs: query vectors, matched terms, per-field scores, the eleven
LETOR features of judged pairs, LETOR export, collection-wide BM25 retrieval
and the whole crawl-to-folds workload.

Every function reads the tables folder ``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small, materialize
from rankforge.operators import crawl as C
from rankforge.operators import letor as E
from rankforge.operators import scoring as S
from rankforge.operators import textmodel as T
from rankforge.operators import vectors as V
from rankforge.operators import web
from rankforge.operators.learning import ridge_score
from rankforge.operators.ranking import ranking_quality, top_k
from rankforge.plans.workload import CrawlTables, FeatureWorkload
from rankforge.sources.letor import letor_scan

FIELDS = T.FIELDS


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).query_vectors


def matched_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).matched.drop("dl")


def qrels_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgments with the features of their documents."""
    w = FeatureWorkload(spark, tables_dir)
    return (w.tables.judgments.join(w.doc_features, "doc_id")
            .select("query_id", "doc_id", "relevance", "content_length", "title_length", "pagerank"))


def query_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged pairs of topic queries with the query text."""
    w = FeatureWorkload(spark, tables_dir)
    topics = broadcast_if_small(w.tables.topics.select("query_id", "title"))
    return (w.tables.judgments.join(w.doc_features.select("doc_id"), "doc_id")
            .join(topics, "query_id").select("query_id", "doc_id", "relevance", "title"))


def _scores(spark: SparkSession, tables_dir: str, suffixes: list[str]) -> DataFrame:
    w = FeatureWorkload(spark, tables_dir)
    cols = [F.col(f"{f}_{s}").alias(f"{f}_{s.replace('_okapi', '')}") for s in suffixes for f in FIELDS]
    return w.pair_scores.select("query_id", "doc_id", *cols)


def tf_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, ["tf"])


def tfidf_dot_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, ["tfidf_dot"])


def bm25_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, ["bm25"])


def bm25_okapi_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, ["bm25_okapi"])


def idf_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).idf_scores


def tfidf_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF score times the query's IDF score, per pair and field."""
    w = FeatureWorkload(spark, tables_dir)
    joined = w.pair_scores.join(broadcast_if_small(w.idf_scores), "query_id")
    return joined.select("query_id", "doc_id", *[
        (F.col(f"{f}_tf") * F.col(f"{f}_idf")).alias(f"{f}_tfidf") for f in FIELDS])


def ranking_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven logged features of every judged pair."""
    return FeatureWorkload(spark, tables_dir).ranking_features(log=True)


def ranking_features_unlogged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).ranking_features(log=False)


def feature_vectors(features: DataFrame) -> DataFrame:
    """Scored rows as LETOR entries: the eleven features as one array."""
    return features.select("query_id", "doc_id", "relevance",
                           F.array(*[F.col(c) for c in S.FEATURES]).alias("features"))


def letor_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pairs as LETOR lines."""
    rows = feature_vectors(FeatureWorkload(spark, tables_dir).ranking_features(log=True))
    return E.letor_lines(rows, width=len(S.FEATURES)).select("query_id", "doc_id", "relevance", "line")


def judged_pair_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per judged query: how many judgments survive the crawl, the id list,
    PageRank and scoring."""
    w = FeatureWorkload(spark, tables_dir)
    t = w.tables
    j = t.judgments.select("query_id", "doc_id")

    def flagged(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("doc_id").distinct().withColumn(name, F.lit(1))

    crawled = flagged(C.qualifying_records(t.crawl_records, t.doc_ids)
                      .select(F.col("trec_id").alias("doc_id")), "_crawled")
    docs = (j.select("doc_id").distinct()
            .join(crawled, "doc_id", "left")
            .join(flagged(t.doc_ids, "_listed"), "doc_id", "left")
            .join(flagged(w.doc_features, "_featured"), "doc_id", "left"))
    per_query = (j.join(docs, "doc_id", "left").groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.count_distinct(F.when(F.col("_crawled") == 1, F.col("doc_id"))).alias("n_crawled"),
        F.count_distinct(F.when(F.col("_listed") == 1, F.col("doc_id"))).alias("n_listed"),
        F.count_distinct(F.when(F.col("_featured") == 1, F.col("doc_id"))).alias("n_featured")))
    scored = (w.ranking_features(log=False).groupBy("query_id")
              .agg(F.count(F.lit(1)).alias("n_scored")))
    topics = t.topics.select("query_id").distinct().withColumn("in_topics", F.lit(True))
    return (per_query.join(broadcast_if_small(topics), "query_id", "left")
            .join(scored, "query_id", "left")
            .select("query_id", F.coalesce("in_topics", F.lit(False)).alias("in_topics"),
                    "n_judgments", "n_documents", "n_crawled", "n_listed", "n_featured",
                    F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored")))


def bm25_top10_retrieval(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every topic, the ``k`` crawled documents with the highest content BM25.

    Every document's current record is scored, not only judged ones, and the
    per-query top ``k`` is cut inside each task before the final shuffle.
    """
    scores = FeatureWorkload(spark, tables_dir).crawl_scores
    ranked = top_k(scores, ["query_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "score")


def bm25_retrieval_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well content BM25 over the whole crawl finds each topic's relevant documents."""
    w = FeatureWorkload(spark, tables_dir)
    relevant = w.tables.judgments.filter("relevance >= 1").join(w.tables.topics, "query_id", "left_semi")
    return ranking_quality(w.crawl_scores, relevant)


def rerank_candidates(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Each topic's ``k`` best listed documents by content BM25, with all eleven features."""
    return _candidates(FeatureWorkload(spark, tables_dir), k)


def _candidates(w: FeatureWorkload, k: int) -> DataFrame:
    w.share_text()
    content = w.query_postings.filter("field = 'content'").select("doc_id", "field", "term", "tf", "dl")
    found = S.pair_scores(content.join(broadcast_if_small(w.query_vectors), ["field", "term"]),
                          w.model.field_stats, fields=("content",)).filter("content_bm25 > 0")
    rows = found.select("query_id", "doc_id", F.round("content_bm25", 9).alias("score")).join(
        w.doc_features.select("doc_id", "pagerank", "content_length", "title_length"), "doc_id")
    best = materialize(top_k(rows, ["query_id"], [F.desc("score"), F.asc("doc_id"), F.desc("pagerank")], k))
    pairs = best.select("query_id", "doc_id").distinct()
    scores = S.pair_scores(S.matched_terms(pairs, w.query_vectors, w.query_postings), w.model.field_stats)
    return S.assemble_features(best, scores, w.idf_scores, keep=["query_id", "rank", "doc_id"])


def learned_reranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Each topic's ``k`` best documents in the order of a ranker trained on all
    judged pairs; ties keep their BM25 order.  No judged pairs, no result."""
    w = FeatureWorkload(spark, tables_dir)
    candidates = _candidates(w, k).withColumnRenamed("rank", "candidate_rank")
    score = ridge_score(w.ranking_features(log=True), list(S.FEATURES), "relevance")
    if score is None:
        candidates, score = candidates.limit(0), F.lit(0.0)
    # A window holds at most k rows.
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 6)), F.asc("candidate_rank"))
    return candidates.withColumn("score", score).select(
        "query_id", F.row_number().over(order).alias("rank"), "doc_id", F.col("candidate_rank").cast("int"), "score")


def extended_entries(tables: CrawlTables, entries: DataFrame) -> DataFrame:
    """``entries`` (query_id, relevance, doc_id, features) whose query is a topic and
    whose document has features, with the eleven logged features appended."""
    entries = materialize(entries)
    w = FeatureWorkload(tables.spark, tables=CrawlTables(tables.spark, tables.tables_dir, **tables.frames | {"judgments": entries}))
    w.share_text()
    rows = (entries.join(broadcast_if_small(tables.topics.select("query_id").distinct()), "query_id", "left_semi")
            .join(w.doc_features.select("doc_id", "pagerank", "content_length", "title_length"), "doc_id"))
    scored = S.assemble_features(rows, w.pair_scores, w.idf_scores, keep=[*E.ENTRY_KEY, "features"])
    return scored.select(*E.ENTRY_KEY, F.concat("features", F.array(*S.FEATURES)).alias("features"))


def extend_letor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature index with the crawl's eleven features appended to each entry."""
    tables = CrawlTables(spark, tables_dir)
    return extended_entries(tables, E.dedupe_entries(letor_scan(tables.letor_lines)))


def highlighted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged pages without a query-specific screenshot, with the query's words marked."""
    t = CrawlTables(spark, tables_dir)
    return web.highlighted_pages(t.crawl_records, t.topics, t.judgments, t.asset_files)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each pair of the eleven features over all scored pairs."""
    return S.correlations(FeatureWorkload(spark, tables_dir).ranking_features(log=True))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query likelihood of every judged pair per field."""
    w = FeatureWorkload(spark, tables_dir)
    return S.language_model_scores(w.pairs, w.query_vectors, w.matched, w.listed_features, w.model)


def crawl_to_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Scored pairs, normalized per query, in ``k`` rotated cross-validation folds."""
    w = FeatureWorkload(spark, tables_dir)
    rows = materialize(feature_vectors(w.ranking_features(log=True)))
    normalized = E.normalize_per_query(rows)
    folds = E.rotate_folds(E.assign_chunks(rows, k, seed), k)
    return (normalized.join(broadcast_if_small(folds.select("fold", "query_id", "split")), "query_id")
            .select("fold", "split", "query_id", "doc_id", "relevance", "features"))
