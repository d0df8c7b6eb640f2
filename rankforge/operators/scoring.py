"""Query-document scoring: TF, IDF, TF-IDF and BM25 per field, and the eleven
LETOR features of judged pairs.

Sparse vectors are rows keyed by term, so every dot product is a join followed
by a grouped sum that Catalyst plans and Spark distributes.  Per field, with
``qtf`` and ``tf`` a term's counts in the query and document, ``dl`` the field
length and ``avgdl`` the collection mean:

* TF score      ``sum(qtf * tf)`` over matched terms
* IDF score     ``sum(qtf * idf)`` over the query's vocabulary terms
* TF-IDF        TF score times IDF score (``dot``: ``sum(qtf * idf * tf)``)
* BM25          ``sum((tf * idf) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)))``
                over distinct matched terms.  The extra factor ``tf`` is part of
                the established feature definition; ``okapi`` omits it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small, materialize
from rankforge.functions.text import tokenize
from rankforge.operators.textmodel import FIELDS, TextModel

K1 = 2.5
B = 0.8
MU = 2000.0
LOG_EPSILON = 1e-7
PAGERANK_FACTOR = 1_000_000.0

# LETOR feature order (0-based index = position in this tuple).
FEATURES = (
    "pagerank",
    "content_length", "content_tf", "content_idf", "content_tfidf", "content_bm25",
    "title_length", "title_tf", "title_idf", "title_tfidf", "title_bm25",
)


def query_vectors(topics: DataFrame, model: TextModel, text_col: str = "title") -> DataFrame:
    """Query term counts and IDF per field, query text tokenized like documents.

    Output: query_id, field, term, qtf, idf.  Tokens outside a field's
    vocabulary give no row for that field.  The vocabulary is capped per field
    and broadcast.
    """
    qtf = (topics.select("query_id", F.explode(tokenize(F.col(text_col))).alias("term"))
           .groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf")))
    vocab = model.term_stats.select("field", "term", "idf")
    return qtf.join(F.broadcast(vocab), "term").select("query_id", "field", "term", "qtf", "idf")


def judged_pairs(judgments: DataFrame, topics: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Distinct (query_id, doc_id) of judgments whose query is a topic and whose
    document has features."""
    queries = broadcast_if_small(topics.select("query_id").distinct())
    return (judgments.select("query_id", "doc_id")
            .join(queries, "query_id", "left_semi")
            .join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            .distinct())


def matched_terms(pairs: DataFrame, qvec: DataFrame, post: DataFrame) -> DataFrame:
    """Query terms found in each pair's document, per field.

    Output: query_id, doc_id, field, term, qtf, tf, idf, dl.  Query vectors are
    small (query set times title length) and broadcast after a size check;
    postings are joined on the fine-grained (document, field, term) key, so a
    query with many judged documents does not skew the join.
    """
    pq = pairs.join(broadcast_if_small(qvec), "query_id")
    return (pq.join(post.select("doc_id", "field", "term", "tf", "dl"), ["doc_id", "field", "term"])
            .select("query_id", "doc_id", "field", "term", "qtf", "tf", "idf", "dl"))


def _in_field(field: str, value: Column) -> Column:
    return F.when(F.col("field") == field, value)


def pair_scores(matched: DataFrame, field_stats: DataFrame, fields: tuple[str, ...] = FIELDS,
                k1: float = K1, b: float = B) -> DataFrame:
    """TF, TF-IDF dot product and both BM25 variants per pair and field.

    Output: query_id, doc_id and, per field f: f_tf, f_tfidf_dot, f_bm25,
    f_bm25_okapi.  Fields widen through conditional sums in one aggregation;
    a field without matches is null here and 0 after ``fill_scores``.
    """
    avgdl = F.broadcast(field_stats.select("field", "avg_length"))  # one row per field
    tf, idf = F.col("tf").cast("double"), F.col("idf")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.try_divide(F.col("dl").cast("double"),
                                                                  F.col("avg_length")))
    saturation = tf * F.lit(k1 + 1.0) / (tf + norm)
    m = matched.join(avgdl, "field")
    aggs = []
    for f in fields:
        aggs += [
            F.sum(_in_field(f, F.col("qtf") * tf)).alias(f"{f}_tf"),
            F.sum(_in_field(f, F.col("qtf") * idf * tf)).alias(f"{f}_tfidf_dot"),
            F.sum(_in_field(f, (tf * idf) * saturation)).alias(f"{f}_bm25"),
            F.sum(_in_field(f, idf * saturation)).alias(f"{f}_bm25_okapi"),
        ]
    return m.groupBy("query_id", "doc_id").agg(*aggs)


def idf_scores(topics: DataFrame, qvec: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Per topic query and field, ``sum(qtf * idf)``; 0 without vocabulary terms."""
    sums = qvec.groupBy("query_id").agg(*[
        F.sum(_in_field(f, F.col("qtf") * F.col("idf"))).alias(f"{f}_idf") for f in fields])
    return (topics.select("query_id").distinct().join(sums, "query_id", "left")
            .select("query_id", *[F.coalesce(F.col(f"{f}_idf"), F.lit(0.0)).alias(f"{f}_idf")
                                  for f in fields]))


def fill_scores(pairs: DataFrame, scores: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Every pair with its scores, 0 where nothing matched."""
    joined = pairs.join(scores, ["query_id", "doc_id"], "left")
    cols = [c for c in scores.columns if c not in ("query_id", "doc_id")]
    return joined.select(*[c for c in pairs.columns],
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def log_features(df: DataFrame, cols: list[str], eps: float = LOG_EPSILON) -> DataFrame:
    """Replace each named column ``x`` by ``ln(x + eps)``, once."""
    return df.withColumns({c: F.log(F.col(c) + F.lit(eps)) for c in cols})


def pagerank_scale(df: DataFrame, factor: float = PAGERANK_FACTOR) -> DataFrame:
    """Add ``scaled``: the 32-bit PageRank widened to double, times ``factor``."""
    return df.withColumn("scaled", F.col("pagerank").cast("double") * F.lit(factor))


def pagerank_join(docs: DataFrame, pagerank: DataFrame) -> DataFrame:
    """Attach PageRank lines to documents; documents without one are dropped
    and a document with several lines gets several rows."""
    return docs.join(pagerank.select("doc_id", "pagerank"), "doc_id")


def ranking_features(judgments: DataFrame, topics: DataFrame, doc_features: DataFrame,
                     scores: DataFrame, idf: DataFrame, log: bool = True,
                     fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The eleven features of every judged pair, logged with ``ln(x + 1e-7)``.

    One row per judgment whose query is a topic, times the document's feature
    rows (a document with several PageRank lines gives several rows); repeated
    judgments stay repeated.  ``scores`` holds the distinct pairs' scores, so
    every pair is scored once.
    """
    queries = broadcast_if_small(topics.select("query_id").distinct())
    rows = (judgments.select("query_id", "doc_id", "relevance")
            .join(queries, "query_id", "left_semi")
            .join(doc_features.select("doc_id", "pagerank", "content_length", "title_length"), "doc_id"))
    return assemble_features(rows, scores, idf, keep=["query_id", "doc_id", "relevance"], log=log, fields=fields)


def assemble_features(rows: DataFrame, scores: DataFrame, idf: DataFrame, keep: list[str], log: bool = True,
                      fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The columns ``keep`` and the eleven features of every row of ``rows``, which
    has a pair of query_id and doc_id with the document's PageRank and lengths."""
    rows = (rows.join(scores, ["query_id", "doc_id"], "left")
            .join(broadcast_if_small(idf), "query_id", "left"))
    raw = {
        "pagerank": F.col("pagerank").cast("double") * F.lit(PAGERANK_FACTOR),
    }
    for f in fields:
        tf = F.coalesce(F.col(f"{f}_tf"), F.lit(0.0))
        fidf = F.coalesce(F.col(f"{f}_idf"), F.lit(0.0))
        raw[f"{f}_length"] = F.col(f"{f}_length").cast("double")
        raw[f"{f}_tf"] = tf
        raw[f"{f}_idf"] = fidf
        raw[f"{f}_tfidf"] = tf * fidf
        raw[f"{f}_bm25"] = F.coalesce(F.col(f"{f}_bm25"), F.lit(0.0))
    scored = rows.select(*keep, *[raw[n].alias(n) for n in FEATURES])
    return log_features(scored, list(FEATURES)) if log else scored


def language_model_scores(pairs: DataFrame, qvec: DataFrame, matched: DataFrame, lengths: DataFrame,
                          model: TextModel, mu: float = MU) -> DataFrame:
    """Query likelihood of each pair per field, smoothed with a Dirichlet prior.

    ``f_lm`` is the sum over all vocabulary terms of the query of
    ``qtf * ln((tf + mu * cf / C) / (dl + mu))`` with C the field's tokens in
    the collection.  A term that the document lacks counts too, but its share
    depends on the query alone; so each query's sum for an empty document is
    worked out once, and only matched terms are joined to pairs.
    """
    totals = F.broadcast(model.field_stats.select(  # one row per field
        "field", F.round(F.col("avg_length") * F.col("n_docs")).alias("total")))
    # At most the capped vocabulary per field.
    terms = model.term_stats.join(totals, "field").select("field", "term", (F.lit(mu) * F.col("cf") / F.col("total")).alias("prior"))
    terms = materialize(qvec.select("query_id", "field", "term", "qtf").join(terms, ["field", "term"]), durable=False)

    def wide(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(_in_field(f, value)), F.lit(0)).alias(f"{f}_{name}") for f in FIELDS])
    empty = (wide(terms, ["query_id"], F.col("qtf") * F.log("prior"), "base")
             .join(wide(terms, ["query_id"], F.col("qtf"), "size"), "query_id"))
    gain = F.col("qtf") * F.log1p(F.col("tf") / F.col("prior"))
    found = wide(matched.select("query_id", "doc_id", "field", "term", "tf").join(terms, ["query_id", "field", "term"]),
                 ["query_id", "doc_id"], gain, "gain")
    rows = (pairs.select("query_id", "doc_id").join(lengths.select("doc_id", "content_length", "title_length"), "doc_id")
            .join(empty, "query_id", "left").join(found, ["query_id", "doc_id"], "left"))

    def score(f: str) -> Column:
        value = (F.col(f"{f}_base") + F.coalesce(F.col(f"{f}_gain"), F.lit(0.0))
                 - F.col(f"{f}_size") * F.log(F.col(f"{f}_length") + F.lit(mu)))
        return F.coalesce(F.least(value, F.lit(0.0)), F.lit(0.0)).alias(f"{f}_lm")
    return rows.select("query_id", "doc_id", *[score(f) for f in FIELDS])


def correlations(rows: DataFrame, columns: tuple[str, ...] = FEATURES) -> DataFrame:
    """Pearson's correlation of every pair of ``columns``, from one aggregation.

    Output: feature_a, feature_b (in the order of ``columns``), n_pairs (rows)
    and correlation; null when either column is constant or there are no rows.
    """
    pairs = list(combinations(columns, 2))
    sums = rows.agg(F.count(F.lit(1)).alias("n_pairs"), *[F.min(c).alias(f"min_{c}") for c in columns],
                    *[F.max(c).alias(f"max_{c}") for c in columns], *[F.stddev_pop(c).alias(f"spread_{c}") for c in columns],
                    *[F.covar_pop(a, b).alias(f"{a}-{b}") for a, b in pairs])

    def varies(name: str) -> Column:
        return F.col(f"min_{name}") < F.col(f"max_{name}")

    def value(a: str, b: str) -> Column:
        found = F.try_divide(F.col(f"`{a}-{b}`"), F.col(f"spread_{a}") * F.col(f"spread_{b}"))
        return F.when(varies(a) & varies(b), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col("n_pairs"), value(a, b).alias("correlation"))
        for a, b in pairs])))
