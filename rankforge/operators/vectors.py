"""Per-document term vectors under a frozen text model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.operators.textmodel import TextModel


def postings(tokens: DataFrame, model: TextModel, terms: DataFrame | None = None) -> DataFrame:
    """Term counts of vocabulary terms per (document, field).

    Output: doc_id, field, term, term_id, idf, dl (the field length), tf.
    Out-of-vocabulary tokens are dropped before the shuffle.  When ``terms``
    (field, term) is given, only those terms are counted.  The vocabulary is
    broadcast; its size is capped per field by the model.
    """
    vocab = model.vocabulary()
    if terms is not None:
        vocab = vocab.join(broadcast_if_small(terms.select("field", "term").distinct()),
                           ["field", "term"], "left_semi")
    exploded = tokens.select("doc_id", "field", F.size("tokens").alias("dl"),
                             F.explode("tokens").alias("term"))
    return (exploded.join(F.broadcast(vocab), ["field", "term"])
            .groupBy("doc_id", "field", "term", "term_id", "idf", "dl")
            .agg(F.count(F.lit(1)).alias("tf")))


def term_frequencies(post: DataFrame) -> DataFrame:
    return post.select("doc_id", "field", "term", "term_id", "tf")


def tfidf_weights(post: DataFrame) -> DataFrame:
    return post.select("doc_id", "field", "term", "tf", "idf",
                       (F.col("tf") * F.col("idf")).alias("tfidf"))


def document_term_vectors(docs_fields: DataFrame, post: DataFrame, model: TextModel) -> DataFrame:
    """Sparse vectors per (document, field): vocabulary size, ascending term ids,
    counts and TF-IDF weights; documents without vocabulary terms get empty
    arrays.  A document's vector is bounded by the vocabulary size.
    """
    entries = (post.groupBy("doc_id", "field")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "term_id", F.col("tf").cast("double").alias("tf"),
                   (F.col("tf") * F.col("idf")).alias("tfidf")))).alias("e")))
    sizes = model.term_stats.groupBy("field").agg(F.count(F.lit(1)).cast("int").alias("size"))
    base = docs_fields.select("doc_id", "field").distinct()
    empty_i = F.array().cast("array<int>")
    empty_d = F.array().cast("array<double>")
    return (base.join(entries, ["doc_id", "field"], "left")
            .join(F.broadcast(sizes), "field", "left")
            .select("doc_id", "field", F.coalesce("size", F.lit(0)).alias("size"),
                    F.coalesce(F.col("e.term_id"), empty_i).alias("indices"),
                    F.coalesce(F.col("e.tf"), empty_d).alias("tf"),
                    F.coalesce(F.col("e.tfidf"), empty_d).alias("tfidf")))
