"""Input checks that report problems instead of stopping the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def letor_file_report(parsed: DataFrame) -> DataFrame:
    """One row per LETOR file: lines, distinct queries and documents, feature
    width range, the written index of the first feature on the first line, and
    lines whose (query, grade, document) key already occurred earlier in the
    file.  ``parsed`` comes from a non-strict ``letor_scan``; lines that fail to
    parse count as lines only."""
    good = F.col("error").isNull()
    per_file = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(good, F.col("query_id"))).alias("n_queries"),
        F.count_distinct(F.when(good, F.col("doc_id"))).alias("n_documents"),
        F.min(F.when(good, F.size("features"))).cast("int").alias("min_features"),
        F.max(F.when(good, F.size("features"))).cast("int").alias("max_features"),
        F.min_by("first_index", "line_no").cast("int").alias("first_index"),
    )
    keys = (parsed.filter(good).groupBy("source", "query_id", "relevance", "doc_id")
            .agg(F.count(F.lit(1)).alias("n")))
    repeats = keys.groupBy("source").agg(F.sum(F.col("n") - 1).cast("bigint").alias("n_repeated_keys"))
    return (per_file.join(repeats, "source", "left")
            .withColumn("n_repeated_keys", F.coalesce("n_repeated_keys", F.lit(0)).cast("bigint")))


def letor_quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that fail to parse, with the reason."""
    return parsed.filter(F.col("error").isNotNull()).select("source", "line_no", "error")


def repeated_judgments(judgments: DataFrame) -> DataFrame:
    """(query, document) pairs judged at least twice, with the grade spread."""
    return (judgments.groupBy("query_id", "doc_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("relevance").alias("n_grades"),
                 F.min("relevance").alias("min_relevance"),
                 F.max("relevance").alias("max_relevance"))
            .filter(F.col("n_rows") >= 2))
