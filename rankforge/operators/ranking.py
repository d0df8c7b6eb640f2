"""Positions and ranks computed without gathering a group into one task.

``positions`` numbers rows 1, 2, ... in a total order, optionally within
groups.  A window ``row_number`` would send each group to a single task; here
the rows are range-partitioned on (group, order), so one large group spreads
over many tasks.  Each row's position is its index inside its partition plus
the number of rows of the same group in earlier partitions, taken from a
small per-partition count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small, materialize


def positions(df: DataFrame, order: list[Column], groups: list[str] = (),
              name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its
    group.  ``order`` must be a total order (break ties explicitly)."""
    groups = list(groups)
    keys = [F.col(g) for g in groups] + list(order)
    tagged = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    # One row per (partition, group): bounded by partitions plus groups.
    stats = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(broadcast_if_small(stats), ["_pid", *groups])
    pos = (F.col("_before") + F.col("_mid") - F.col("_first") + 1)
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_n", "_first", "_before")


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank.

    ``row_number() <= k`` lets Spark cut every group to ``k`` rows inside each
    map task before the shuffle, so even a very large group moves only ``k``
    rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def ranking_quality(scores: DataFrame, relevant: DataFrame, digits: int = 9) -> DataFrame:
    """Quality of each query's complete ranking against its relevant documents.

    ``scores`` (query_id, doc_id, score) is ranked by score, rounded to
    ``digits``, ties by document id.  One row per query of ``relevant``
    (query_id, doc_id): n_relevant, n_retrieved, n_relevant_retrieved,
    precision_at_10, reciprocal_rank and average_precision.  Relevant documents
    without a score count as not found.  Both numberings are range-partitioned,
    so a query may match any number of documents.
    """
    wanted = relevant.select("query_id", "doc_id").distinct()
    ranked = positions(scores.select("query_id", "doc_id", F.round("score", digits).alias("score"))
                       .join(wanted.select("query_id").distinct(), "query_id", "left_semi"),
                       [F.desc("score"), F.asc("doc_id")], groups=["query_id"], name="rank")
    retrieved = ranked.groupBy("query_id").agg(F.max("rank").alias("n_retrieved"))
    hits = positions(ranked.select("query_id", "doc_id", "rank").join(wanted, ["query_id", "doc_id"]),
                     [F.asc("rank")], groups=["query_id"], name="nth")
    found = hits.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_found"), F.count(F.when(F.col("rank") <= 10, 1)).alias("in_ten"),
        F.min("rank").alias("first"), F.sum(F.col("nth") / F.col("rank")).alias("precisions"))
    zero = F.lit(0).cast("long")
    return (wanted.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
            .join(retrieved, "query_id", "left").join(found, "query_id", "left")
            .select("query_id", "n_relevant", F.coalesce("n_retrieved", zero).alias("n_retrieved"),
                    F.coalesce("n_found", zero).alias("n_relevant_retrieved"),
                    (F.coalesce("in_ten", zero) / 10).alias("precision_at_10"),
                    F.coalesce(1 / F.col("first"), F.lit(0.0)).alias("reciprocal_rank"),
                    (F.coalesce("precisions", F.lit(0.0)) / F.col("n_relevant")).alias("average_precision")))
