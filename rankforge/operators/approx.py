"""Approximate collection statistics for sizing and quick checks.

All three use Spark's mergeable sketches: HyperLogLog for distinct counts and
the Greenwald-Khanna summary for quantiles.  Sketches combine partially on
the map side, so only one small sketch per group and task crosses the shuffle.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.functions.text import tokenize


def approx_distinct_terms(tokens: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated number of distinct terms per field (no vocabulary cap).

    A sketch is one binary value.  ``approx_count_distinct`` would keep it in
    thousands of columns at this precision.  Terms are hashed first, since
    sketches skip empty strings and the empty token is a term.
    """
    lg_size = ceil(2 * log2(1.04 / rsd))  # the relative error is 1.04 / sqrt(size)
    sketch = F.hll_sketch_agg(F.xxhash64("term"), lg_size)
    return (tokens.select("field", F.explode("tokens").alias("term"))
            .groupBy("field")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_terms_estimate")))


def approx_document_frequency(tokens: DataFrame, topics: DataFrame, fields: tuple[str, ...],
                              rsd: float = 0.01) -> DataFrame:
    """Estimated document frequency of every distinct query token per field.

    Documents are counted by a per-row id, so repeated records count each time.
    Only query tokens are kept, through a size-checked broadcast semi-join,
    before the sketches are built.
    """
    terms = (topics.select(F.explode(tokenize(F.col("title"))).alias("term")).distinct())
    terms_b = broadcast_if_small(terms)
    rows = tokens.withColumn("_row", F.monotonically_increasing_id())
    cells = (rows.select("field", "_row", F.explode(F.array_distinct("tokens")).alias("term"))
             .join(terms_b, "term", "left_semi"))
    est = cells.groupBy("field", "term").agg(
        F.approx_count_distinct("_row", rsd).cast("double").alias("df_estimate"))
    grid = terms.select("term", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return (grid.join(est, ["field", "term"], "left")
            .select("field", "term", F.coalesce("df_estimate", F.lit(0.0)).alias("df_estimate")))


def field_length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of field length.  Each value
    is a length that occurs; its rank error is at most ``1 / accuracy`` of the
    row count."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("field").agg(q.alias("q"))
            .select("field", F.get("q", 0).cast("int").alias("p50"),
                    F.get("q", 1).cast("int").alias("p90"),
                    F.get("q", 2).cast("int").alias("p99")))
