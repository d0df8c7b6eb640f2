"""LETOR text outputs: full sets, chunk files and fold files.

Every writer keeps the lines of one query together: rows are hash-partitioned
by query, so each query lands in exactly one part file, and sorted within the
partition by (query, order).  Directories follow Spark's layout
(``chunk=1/``, ``fold=1/split=train/``), and every write replaces its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame



def _grouped(lines: DataFrame, partition_cols: list[str], order: list[str]) -> DataFrame:
    return (lines.repartition("query_id")
            .sortWithinPartitions(*partition_cols, "query_id", *order))


def write_letor(lines: DataFrame, path: str, order: list[str] = ()) -> None:
    """Write ``line`` texts, each query contiguous in one file."""
    _grouped(lines, [], list(order)).select("line").write.mode("overwrite").text(path)


def write_chunks(lines: DataFrame, path: str, order: list[str] = ("source", "line_no")) -> None:
    """Write lines that carry a ``chunk`` column into ``chunk=<n>/`` folders."""
    (_grouped(lines, ["chunk"], list(order)).select("chunk", "line")
     .write.mode("overwrite").partitionBy("chunk").text(path))


def write_folds(lines: DataFrame, path: str, order: list[str] = ("source", "line_no")) -> None:
    """Write lines that carry ``fold`` and ``split`` into
    ``fold=<f>/split=<train|test|vali>/`` folders."""
    (_grouped(lines, ["fold", "split"], list(order)).select("fold", "split", "line")
     .write.mode("overwrite").partitionBy("fold", "split").text(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet, replacing ``path``."""
    df.write.mode("overwrite").parquet(path)



