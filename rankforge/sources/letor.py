"""LETOR feature files as DataFrames.

Line tables have ``source`` (file name), ``line_no`` (1-based) and ``line``.
``read_letor_files`` makes such a table from text files; ``letor_scan`` parses
it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.config import spread
from rankforge.functions.letor import parse_line, query_of_line

ENTRY_COLUMNS = ["source", "line_no", "query_id", "doc_id", "relevance", "features"]


def read_letor_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of LETOR text files with their file and an order key.

    ``source`` is the file's path below ``path``, so equal names in different
    folders stay apart.

    ``line_no`` is an order key, not a count: it is built from the byte offset
    of the split and a per-split counter, both taken on the scan, so it rises
    with the position in the file without moving lines between tasks.
    """
    root = re.split(r"[*?\[{]", path)[0].rpartition("/")[0] if re.search(r"[*?\[{]", path) else path.rstrip("/")
    file = F.col("_metadata.file_path")
    below = F.instr(file, f"{root}/")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.when(below > 0, F.substring(file, below + len(root) + 1, F.length(file)))
        .otherwise(F.element_at(F.split(file, "/"), -1)).alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    return raw.select("source", (F.col("_block") * F.lit(1 << 20) + F.col("_seq") % (1 << 33))
                      .alias("line_no"), "line")


def letor_scan(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse LETOR lines into source, line_no, query_id, doc_id, relevance and
    the feature values by position.

    With ``strict`` a malformed line stops the job with its reason; otherwise
    the result keeps an ``error`` column (null for good lines).
    """
    lines = spread(lines)
    p = parse_line(F.col("line"))
    err = p["error"]
    if strict:
        stop = F.raise_error(F.concat(F.lit("malformed LETOR line "), F.col("source"), F.lit(":"),
                                      F.col("line_no").cast("string"), F.lit(": "), err))
        # Every column carries the check, so it holds whichever of them a job selects.
        return lines.select("source", "line_no", *[F.when(err.isNull(), p[c]).otherwise(stop).alias(c)
                                                   for c in ENTRY_COLUMNS[2:]])
    return lines.select("source", "line_no", p["query_id"].alias("query_id"),
                        p["doc_id"].alias("doc_id"), p["relevance"].alias("relevance"),
                        p["features"].alias("features"), p["first_index"].alias("first_index"),
                        err.alias("error"))


def letor_lines_by_query(lines: DataFrame) -> DataFrame:
    """Each untouched line keyed by its query id."""
    return lines.select("source", "line_no", query_of_line(F.col("line")).alias("query_id"), "line")

