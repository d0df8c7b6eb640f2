"""Line-oriented inputs: document id lists, PageRank files and TREC judgments.

Each parser takes a DataFrame of lines (from a table, or from ``read_lines``
for text files) and returns typed rows.  Malformed lines fail the job with a
message that names the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.sources.paths import open_path

# A decimal number, plain or with an exponent.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines of text files, split at LF only so a carriage return stays part of
    its line (compressed files such as ``.bz2`` are read transparently)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


def doc_id_scan(id_lines: DataFrame, column: str = "doc_id") -> DataFrame:
    """Distinct ids of an id list: no trimming, case kept, an empty line is the
    empty-string id."""
    return id_lines.select(F.col(column).alias("doc_id")).distinct()


def pagerank_scan(lines: DataFrame, column: str = "line") -> DataFrame:
    """``<doc_id> <score>`` lines as (doc_id, 32-bit pagerank).

    Fields are split on single spaces; further fields are ignored.  The score
    is parsed straight to the nearest float.  A line without a numeric second
    field stops the job.
    """
    parts = F.split(F.col(column), " ", -1)
    score = F.get(parts, 1)
    checked = F.when(score.rlike(DECIMAL), score).otherwise(
        F.raise_error(F.concat(F.lit("malformed PageRank line: "), F.col(column))))
    return lines.select(F.get(parts, 0).alias("doc_id"), checked.cast("float").alias("pagerank"))


def qrels_scan(lines: DataFrame, column: str = "line") -> DataFrame:
    """TREC judgment lines ``<query> <iteration> <doc> <grade>`` as typed rows.

    Repeated lines stay repeated.  A line without exactly four space-separated
    fields stops the job.
    """
    parts = F.split(F.col(column), " ", -1)
    ok = F.size(parts) == 4
    fail = F.raise_error(F.concat(F.lit("judgment line needs four fields: "), F.col(column)))
    return lines.select(
        F.when(ok, F.get(parts, 0)).otherwise(fail).cast("bigint").alias("query_id"),
        F.get(parts, 1).alias("iteration"),
        F.get(parts, 2).alias("doc_id"),
        F.get(parts, 3).cast("int").alias("relevance"),
    )


def qrels_lines(judgments: DataFrame) -> DataFrame:
    """Judgment rows formatted as TREC lines (the inverse of ``qrels_scan``)."""
    return judgments.select(F.concat_ws(" ", F.col("query_id").cast("string"), "iteration", "doc_id",
                                        F.col("relevance").cast("string")).alias("line"))


def existing_files(paths: DataFrame, folder: str) -> DataFrame:
    """Those of ``paths`` (path, relative to ``folder``) that are files there.

    Tasks look up their own paths in batches, so the folder may hold any number
    of other files.  It must lie on a file system that Arrow knows.
    """
    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_path(folder)
        for batch in batches:
            found = system.get_file_info([f"{root.rstrip('/')}/{path}" for path in batch["path"]])
            yield batch[[info.type == FileType.File for info in found]]
    return paths.select("path").distinct().mapInPandas(known, "path string")
