"""Helpers the training-data operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROW_KEY = "_row_key"


def shared_folder(spark: SparkSession) -> str:
    """A new folder path below the folder that all executors share.

    The cluster names it in ``spark.checkpoint.dir``.  Only a session without
    that setting (a local one) gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="run-llm-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    Later stages start from the files, so a lost executor never repeats the
    work above, and Spark knows the table's size when it plans joins.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` saved with ``ROW_KEY``, a number of its own for every row.

    Ids may be null or shared, so rows are kept or dropped by this key.  It is
    saved because a second computation could number the rows differently.
    Documents that have the column already are returned as they are.
    """
    if ROW_KEY in docs.columns:
        return docs
    return saved(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def placed(files: DataFrame) -> DataFrame:
    """Rows read from Parquet files with ``ROW_KEY`` from their place there.

    The key is the hash of the file's name, with the row's number in the file
    worked into it, so nothing has to be saved to fix it.  ``files`` must be
    rows of such files, each at most once; others are numbered by ``keyed``.
    """
    try:
        return files.withColumn(ROW_KEY, F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index")))
    except AnalysisException:
        return keyed(files)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` is fast but changes other capitals too, so texts that are not pure
    ASCII go through ``translate``.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, in
    ``order`` within ``group``.

    Rows are range-partitioned on (group, order), so a group of any size
    spreads over many tasks; each partition adds the totals of the earlier
    ones, a table of at most partitions plus groups rows.  ``group`` columns
    must not be null.
    """
    keys = [*group, *order]
    ranged = saved(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
              .select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(before, [*group, "_part"])
            .withColumn(name, F.col("_before") + F.sum(value).over(inside)).drop("_part", "_before"))
