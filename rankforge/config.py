"""Session settings and small execution helpers shared by every job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived table may have before it is broadcast.
# Tables above this size are joined with a shuffle instead (adaptive execution
# then splits skewed partitions).
BROADCAST_MAX_ROWS = 2_000_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches of at most this many rows keep Python worker memory bounded
    # when pages are large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rankforge", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame, durable: bool = True) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With ``durable`` and a checkpoint folder, the result is written there and
    the lineage is cut, so a lost executor never forces the upstream work to
    run again.  Otherwise the rows are persisted in memory and on local disk;
    lost blocks are then recomputed from the lineage (cheap for the small
    tables that use ``durable=False``).
    """
    if durable and checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it is small.

    ``df`` is persisted and counted, so the join that follows reuses the
    computed rows instead of running the upstream plan again.  Tables above
    ``max_rows`` are released and left unmarked, and the join that uses them
    shuffles both sides instead (adaptive execution then splits skewed
    partitions).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before an expensive per-row stage when the
    input arrives in fewer partitions than there are task slots (for example a
    few large files with one row group each).  A large input already split
    into many partitions passes through without a shuffle."""
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
