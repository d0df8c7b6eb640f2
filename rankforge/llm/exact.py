"""Exact deduplication as a stream over keyed state that never expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import ROW_KEY, keyed, lower_ascii, saved, shared_folder

# State lies on disk.  Without preallocation each of the many small stores
# takes only the space its keys need.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


SALTS = 32


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run saved ``arrivals`` (digest, doc_id, locator) through a stream whose
    RocksDB state keeps, per digest, the winning identifier with its locator
    and the number of rows; return that state as a table.

    The state has no watermark: a digest is recognised however much later its
    copy arrives.  ``folder`` holds the arrivals and the stream's checkpoint, so
    a lost executor resumes from the last finished batch, and a later call with
    the same folder goes on where this one ends.
    """
    spark = arrivals.sparkSession
    source, state = f"{folder}/arrivals", f"{folder}/checkpoint"
    arrivals.write.mode("append").parquet(source)
    stream = spark.readStream.schema(arrivals.schema).parquet(source)
    groups = stream.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")), F.count(F.lit(1)))
    previous = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        table = spark.read.format("statestore").load(state)
        keeper, rows = table.schema["value"].dataType.names
        return saved(table.select("key.digest", F.col(f"value.`{keeper}`").alias("keeper"),
                                  F.col(f"value.`{rows}`").alias("group_size")))
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def exact_duplicates(docs: DataFrame, digest=sha256_of, state: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the row of equal text that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The largest ``doc_id`` stays (null loses to any), and of repeated
    rows with that id exactly one.  Returns doc_id, keep_id, group_size, kept,
    digest and locator (the row's key if it has one, see ``shared.placed``).
    An empty table gives no rows; other columns are ignored.

    Digests find the candidates, and full texts then confirm those with several
    rows: a digest that stands for several texts is grouped again by text, so a
    weak ``digest`` costs time, never correctness.

    With a ``state`` folder, rows of earlier deliveries with the same folder
    count as well and may be the ones that stay.  Their texts are no longer at
    hand, so such hits rest on the digest alone; keep the default one then.
    """
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    locator = F.col(ROW_KEY) if ROW_KEY in docs.columns else F.monotonically_increasing_id()
    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
    arrivals = saved(docs.select(digest(text).alias("digest"), "doc_id", locator.alias("locator")))
    groups = digest_state(arrivals, state or shared_folder(docs.sparkSession))
    # The salt spreads a large group over many tasks, and copies within a task collapse there.
    repeated = groups.filter("group_size > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = texts.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    several = saved(salted.join(repeated, ["digest", "salt"], "left_semi")
                    .groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
                    .filter("least != most").select("digest"))
    if not several.isEmpty():
        groups, arrivals = split_collisions(texts, several, groups, arrivals)
    return (arrivals.join(groups, "digest")
            .select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
                    (F.struct("doc_id", "locator").eqNullSafe(F.col("keeper"))).alias("kept"), "digest", "locator"))


def split_collisions(texts: DataFrame, several: DataFrame, groups: DataFrame,
                     arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups and arrivals in which colliding digests carry their text too."""
    full = F.concat_ws(":", "digest", "text")
    collided = saved(texts.join(several, "digest").select(
        full.alias("digest"), "doc_id", (-1 - F.monotonically_increasing_id()).alias("locator")))
    regrouped = collided.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                                               F.count(F.lit(1)).alias("group_size"))
    return (groups.join(several, "digest", "left_anti").unionByName(regrouped),
            arrivals.join(several, "digest", "left_anti").unionByName(collided))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, columns as they were."""
    rows = keyed(docs)
    kept = exact_duplicates(rows).filter("kept").select(F.col("locator").alias(ROW_KEY))
    found = rows.join(kept, ROW_KEY, "left_semi")
    return found.select(docs.columns)
