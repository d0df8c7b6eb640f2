"""Streaming versions of the documents table, the text model counts, the
host-day fetch counts and the document features table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.functions.urls import host
from rankforge.operators import crawl as C
from rankforge.operators import textmodel as T
from rankforge.operators.documents import FETCHES_SCHEMA, document_fetches, document_index
from rankforge.operators.extract import drop_failed_records, html_extract
from rankforge.sinks.changes import append_changes, newest, read_changes
from rankforge.sources.tables import CRAWL_RECORDS

COUNTS_SCHEMA = "field string, term string, cf bigint, df bigint"
HOST_DAY_SCHEMA = "host string, day date, trec_id string, n_records bigint"
FEATURES_SCHEMA = ("doc_id string, record_id string, warc_date timestamp, url string, title string, "
                   "content_length int, title_length int")


def record_stream(spark: SparkSession, source_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Crawl records arriving as Parquet files under ``source_path``."""
    return (spark.readStream.schema(CRAWL_RECORDS)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_path))


def _run(updates: DataFrame, table_path: str, checkpoint: str, mode: str = "update") -> None:
    """Append what each batch changes to the log at ``table_path``."""
    query = (updates.writeStream.outputMode(mode)
             .foreachBatch(lambda batch, _: append_changes(batch, table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- documents table -----------------------------------------------------------

def merge_documents(records: DataFrame, table_path: str) -> None:
    """Merge a batch of crawl records into the documents table at ``table_path``."""
    append_changes(document_fetches(records), table_path)


def documents_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The documents table at ``table_path``, as of the last merged batch."""
    return document_index(read_changes(spark, table_path, FETCHES_SCHEMA))


def run_document_index(spark: SparkSession, source_path: str, table_path: str,
                       checkpoint: str) -> DataFrame:
    _run(document_fetches(record_stream(spark, source_path)), table_path, checkpoint, "append")
    return documents_table(spark, table_path)


# --- text model counts -------------------------------------------------------------

def qualifying_stream(records: DataFrame, doc_ids: DataFrame,
                      max_bytes: int = C.MAX_RECORD_BYTES) -> DataFrame:
    """Size guard against a static id list (a stream-static join)."""
    listed = broadcast_if_small(doc_ids.select(F.col("doc_id").alias("_listed")).distinct())
    flagged = C.trec_id_filter(records).join(listed, F.col("trec_id") == F.col("_listed"), "left")
    return flagged.filter((F.col("content_length") <= max_bytes) | F.col("_listed").isNotNull()) \
        .drop("_listed")


def term_count_updates(records: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Running per-field term counts (and per-field document and token totals
    in the null-term rows) of every qualifying record seen."""
    docs = drop_failed_records(html_extract(qualifying_stream(records, doc_ids)))
    return T.term_counts(T.field_tokens(docs))


def run_text_model(spark: SparkSession, source_path: str, doc_ids: DataFrame, table_path: str,
                   checkpoint: str, vocab_size: int = T.VOCAB_SIZE) -> T.TextModel:
    """Keep running counts current, then derive the model from them."""
    _run(term_count_updates(record_stream(spark, source_path), doc_ids), table_path, checkpoint)
    # Running counts only grow, so the greatest is the newest.
    counts = newest(read_changes(spark, table_path, COUNTS_SCHEMA), ["field", "term"], ["df", "cf"])
    field_stats = T.field_stats_from_counts(counts)
    return T.TextModel(T.idf_fit(T.vocabulary_fit(counts, vocab_size), field_stats), field_stats)


# --- host-day counts -------------------------------------------------------------------

def host_day_updates(records: DataFrame) -> DataFrame:
    """Running fetch counts per (host, UTC day, document); late records count
    in their own day."""
    session_tz = records.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_day = F.to_date(F.to_utc_timestamp("warc_date", session_tz))
    docs = C.response_documents(records).select(
        host(F.col("target_uri")).alias("host"), utc_day.alias("day"), "trec_id")
    return docs.groupBy("host", "day", "trec_id").agg(F.count(F.lit(1)).alias("n_records"))


def host_day_counts(per_document: DataFrame) -> DataFrame:
    return per_document.groupBy("host", "day").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_documents"))


def run_host_day_counts(spark: SparkSession, source_path: str, table_path: str,
                        checkpoint: str) -> DataFrame:
    _run(host_day_updates(record_stream(spark, source_path)), table_path, checkpoint)
    return host_day_counts(newest(read_changes(spark, table_path, HOST_DAY_SCHEMA), ["host", "day", "trec_id"], ["n_records"]))


# --- document features ----------------------------------------------------------------

def stored_features(spark: SparkSession, table_path: str) -> DataFrame:
    return newest(read_changes(spark, table_path, FEATURES_SCHEMA), ["doc_id"], ["warc_date", "record_id"])


def merge_document_features(batch: DataFrame, doc_ids: DataFrame, table_path: str) -> None:
    """Merge a batch of crawl records into the listed documents' features.

    Only documents whose current fetch in the batch is newer than the stored
    one (by ``warc_date``, then ``record_id``) are extracted and appended; an
    older or replayed fetch leaves the row unchanged.
    """
    listed = C.listed_records(C.trec_id_filter(batch), doc_ids)
    current = C.current_records(listed, key="trec_id",
                                columns=["record_id", "warc_date", "target_uri", "payload"])
    stored = stored_features(batch.sparkSession, table_path).select(
        F.col("doc_id").alias("trec_id"), F.struct("warc_date", "record_id").alias("_stored"))
    newer = (current.join(stored, "trec_id", "left")
             .filter(F.col("_stored").isNull()
                     | (F.struct("warc_date", "record_id") > F.col("_stored"))).drop("_stored"))
    docs = drop_failed_records(html_extract(newer, keep=("warc_date",)))
    updates = docs.select(
        "doc_id", "record_id", "warc_date", "url", "title",
        F.size(T.tokenize_col("content")).alias("content_length"),
        F.size(T.tokenize_col("title")).alias("title_length"))
    append_changes(updates, table_path)


def run_document_features(spark: SparkSession, source_path: str, doc_ids: DataFrame,
                          pagerank: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep listed documents' features current as record files arrive; the
    result joins the fixed PageRank (documents without one are absent)."""
    query = (record_stream(spark, source_path).writeStream
             .foreachBatch(lambda batch, _: merge_document_features(batch, doc_ids, table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return (stored_features(spark, table_path).join(pagerank, "doc_id")
            .select("doc_id", "url", "title", "content_length", "title_length", "pagerank"))
