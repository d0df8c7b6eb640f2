"""Filters, guards and audits over crawl records.

Crawl records follow ``sources.tables.CRAWL_RECORDS``.  The operators keep
repeated rows unless they say otherwise, and each projects to the columns it
needs before any shuffle, so payload bytes only travel when a caller asks for
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.functions.urls import host

MAX_RECORD_BYTES = 1_000_000


def distinct_ids(id_lines: DataFrame, column: str = "doc_id") -> DataFrame:
    """Distinct ids of an id list, compared as exact strings (no trimming)."""
    return id_lines.select(F.col(column).alias("doc_id")).distinct()


def trec_id_filter(records: DataFrame) -> DataFrame:
    """Records that carry a collection id; record and MIME types are not tested."""
    return records.filter(F.col("trec_id").isNotNull())


def unlisted_oversize_ids(records: DataFrame, doc_ids: DataFrame,
                          max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Collection ids of records above ``max_bytes`` whose id is not listed."""
    big = (records.filter(F.col("trec_id").isNotNull() & (F.col("content_length") > max_bytes))
           .select("trec_id").distinct())
    listed = doc_ids.select(F.col("doc_id").alias("trec_id"))
    return big.join(listed, "trec_id", "left_anti")


def qualifying_records(records: DataFrame, doc_ids: DataFrame,
                       max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Records the text model is fitted on.

    Keeps records with a collection id, then applies the size guard: a record
    whose WARC content length is above ``max_bytes`` goes unless its id is
    listed.  Oversized records are rare, so the ids to drop are found from a
    two-column scan and, when a count proves them few, broadcast; the crawl
    itself is never shuffled for the guard.
    """
    dropped = broadcast_if_small(unlisted_oversize_ids(records, doc_ids, max_bytes)
                                 .withColumnRenamed("trec_id", "_drop_id"))
    kept = trec_id_filter(records)
    cond = (kept["trec_id"] == dropped["_drop_id"]) & (kept["content_length"] > max_bytes)
    return kept.join(dropped, cond, "left_anti")


def oversize_filter(records: DataFrame, doc_ids: DataFrame,
                    max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Size guard with the listing flag of every kept record.

    Among records with a collection id, keep those of at most ``max_bytes`` and
    the larger ones whose id is listed.  ``listed`` tells whether the id is in
    the id list.  The join runs on three narrow columns only.
    """
    narrow = trec_id_filter(records).select("record_id", "trec_id", "content_length")
    ids = doc_ids.select(F.col("doc_id").alias("trec_id")).distinct().withColumn("listed", F.lit(True))
    flagged = (narrow.join(ids, "trec_id", "left")
               .withColumn("listed", F.coalesce(F.col("listed"), F.lit(False))))
    return (flagged.filter((F.col("content_length") <= max_bytes) | F.col("listed"))
            .select("record_id", "trec_id", "content_length", "listed"))


def listed_records(records: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Records whose collection id equals a listed id exactly."""
    ids = doc_ids.select(F.col("doc_id").alias("trec_id")).distinct()
    return records.join(ids, "trec_id", "left_semi")


def quarantined_records(records: DataFrame, doc_ids: DataFrame,
                        max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Records the model fit leaves out, with the reason.

    ``no_trec_id`` for records without a collection id, ``oversize`` for records
    above ``max_bytes`` whose id is not listed.  Repeated rows stay repeated.
    """
    cols = ["record_id", "warc_file", "record_offset", "warc_type", "trec_id", "content_length"]
    narrow = records.select(*cols)
    no_id = narrow.filter(F.col("trec_id").isNull()).withColumn("reason", F.lit("no_trec_id"))
    big = narrow.filter(F.col("trec_id").isNotNull() & (F.col("content_length") > max_bytes))
    ids = doc_ids.select(F.col("doc_id").alias("trec_id")).distinct()
    oversize = big.join(ids, "trec_id", "left_anti").select(*cols).withColumn("reason", F.lit("oversize"))
    return no_id.unionByName(oversize)


def current_records(records: DataFrame, key: str = "trec_id",
                    columns: list[str] | None = None) -> DataFrame:
    """The current fetch of each document: the latest ``warc_date``, ties broken
    by the greatest ``record_id``.

    ``max_by`` aggregates partially before the shuffle, so a document fetched
    very often is reduced on the map side and never lands whole on one task.
    """
    columns = columns or [c for c in records.columns if c != key]
    picked = F.max_by(F.struct(*columns), F.struct("warc_date", "record_id")).alias("_r")
    return records.groupBy(key).agg(picked).select(key, "_r.*")


def header_value(http_header: Column, name: str) -> Column:
    """Value of an HTTP header (name matched case-insensitively), trimmed; null
    when the header is absent."""
    pattern = r"(?im)^" + name + r"[ \t]*:([^\r\n]*)"
    raw = F.regexp_extract(http_header, pattern, 1)
    return F.when(http_header.rlike(pattern), F.regexp_replace(raw, r"^\s+|\s+$", ""))


def mime_type(http_header: Column) -> Column:
    """Content type lower-cased and cut before the first ``;`` (not trimmed)."""
    return F.substring_index(F.lower(header_value(http_header, "content-type")), ";", 1)


def warc_http_summary(records: DataFrame) -> DataFrame:
    """URL, HTTP payload length and MIME type of each record; the last two are
    null for records without an HTTP header."""
    has_header = F.col("http_header").isNotNull()
    return records.select(
        "record_id",
        F.col("target_uri").alias("url"),
        F.when(has_header, F.octet_length("payload").cast("bigint")).alias("payload_length"),
        F.when(has_header, mime_type(F.col("http_header"))).alias("mime"),
    )


def content_type_counts(records: DataFrame) -> DataFrame:
    """Records and payload bytes per MIME type; records without a type form
    one group."""
    typed = records.select(
        F.when(F.col("http_header").isNotNull(), mime_type(F.col("http_header"))).alias("mime"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint").alias("bytes"))
    return typed.groupBy("mime").agg(F.count(F.lit(1)).alias("n_records"),
                                     F.sum("bytes").cast("bigint").alias("total_payload_bytes"))


def crawl_file_stats(records: DataFrame) -> DataFrame:
    """Per archive file: record counts by kind, bytes and time range."""
    return records.groupBy("warc_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("warc_type") == "response", 1)).alias("n_responses"),
        F.count("trec_id").alias("n_with_trec_id"),
        F.sum("content_length").cast("bigint").alias("total_content_length"),
        F.min("warc_date").alias("first_date"),
        F.max("warc_date").alias("last_date"),
    )


def response_documents(records: DataFrame) -> DataFrame:
    """Response records that carry a collection id."""
    return records.filter((F.col("warc_type") == "response") & F.col("trec_id").isNotNull())


def host_document_counts(records: DataFrame) -> DataFrame:
    """Fetches and distinct documents per host, with each host's share.

    The grand total is one scalar computed first; the per-host aggregation is
    partial before its shuffle, so a dominant host does not skew it.
    """
    docs = response_documents(records).select(host(F.col("target_uri")).alias("host"), "trec_id")
    total = docs.count()
    counts = docs.groupBy("host").agg(F.count(F.lit(1)).alias("n_records"),
                                      F.count_distinct("trec_id").alias("n_documents"))
    return counts.withColumn("share", F.col("n_records") / F.lit(float(total) if total else None))
