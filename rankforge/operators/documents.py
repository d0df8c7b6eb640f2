"""The documents table: one row per collection id with its current fetch.

A document's current fetch is its record with the latest ``warc_date``, ties
broken by the greatest ``record_id``; ``n_fetches`` counts its distinct
record ids.  Both are order-independent, so the table is the same whether the
fetches come in one pass or were appended to a log batch by batch, and a batch
that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.crawl import response_documents

FETCHES_SCHEMA = "doc_id string, record_id string, url string, warc_date timestamp, content_length bigint"


def document_fetches(records: DataFrame) -> DataFrame:
    """The narrow part of each response record that the documents table needs."""
    return response_documents(records).select(
        F.col("trec_id").alias("doc_id"), "record_id", F.col("target_uri").alias("url"),
        "warc_date", "content_length")


def document_index(fetches: DataFrame) -> DataFrame:
    """Documents table of a set of fetches.

    Identical repeated rows count once.  Both aggregates are partial before
    the shuffle, so a document fetched many times is reduced map-side.
    """
    latest = F.max_by(F.struct("record_id", "url", "warc_date", "content_length"), F.struct("warc_date", "record_id"))
    return (fetches.groupBy("doc_id")
            .agg(latest.alias("c"), F.count_distinct("record_id").alias("n_fetches"))
            .select("doc_id", "c.record_id", "c.url", "c.warc_date", "c.content_length", "n_fetches"))
