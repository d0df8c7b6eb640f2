"""Declared schemas of the input tables and a reader for a folder of them.

A *tables folder* holds one Parquet dataset per input, named after the table
(``crawl_records.parquet``, ``id_list.parquet`` and so on).  Every reader
declares its schema, so nothing is inferred and a changed file fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

CRAWL_RECORDS = StructType([
    StructField("record_id", StringType()),
    StructField("warc_file", StringType()),
    StructField("record_offset", LongType()),
    StructField("warc_type", StringType()),
    StructField("warc_date", TimestampType()),
    StructField("target_uri", StringType()),
    StructField("trec_id", StringType()),
    StructField("content_length", LongType()),
    StructField("http_header", StringType()),
    StructField("payload", BinaryType()),
])

ID_LIST = StructType([StructField("doc_id", StringType())])

PAGERANK_LINES = StructType([StructField("line", StringType())])

TOPICS = StructType([
    StructField("query_id", LongType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
])

JUDGMENTS = StructType([
    StructField("query_id", LongType()),
    StructField("iteration", StringType()),
    StructField("doc_id", StringType()),
    StructField("relevance", IntegerType()),
])

LETOR_LINES = StructType([
    StructField("source", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

ASSET_FILES = StructType([
    StructField("path", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified", TimestampType()),
])

ASSET_MANIFEST = StructType([
    StructField("path", StringType()),
    StructField("cached_at", TimestampType()),
])

SCHEMAS = {
    "crawl_records": CRAWL_RECORDS,
    "id_list": ID_LIST,
    "pagerank_lines": PAGERANK_LINES,
    "topics": TOPICS,
    "judgments": JUDGMENTS,
    "letor_lines": LETOR_LINES,
    "letor_received": LETOR_LINES,
    "asset_files": ASSET_FILES,
    "asset_manifest": ASSET_MANIFEST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def crawl_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_records")
