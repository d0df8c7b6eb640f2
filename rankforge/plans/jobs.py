"""Batch jobs with explicit input and output paths, for ``spark-submit``.

Crawl input is a Parquet table of records (``CRAWL_RECORDS`` schema), WARC
files or SequenceFiles, or several of them: ``crawl`` and ``crawl_format`` may
list as many paths and formats, separated by commas.  Id lists, PageRank files and judgments are text files or
Parquet tables.  Every job overwrites its outputs, so a job stopped half way
can simply be run again without leaving duplicate output.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import letor as E
from rankforge.operators.extract import counted
from rankforge.operators.scoring import FEATURES
from rankforge.operators import textmodel as T
from rankforge.operators import vectors as V
from rankforge.plans.crawl import extraction_failures
from rankforge.plans.ranking import feature_vectors
from rankforge.plans.workload import CrawlTables, FeatureWorkload
from rankforge.sinks.text import write_chunks, write_folds, write_letor, write_table
from rankforge.sources import lists as L
from rankforge.sources.tables import SCHEMAS
from rankforge.sources.warc import damaged_records, warc_scan, warc_sequencefile_scan

SCANS = {"warc": warc_scan, "sequencefile": warc_sequencefile_scan}
log = logging.getLogger(__name__)


def read_crawl(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Sound crawl records of every path in ``path``, each read by its own format."""
    formats = fmt.split(",")
    if len(formats) > 1:
        parts = zip(path.split(","), formats, strict=True)
        return reduce(DataFrame.unionByName, [read_crawl(spark, *part) for part in parts])
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS["crawl_records"]).parquet(path)
    records = SCANS[fmt](spark, path).filter(F.col("error").isNull())
    return records.select("record_id", F.col("file").alias("warc_file"),
                          F.col("record_index").alias("record_offset"), "warc_type", "warc_date",
                          F.col("url").alias("target_uri"), "trec_id", "content_length",
                          "http_header", "payload")


def read_list(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An id list, PageRank file, topics or judgments: Parquet or text lines."""
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    lines = L.read_lines(spark, path)
    if name == "id_list":
        return lines.withColumnRenamed("line", "doc_id")
    if name == "judgments":
        return L.qrels_scan(lines)
    return lines


def _tables(spark, crawl, crawl_format, id_list, pagerank=None, topics=None, judgments=None):
    frames = {"crawl_records": read_crawl(spark, crawl, crawl_format),
              "id_list": read_list(spark, id_list, "id_list")}
    if pagerank:
        frames["pagerank_lines"] = read_list(spark, pagerank, "pagerank_lines")
    if topics:
        frames["topics"] = spark.read.schema(SCHEMAS["topics"]).parquet(topics)
    if judgments:
        frames["judgments"] = read_list(spark, judgments, "judgments")
    return CrawlTables(spark, **frames)


def fit_text_model_job(spark: SparkSession, crawl: str, id_list: str, model_path: str,
                       crawl_format: str = "parquet", vocab_size: int = T.VOCAB_SIZE) -> T.TextModel:
    """Fit the per-field text model on the whole crawl and save it.

    Records whose text extraction fails are skipped and their number is logged;
    ``audit_job`` lists them.
    """
    w = FeatureWorkload(spark, tables=_tables(spark, crawl, crawl_format, id_list), vocab_size=vocab_size)
    w.extracted, counts = counted(w.extracted)
    w.model.save(model_path)
    found = counts.get
    log.log(logging.WARNING if found["n_failed"] else logging.INFO,
            "fitted %d records, skipped %d", found["n_records"] - found["n_failed"], found["n_failed"])
    return T.TextModel.load(spark, model_path)


def document_features_job(spark: SparkSession, crawl: str, id_list: str, model_path: str,
                          pagerank: str, out_dir: str, crawl_format: str = "parquet") -> DataFrame:
    """Second pass under the saved model: features of listed documents (before
    the PageRank join), their term vectors, and the PageRank-joined table."""
    model = T.TextModel.load(spark, model_path)
    w = FeatureWorkload(spark, model=model,
                        tables=_tables(spark, crawl, crawl_format, id_list, pagerank=pagerank))
    write_table(w.listed_features, f"{out_dir}/documents")
    write_table(V.document_term_vectors(w.listed_tokens, w.postings, model), f"{out_dir}/term_vectors")
    write_table(V.tfidf_weights(w.postings), f"{out_dir}/term_weights")
    write_table(w.doc_features, f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def crawl_to_folds_job(spark: SparkSession, crawl: str, id_list: str, pagerank: str, topics: str,
                       judgments: str, out_dir: str, crawl_format: str = "parquet",
                       k: int = 5, seed: int = 42) -> DataFrame:
    """The whole workload: model, document features, LETOR full set,
    normalized set, chunk files and fold files, all under ``out_dir``."""
    w = FeatureWorkload(spark, tables=_tables(spark, crawl, crawl_format, id_list, pagerank,
                                              topics, judgments))
    w.model.save(f"{out_dir}/model")
    write_table(w.doc_features, f"{out_dir}/features")
    write_table(V.tfidf_weights(w.postings), f"{out_dir}/term_weights")
    rows = feature_vectors(w.ranking_features(log=True))
    write_table(rows, f"{out_dir}/scored")
    rows = spark.read.parquet(f"{out_dir}/scored")
    write_letor(E.letor_lines(rows, width=len(FEATURES)), f"{out_dir}/full_set", order=["doc_id", "relevance"])
    normalized = E.normalize_per_query(rows)
    write_letor(E.letor_lines(normalized, width=len(FEATURES)), f"{out_dir}/normalized_set", order=["doc_id", "relevance"])
    chunks = E.assign_chunks(rows, k, seed)
    lines = E.letor_lines(normalized, width=len(FEATURES)).join(chunks, "query_id")
    write_chunks(lines, f"{out_dir}/chunks", order=["doc_id", "relevance"])
    folds = E.letor_lines(normalized, width=len(FEATURES)).join(E.rotate_folds(chunks, k).select("fold", "query_id", "split"),
                                           "query_id")
    write_folds(folds, f"{out_dir}/folds", order=["doc_id", "relevance"])
    return spark.read.text(f"{out_dir}/folds")


def audit_job(spark: SparkSession, out_dir: str, crawl: str | None = None, id_list: str | None = None,
              judgments: str | None = None, letor: str | None = None,
              crawl_format: str = "parquet") -> None:
    """Write input audits under ``out_dir``: damaged stretches of archives, crawl
    records the model fit leaves out and pages whose extraction fails (with the reasons), pairs judged more than once, and per LETOR file a
    report plus the lines that fail to parse.  Nothing stops on bad input."""
    from rankforge.operators import crawl as C
    from rankforge.operators.validation import letor_file_report, letor_quarantine, repeated_judgments
    from rankforge.sources.letor import letor_scan, read_letor_files
    if crawl and crawl_format in SCANS:
        write_table(damaged_records(SCANS[crawl_format](spark, crawl)), f"{out_dir}/crawl_damaged")
    if crawl and id_list:
        records = read_crawl(spark, crawl, crawl_format)
        ids = L.doc_id_scan(read_list(spark, id_list, "id_list"))
        write_table(C.quarantined_records(records, ids), f"{out_dir}/crawl_quarantine")
        write_table(C.crawl_file_stats(records), f"{out_dir}/crawl_files")
        write_table(extraction_failures(records), f"{out_dir}/crawl_failed")
    if judgments:
        write_table(repeated_judgments(read_list(spark, judgments, "judgments")), f"{out_dir}/repeated_judgments")
    if letor:
        parsed = letor_scan(read_letor_files(spark, letor), strict=False)
        write_table(letor_file_report(parsed), f"{out_dir}/letor_files")
        write_table(letor_quarantine(parsed), f"{out_dir}/letor_quarantine")


def extend_letor_job(spark: SparkSession, letor: str, crawl: str, id_list: str, pagerank: str, topics: str,
                     out_dir: str, crawl_format: str = "parquet") -> None:
    """Append the crawl's eleven features to existing LETOR files and write the wider set."""
    from rankforge.plans.ranking import extended_entries
    from rankforge.sources.letor import letor_scan, read_letor_files
    tables = _tables(spark, crawl, crawl_format, id_list, pagerank, topics)
    wider = extended_entries(tables, E.dedupe_entries(letor_scan(read_letor_files(spark, letor))))
    write_letor(E.letor_lines(wider), out_dir, order=["doc_id", "relevance"])
