"""Crawl-level jobs: inventory, filters, extraction, the text model and the
document features of listed documents.

Every function reads the tables folder ``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import crawl as C
from rankforge.operators import textmodel as T
from rankforge.operators import vectors as V
from rankforge.operators import scoring as S
from rankforge.operators.documents import document_fetches, document_index
from rankforge.operators.extract import drop_failed_records, failed_records
from rankforge.operators.extract import html_extract as html_extract_records
from rankforge.operators.web import web_features
from rankforge.plans.workload import CrawlTables, FeatureWorkload


# --- inventory and filters ----------------------------------------------------

def warc_http_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL, HTTP payload length and MIME type of every crawl record."""
    return C.warc_http_summary(CrawlTables(spark, tables_dir).crawl_records)


def content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per MIME type."""
    return C.content_type_counts(CrawlTables(spark, tables_dir).crawl_records)


def crawl_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: record counts by kind, bytes and date range."""
    return C.crawl_file_stats(CrawlTables(spark, tables_dir).crawl_records)


def host_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, documents and share of the crawl per host."""
    return C.host_document_counts(CrawlTables(spark, tables_dir).crawl_records)


def trec_id_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that carry a collection id."""
    return (C.trec_id_filter(CrawlTables(spark, tables_dir).crawl_records)
            .select("record_id", "warc_file", "record_offset", "warc_type", "trec_id"))


def oversize_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that pass the one-million-byte size guard, with their listing flag."""
    t = CrawlTables(spark, tables_dir)
    return C.oversize_filter(t.crawl_records, t.doc_ids)


def listed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of listed documents."""
    t = CrawlTables(spark, tables_dir)
    return (C.listed_records(t.crawl_records, t.doc_ids)
            .select("record_id", "trec_id", "warc_date", "content_length"))


def crawl_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records left out of the model fit, with the reason."""
    t = CrawlTables(spark, tables_dir)
    return C.quarantined_records(t.crawl_records, t.doc_ids)


def doc_id_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed ids, untrimmed."""
    return CrawlTables(spark, tables_dir).doc_ids


def pagerank_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed PageRank lines."""
    return CrawlTables(spark, tables_dir).pagerank


def listed_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank lines of listed documents."""
    t = CrawlTables(spark, tables_dir)
    return t.pagerank.join(t.doc_ids, "doc_id", "left_semi")


def crawl_document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fetch and fetch count of every document of the crawl, in one pass."""
    return document_index(document_fetches(CrawlTables(spark, tables_dir).crawl_records))


def document_web_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and link features of every crawled document."""
    return web_features(CrawlTables(spark, tables_dir).crawl_records)


# --- extraction and tokens ----------------------------------------------------

def html_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and title of every qualifying record."""
    w = FeatureWorkload(spark, tables_dir)
    return w.docs.select("record_id", "doc_id", "url", "title", "content")


def complete_payload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and title of every qualifying record, its HTTP header included."""
    docs = html_extract_records(FeatureWorkload(spark, tables_dir).qualifying, complete=True)
    return drop_failed_records(docs).select("record_id", "doc_id", "url", "title", "content")


def extraction_failures(records: DataFrame) -> DataFrame:
    """The records whose text extraction fails, each with its reason and how many share it."""
    failed = failed_records(html_extract_records(C.trec_id_filter(records))).select("record_id", "doc_id", "url", "error")
    return failed.join(failed.groupBy("error").agg(F.count(F.lit(1)).alias("n_records")), "error")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each qualifying record's content and title."""
    return FeatureWorkload(spark, tables_dir).tokens


def field_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each qualifying record's content and title."""
    return T.field_lengths(FeatureWorkload(spark, tables_dir).tokens)


# --- text model ---------------------------------------------------------------

def fit_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary, document frequency, IDF and mean length per field."""
    return FeatureWorkload(spark, tables_dir).model.table()


def vocabulary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).model.term_stats.select("field", "term", "term_id", "cf")


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureWorkload(spark, tables_dir).model.term_stats.select("field", "term", "df", "idf")


def mean_field_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted documents and mean token count per field, without fitting a vocabulary."""
    return T.mean_lengths(FeatureWorkload(spark, tables_dir).tokens)


def text_model_save_load(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit, save under ``model_path`` (replacing what is there) and reload."""
    FeatureWorkload(spark, tables_dir).model.save(model_path)
    return T.TextModel.load(spark, model_path).table()


# --- document features --------------------------------------------------------

def document_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths, title and PageRank of listed documents."""
    return FeatureWorkload(spark, tables_dir).doc_features


def pagerank_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every crawled document; documents without one are dropped."""
    t = CrawlTables(spark, tables_dir)
    ids = C.qualifying_records(t.crawl_records, t.doc_ids).select(
        F.col("trec_id").alias("doc_id")).distinct()
    return S.pagerank_scale(S.pagerank_join(ids, t.pagerank)).select("doc_id", "pagerank", "scaled")


def pagerank_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each featured document, widened to double and scaled."""
    feats = FeatureWorkload(spark, tables_dir).doc_features
    return S.pagerank_scale(feats).select("doc_id", "pagerank", "scaled")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.term_frequencies(FeatureWorkload(spark, tables_dir).postings)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.tfidf_weights(FeatureWorkload(spark, tables_dir).postings)


def document_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = FeatureWorkload(spark, tables_dir)
    w.share_text()
    return V.document_term_vectors(w.listed_tokens, w.postings, w.model)
