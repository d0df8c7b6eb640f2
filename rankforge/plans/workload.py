"""The feature workload: crawl → text model → document features → scored pairs.

``FeatureWorkload`` builds each intermediate table lazily and at most once, so
a job that needs several of them (for example the full crawl-to-folds job)
extracts the crawl once, fits once and scores once.  The term
counts are checkpointed, and so is the extracted text if both the model fit and
the listed documents need it; a job with one use for the text never stores it.
The tables derived from them are persisted and, if lost, rebuilt from those
checkpoints.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small, materialize
from rankforge.operators import crawl as C
from rankforge.operators import scoring as S
from rankforge.operators import textmodel as T
from rankforge.operators import vectors as V
from rankforge.operators.extract import drop_failed_records, html_extract
from rankforge.sources import lists as L
from rankforge.sources.tables import read_table


class CrawlTables:
    """Typed access to the input tables: DataFrames given by name, else the
    Parquet tables of a tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("frames", "spark", "tables_dir"):
            raise AttributeError(name)
        if name in self.frames:
            return self.frames[name]
        if self.tables_dir is None:
            raise ValueError(f"no input given for table {name!r}")
        return read_table(self.spark, self.tables_dir, name)

    @property
    def doc_ids(self) -> DataFrame:
        return L.doc_id_scan(self.id_list)

    @property
    def pagerank(self) -> DataFrame:
        return L.pagerank_scan(self.pagerank_lines)


class FeatureWorkload:
    """Intermediate tables of the feature pipeline, each computed once."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 vocab_size: int = T.VOCAB_SIZE, model: T.TextModel | None = None,
                 tables: CrawlTables | None = None):
        self.spark = spark
        self.tables = tables or CrawlTables(spark, tables_dir)
        self.vocab_size = vocab_size
        self._model = model
        self._shared = False

    # --- crawl -----------------------------------------------------------------
    @cached_property
    def qualifying(self) -> DataFrame:
        """Records with a collection id that pass the size guard."""
        return C.qualifying_records(self.tables.crawl_records, self.tables.doc_ids)

    @cached_property
    def extracted(self) -> DataFrame:
        """Text of every qualifying record, failures included (``error`` set)."""
        return html_extract(self.qualifying, keep=("warc_date",))

    def share_text(self) -> None:
        """Store the extracted text, for jobs that fit a model and score documents
        with it.  Call it before either; under a given model there is one use only."""
        if self._model is None and not self._shared and "listed_docs" not in self.__dict__:
            self._shared = True
            self.extracted = materialize(self.extracted)

    @property
    def docs(self) -> DataFrame:
        """Text of every qualifying record whose extraction succeeded."""
        return drop_failed_records(self.extracted)

    @property
    def tokens(self) -> DataFrame:
        """(record_id, doc_id, field, tokens) for every qualifying record."""
        return T.field_tokens(self.docs)

    # --- model -----------------------------------------------------------------
    @cached_property
    def model(self) -> T.TextModel:
        if self._model is not None:
            return self._model
        return T.fit_text_model(self.tokens, self.vocab_size)

    # --- listed documents ------------------------------------------------------
    @cached_property
    def listed_docs(self) -> DataFrame:
        """Current record of each listed document: doc_id, record_id, url, title,
        content."""
        # Without stored text, only the listed records' payloads are read and extracted.
        docs = self.docs if self._shared else drop_failed_records(html_extract(
            C.listed_records(self.qualifying, self.tables.doc_ids), keep=("warc_date",)))
        listed = C.listed_records(docs.withColumnRenamed("doc_id", "trec_id"), self.tables.doc_ids)
        current = C.current_records(listed, key="trec_id",
                                    columns=["record_id", "warc_date", "url", "title", "content"])
        return materialize(current.withColumnRenamed("trec_id", "doc_id")
                           .select("doc_id", "record_id", "url", "title", "content"), durable=False)

    @cached_property
    def listed_tokens(self) -> DataFrame:
        return T.field_tokens(self.listed_docs, keep=("doc_id",))

    @cached_property
    def listed_features(self) -> DataFrame:
        """doc_id, url, title, content_length, title_length of listed documents."""
        lengths = self.listed_docs.select(
            "doc_id", "url", "title",
            F.size(T.tokenize_col("content")).alias("content_length"),
            F.size(T.tokenize_col("title")).alias("title_length"))
        return lengths

    @cached_property
    def listed_pagerank(self) -> DataFrame:
        return self.tables.pagerank.join(self.tables.doc_ids, "doc_id", "left_semi")

    @cached_property
    def doc_features(self) -> DataFrame:
        """Listed documents joined with their PageRank lines."""
        return materialize(S.pagerank_join(self.listed_features, self.listed_pagerank)
                           .select("doc_id", "url", "title", "content_length", "title_length",
                                   "pagerank"), durable=False)

    @cached_property
    def postings(self) -> DataFrame:
        """Vocabulary term counts of every listed document."""
        self.share_text()
        return V.postings(self.listed_tokens, self.model)

    # --- queries and pairs -----------------------------------------------------
    @cached_property
    def query_vectors(self) -> DataFrame:
        return materialize(S.query_vectors(self.tables.topics, self.model), durable=False)

    @cached_property
    def pairs(self) -> DataFrame:
        self.share_text()
        return S.judged_pairs(self.tables.judgments, self.tables.topics,
                              self.doc_features.select("doc_id"))

    @cached_property
    def query_postings(self) -> DataFrame:
        """Postings of listed documents restricted to query terms."""
        self.share_text()
        return V.postings(self.listed_tokens, self.model,
                          terms=self.query_vectors.select("field", "term"))

    @cached_property
    def crawl_scores(self) -> DataFrame:
        """Content BM25 of every topic with every crawled document's current record.

        Output: query_id, doc_id, score; only pairs with a score above 0.  The
        current records are found from narrow columns, and of the text only
        the counts of query terms are shuffled.
        """
        self.share_text()
        current = C.current_records(self.qualifying.select("trec_id", "record_id", "warc_date"),
                                    columns=["record_id", "warc_date"])
        # Each row is counted on its own first, so that copies of a record do not add up.
        rows = self.docs.select(F.struct("doc_id", "record_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"),
                                "content")
        queries = self.query_vectors.filter(F.col("field") == "content")
        found = V.postings(T.field_tokens(rows, fields=("content",), keep=("doc_id",)), self.model,
                           terms=queries.select("field", "term"))
        found = (found.select("doc_id.doc_id", "doc_id.record_id", "field", "term", "tf", "dl").distinct()
                 .join(current.select(F.col("trec_id").alias("doc_id"), "record_id"), ["doc_id", "record_id"], "left_semi"))
        matched = found.join(broadcast_if_small(queries), ["field", "term"])
        scores = S.pair_scores(matched, self.model.field_stats, fields=("content",))
        return scores.filter("content_bm25 > 0").select("query_id", "doc_id", F.col("content_bm25").alias("score"))

    @cached_property
    def matched(self) -> DataFrame:
        return S.matched_terms(self.pairs, self.query_vectors, self.query_postings)

    @cached_property
    def pair_scores(self) -> DataFrame:
        return materialize(S.fill_scores(self.pairs, S.pair_scores(self.matched,
                                                                    self.model.field_stats)),
                           durable=False)

    @cached_property
    def idf_scores(self) -> DataFrame:
        return S.idf_scores(self.tables.topics, self.query_vectors)

    def ranking_features(self, log: bool = True) -> DataFrame:
        self.share_text()
        return S.ranking_features(self.tables.judgments, self.tables.topics, self.doc_features,
                                  self.pair_scores, self.idf_scores, log=log)
