"""Collection statistics per field: vocabulary, document frequency, IDF and
mean field length.

The fit reads each document once.  Every (document, field) row contributes
one entry per token (collection frequency), one per distinct token (document
frequency) and one summary entry with a null term (row count and total length),
and a single aggregation, partial on the map side, turns them into statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.config import materialize
from rankforge.functions.text import tokenize
from rankforge.operators.ranking import positions

FIELDS = ("content", "title")
VOCAB_SIZE = 262_144


def field_tokens(docs: DataFrame, fields: tuple[str, ...] = FIELDS,
                 keep: tuple[str, ...] = ("record_id", "doc_id")) -> DataFrame:
    """One row per (document, field): the kept columns, ``field`` and ``tokens``."""
    rows = F.array(*[F.struct(F.lit(f).alias("field"), tokenize(F.col(f)).alias("tokens"))
                     for f in fields])
    return docs.select(*keep, F.inline(rows))


def field_lengths(tokens: DataFrame, keep: tuple[str, ...] = ("record_id", "doc_id")) -> DataFrame:
    """Token count per document field, tokens outside any vocabulary included."""
    return tokens.select(*keep, "field", F.size("tokens").alias("length"))


def mean_lengths(tokens: DataFrame) -> DataFrame:
    """Per field ``n_docs``, its number of rows, and ``avg_length``, their mean token count."""
    return tokens.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("tokens")).alias("avg_length"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Per field and term: ``cf`` (occurrences) and ``df`` (rows containing it).

    Each row explodes once over its tokens, then its distinct tokens, then one
    null entry; the position tells which part an entry comes from, so a single
    aggregation yields both counts without any per-element lambda.  The row
    with a null term holds the field's number of rows in ``df`` and its total
    token count in ``cf``.
    """
    entries = F.concat("tokens", F.array_distinct("tokens"), F.array(F.lit(None).cast("string")))
    cells = tokens.select("field", F.size("tokens").alias("_n"),
                          F.posexplode(entries).alias("_pos", "term"))
    summary = F.col("term").isNull()
    occurrence = F.col("_pos") < F.col("_n")
    return cells.groupBy("field", "term").agg(
        F.sum(F.when(summary, F.col("_n")).when(occurrence, 1).otherwise(0)).cast("bigint").alias("cf"),
        F.sum(F.when(summary | ~occurrence, 1).otherwise(0)).cast("bigint").alias("df"))


def vocabulary_fit(counts: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms per field with their 0-based rank.

    Terms are ordered by ``cf`` descending, ties by term in code-point order.
    A histogram of ``cf`` values (one row per distinct frequency) gives, per
    field, the lowest frequency whose terms can still enter the vocabulary;
    only terms at or above it are ranked, by a range-partitioned numbering, so
    no task sorts the whole term table and a large group of equally frequent
    terms at the cut-off is spread over many tasks.
    """
    terms = counts.filter(F.col("term").isNotNull())
    hist = terms.groupBy("field", "cf").agg(F.count(F.lit(1)).alias("n_terms"))
    before = Window.partitionBy("field").orderBy(F.desc("cf")).rowsBetween(
        Window.unboundedPreceding, -1)
    cutoff = (hist.withColumn("start", F.coalesce(F.sum("n_terms").over(before), F.lit(0)))
              .filter(F.col("start") < vocab_size)
              .groupBy("field").agg(F.min("cf").alias("min_cf")))
    # One row per field.
    candidates = (terms.join(F.broadcast(cutoff), "field")
                  .filter(F.col("cf") >= F.col("min_cf")).drop("min_cf"))
    ranked = positions(candidates, [F.desc("cf"), F.asc("term")], groups=["field"], name="_pos")
    return (ranked.filter(F.col("_pos") <= vocab_size)
            .select("field", "term", (F.col("_pos") - 1).cast("int").alias("term_id"), "cf", "df"))


def field_stats_from_counts(counts: DataFrame) -> DataFrame:
    """``n_docs`` and ``avg_length`` per field from the summary rows."""
    return (counts.filter(F.col("term").isNull())
            .select("field", F.col("df").alias("n_docs"),
                    F.try_divide(F.col("cf").cast("double"), F.col("df")).alias("avg_length")))


def idf_fit(vocabulary: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Smoothed IDF ``ln((N + 1) / (df + 1))`` of every vocabulary term."""
    # One row per field.
    return (vocabulary.join(F.broadcast(field_stats.select("field", "n_docs")), "field")
            .withColumn("idf", F.log((F.col("n_docs") + 1.0) / (F.col("df") + 1.0)))
            .drop("n_docs"))


@dataclass
class TextModel:
    """Fitted statistics.

    ``term_stats``: field, term, term_id, cf, df, idf (one row per vocabulary
    term); ``field_stats``: field, n_docs, avg_length.
    """

    term_stats: DataFrame
    field_stats: DataFrame

    def table(self) -> DataFrame:
        """Both tables as one row per (field, term)."""
        return self.term_stats.join(F.broadcast(self.field_stats), "field").select(
            "field", "term", "term_id", "cf", "df", "idf", "n_docs", "avg_length")

    def vocabulary(self, field: str | None = None) -> DataFrame:
        vocab = self.term_stats.select("field", "term", "term_id", "idf")
        return vocab if field is None else vocab.filter(F.col("field") == field)

    def save(self, path: str) -> None:
        """Write both tables under ``path``, replacing an earlier model there."""
        base = path.rstrip("/")
        self.term_stats.write.mode("overwrite").parquet(f"{base}/term_stats")
        self.field_stats.write.mode("overwrite").parquet(f"{base}/field_stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        base = path.rstrip("/")
        return cls(spark.read.schema(TERM_STATS_SCHEMA).parquet(f"{base}/term_stats"),
                   spark.read.schema(FIELD_STATS_SCHEMA).parquet(f"{base}/field_stats"))


TERM_STATS_SCHEMA = "field string, term string, term_id int, cf bigint, df bigint, idf double"
FIELD_STATS_SCHEMA = "field string, n_docs bigint, avg_length double"


def fit_text_model(tokens: DataFrame, vocab_size: int = VOCAB_SIZE) -> TextModel:
    """Fit the text model on (document, field, tokens) rows of the whole crawl."""
    counts = materialize(term_counts(tokens))
    field_stats = materialize(field_stats_from_counts(counts), durable=False)
    term_stats = materialize(idf_fit(vocabulary_fit(counts, vocab_size), field_stats), durable=False)
    return TextModel(term_stats, field_stats)


def tokenize_col(name: str):
    """Tokens of a named text column."""
    return tokenize(F.col(name))
