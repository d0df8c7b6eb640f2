"""The operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``pages.parquet``, reads whole
tables, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import bpe
from rankforge.llm.chunks import remove_repeats
from rankforge.llm.decontaminate import contamination
from rankforge.llm.exact import exact_duplicates
from rankforge.llm.mixture import mix
from rankforge.llm.quality import neighbour_ratings, quality
from rankforge.llm.secrets import scan_secrets
from rankforge.llm.simhash import near_duplicates
from rankforge.llm.template import extract_main_text
from rankforge.llm.tokens import rank_file, token_counts
from rankforge.llm.toxicity import fit_toxicity, toxicity

TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines, from one encoding."""
    return token_counts(table(spark, folder, "documents"), rank_file())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and where those are kept."""
    return remove_repeats(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture at weights 5, 2 and 1 takes from each document."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside ten-word phrases of the benchmark items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.concat_ws(",", items)).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "items", "near_items")


def published_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, told apart by how many sources share them."""
    found = scan_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", sha256(F.col("base")).alias("base_sha256"), "spans",
                        "n_live", "n_copied", "repositories")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one of equal text that stays."""
    found = exact_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled ones outside the held-out third."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs.join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
                         .filter(~held_out(F.col("doc_id"))))
    scored = toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, judged by its text and by where it comes from."""
    return quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each page's site and directory by their other rated pages."""
    return neighbour_ratings(table(spark, folder, "site_pages"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (extract_main_text(table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the component of near copies it is in."""
    found = near_duplicates(table(spark, folder, "documents"), words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    found = bpe.encode(table(spark, folder, "documents"), bpe.tokenizer_file(), with_decoded=True)
    return found.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        sha256(F.col("decoded")).alias("decoded_sha256"))
