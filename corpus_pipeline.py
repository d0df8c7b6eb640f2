"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents
the one before kept; ``run`` writes every stage's result as Parquet and reads
it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.llm.decontaminate import drop_contaminated
from rankforge.llm.exact import drop_exact_duplicates
from rankforge.llm.mixture import take_mixture
from rankforge.llm.queries import TOXIC_FROM, table
from rankforge.llm.shared import ROW_KEY, placed, saved
from rankforge.llm.simhash import drop_near_duplicates
from rankforge.llm.toxicity import fit_toxicity, toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic under a model of the labelled ones."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.join(labels, "doc_id"))
    return toxicity(docs, model, "_toxicity").filter(f"_toxicity < {TOXIC_FROM}").select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(placed(docs)).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts whose SimHashes are linked."""
    return drop_near_duplicates(placed(docs), words=3).select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    return drop_contaminated(placed(docs), table(spark, folder, "benchmark"), least_words=10).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources at their weights; ``copies`` says how often each document is used."""
    return take_mixture(placed(docs)).drop(ROW_KEY)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
