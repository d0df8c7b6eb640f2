"""Jobs over LETOR feature files: parsing, validation, normalization, folds,
feature-store views and single-feature rankings.

Every function reads the tables folder ``tables_dir`` (``letor_lines`` and,
where needed, ``topics``, ``judgments``, ``asset_files`` and
``asset_manifest``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.operators import featuresets as D
from rankforge.operators import letor as E
from rankforge.operators.documents import document_fetches, document_index
from rankforge.plans.workload import CrawlTables
from rankforge.sources.letor import letor_lines_by_query as key_lines
from rankforge.sources.letor import letor_scan as parse_lines
from rankforge.sources.letor import read_letor_files
from rankforge.sources.lists import existing_files

FOLDS = 5
SEED = 42
RANKED_FEATURE = 10


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(CrawlTables(spark, tables_dir).letor_lines)


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dedupe_entries(_entries(spark, tables_dir))


def letor_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed LETOR lines."""
    return _entries(spark, tables_dir)


def letor_lines_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untouched LETOR lines keyed by query."""
    return key_lines(CrawlTables(spark, tables_dir).letor_lines)


def dedupe_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature index: the last line of each (query, grade, document)."""
    return _index(spark, tables_dir)


def distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.distinct_queries(_entries(spark, tables_dir))


def pair_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors of judged (query, grade, document) keys."""
    return E.pair_lookup(_index(spark, tables_dir), CrawlTables(spark, tables_dir).judgments)


def query_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged documents and grades of each topic query."""
    return E.query_documents(_index(spark, tables_dir), CrawlTables(spark, tables_dir).topics)


def image_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.image_paths(_index(spark, tables_dir)).drop("features")


def image_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose query-specific screenshot is on disk."""
    t = CrawlTables(spark, tables_dir)
    return E.image_filter(_index(spark, tables_dir), t.asset_files, query_specific=True).drop("features")


def cached_image_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose document screenshot is in the asset cache."""
    t = CrawlTables(spark, tables_dir)
    return E.image_filter(_index(spark, tables_dir), t.asset_manifest).drop("features")


def saliency_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrawlTables(spark, tables_dir)
    return E.saliency_join(_index(spark, tables_dir), t.asset_manifest, t.asset_files).drop("features")


def feature_store_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training view: entries with screenshot path and, when known, saliency path."""
    t = CrawlTables(spark, tables_dir)
    return E.all_entries(_index(spark, tables_dir), saliency_sources=(t.asset_manifest, t.asset_files))


def feature_store(spark: SparkSession, letor_path: str, asset_dir: str) -> DataFrame:
    """Training view of LETOR text files: the entries whose query-specific
    screenshot lies in ``asset_dir``, with its path and, if present, the saliency
    map's path, both relative to that folder.

    Only the paths of the entries are looked up; no file is opened or listed.
    """
    entries = E.dedupe_entries(parse_lines(read_letor_files(spark, letor_path)))
    paths = E.image_paths(entries).select(F.explode(F.array(
        F.col("query_image_path"), F.format_string("saliency/%s.png", "doc_id"))).alias("path"))
    files = existing_files(paths, asset_dir)
    return E.all_entries(entries, image_assets=files, saliency_sources=(files,), query_specific=True, only_with_image=True)


def asset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CrawlTables(spark, tables_dir)
    return E.asset_coverage(_index(spark, tables_dir), t.asset_files, t.asset_manifest)


def rank_by_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rank_by_relevance(_index(spark, tables_dir))


def rank_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rank_by_feature(_index(spark, tables_dir), RANKED_FEATURE)


def feature_ndcg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.feature_ndcg(_index(spark, tables_dir))


def normalize_letor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its features divided by the query's column norms."""
    return E.normalize_per_query(_entries(spark, tables_dir)).select(
        "source", "line_no", "query_id", "doc_id", "relevance", "features")


def assign_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.assign_chunks(_entries(spark, tables_dir), FOLDS, SEED)


def rotate_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rotate_folds(E.assign_chunks(_entries(spark, tables_dir), FOLDS, SEED), FOLDS)


def write_query_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each chunk S1..S5; queries without a chunk are absent."""
    lines = key_lines(CrawlTables(spark, tables_dir).letor_lines)
    chunks = broadcast_if_small(E.assign_chunks(lines, FOLDS, SEED))
    return lines.join(chunks, "query_id").select("chunk", "query_id", "source", "line_no", "line")


def create_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of an assigned query once per fold, with its split."""
    lines = key_lines(CrawlTables(spark, tables_dir).letor_lines)
    folds = broadcast_if_small(E.rotate_folds(E.assign_chunks(lines, FOLDS, SEED), FOLDS))
    return lines.join(folds, "query_id").select("fold", "split", "query_id", "source", "line_no", "line")


def letor_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LETOR file: counts, feature width, index base and repeated keys."""
    from rankforge.operators.validation import letor_file_report
    return letor_file_report(parse_lines(CrawlTables(spark, tables_dir).letor_lines, strict=False))


def qrels_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs judged more than once and whether their grades conflict."""
    from rankforge.operators.validation import repeated_judgments
    return repeated_judgments(CrawlTables(spark, tables_dir).judgments)


def letor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines that cannot be used, with the reason."""
    return D.damaged_lines(CrawlTables(spark, tables_dir).letor_received)


def feature_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature index after taking in the sound received lines."""
    return D.merge_entries(_entries(spark, tables_dir), D.sound_entries(CrawlTables(spark, tables_dir).letor_received))


def feature_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each feature differs between the existing and the received entries."""
    return D.compare_entries(_entries(spark, tables_dir), D.sound_entries(CrawlTables(spark, tables_dir).letor_received))


def screenshot_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the LETOR files that lack a screenshot, with the address to render."""
    t = CrawlTables(spark, tables_dir)
    return D.screenshot_backlog(_entries(spark, tables_dir), t.asset_files, document_index(document_fetches(t.crawl_records)))


def merge_letor_job(spark: SparkSession, letor_path: str, received_path: str, target_dir: str) -> DataFrame:
    """Merge received LETOR files into existing ones: ``entries`` holds the merged
    set as LETOR text, ``quarantine`` the damaged received lines with their reason."""
    from rankforge.sinks.text import write_letor, write_table
    received = read_letor_files(spark, received_path)
    write_table(D.damaged_lines(received), f"{target_dir}/quarantine")
    merged = D.merge_entries(parse_lines(read_letor_files(spark, letor_path)), D.sound_entries(received))
    write_letor(E.letor_lines(merged), f"{target_dir}/entries", order=["doc_id", "relevance"])
    return spark.read.parquet(f"{target_dir}/quarantine")


def normalize_letor_job(spark: SparkSession, letor_path: str, target_path: str) -> DataFrame:
    """Read LETOR files, normalize per query and write LETOR text."""
    from rankforge.sinks.text import write_letor
    from rankforge.sources.letor import read_letor_files
    normalized = E.normalize_per_query(parse_lines(read_letor_files(spark, letor_path)))
    write_letor(E.letor_lines(normalized), target_path, order=["source", "line_no"])
    return normalized


def create_folds_job(spark: SparkSession, letor_path: str, target_dir: str,
                     k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Split LETOR files by query into chunks ``S1..Sk`` and ``k`` rotated folds."""
    from rankforge.sinks.text import write_chunks, write_folds
    from rankforge.sources.letor import read_letor_files
    lines = key_lines(read_letor_files(spark, letor_path))
    chunks = E.assign_chunks(lines, k, seed)
    write_chunks(lines.join(broadcast_if_small(chunks), "query_id"), f"{target_dir}/chunks")
    folds = lines.join(broadcast_if_small(E.rotate_folds(chunks, k)), "query_id")
    write_folds(folds, f"{target_dir}/folds")
    return folds


