"""Operators over parsed LETOR entries (query_id, doc_id, relevance, features).

Per-query work (norms, DCG) is done with grouped aggregations that combine
partially before the shuffle, then joined back to the rows through a
per-query table that is broadcast after a size check.  No operator buffers a
whole query in one task, so a query that holds a large share of the lines does
not skew the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.functions.letor import format_line
from rankforge.operators.ranking import positions, top_k

ENTRY_KEY = ["query_id", "relevance", "doc_id"]


def dedupe_entries(entries: DataFrame) -> DataFrame:
    """Feature index: for each (query, grade, document) the features of its last
    line in (source, line_no) order.  A document with two grades stays twice."""
    last = F.max_by("features", F.struct("source", "line_no"))
    return entries.groupBy(*ENTRY_KEY).agg(last.alias("features"))


def distinct_queries(entries: DataFrame) -> DataFrame:
    return entries.select("query_id").distinct()


def query_norms(entries: DataFrame) -> DataFrame:
    """Per query, the L2 norm of each feature position, as an array by position."""
    cells = entries.select("query_id", F.posexplode("features").alias("j", "v"))
    norms = cells.groupBy("query_id", "j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    # One array per query, as long as the widest line.
    return (norms.groupBy("query_id")
            .agg(F.array_sort(F.collect_list(F.struct("j", "norm"))).alias("_n"))
            .select("query_id", F.col("_n.norm").alias("norms")))


def normalize_per_query(entries: DataFrame) -> DataFrame:
    """Divide each feature column by its L2 norm within the query (all lines of
    the query count, repeated ones too); a column whose norm is 0 stays 0."""
    norms = broadcast_if_small(query_norms(entries))
    scaled = F.transform("features", lambda v, i: F.when(F.get(F.col("norms"), i) == 0, F.lit(0.0))
                         .otherwise(v / F.get(F.col("norms"), i)))
    cols = [c for c in entries.columns if c != "features"]
    return entries.join(norms, "query_id").select(*cols, scaled.alias("features"))


def letor_lines(entries: DataFrame, width: int | None = None) -> DataFrame:
    """LETOR text of each entry (0-based indexes, ten decimals); ``width`` is
    the feature count when every entry has the same known count."""
    return entries.withColumn("line", format_line(F.col("relevance"), F.col("query_id"),
                                                  F.col("features"), F.col("doc_id"), width))


# --- folds ----------------------------------------------------------------------

def assign_chunks(query_ids: DataFrame, k: int = 5, seed: int = 42,
                  remainder: str = "drop") -> DataFrame:
    """Shuffle distinct queries into ``k`` equal chunks; a query is never split.

    The shuffle orders queries by ``md5("<seed>:<query_id>")``, so it depends on
    the seed and the ids only.  With ``n`` queries each chunk gets
    ``floor(n / k)`` of them; with ``remainder="drop"`` the last ``n mod k``
    queries get no chunk, with ``"spread"`` chunk sizes differ by at most one.
    """
    if k < 3:
        raise ValueError("need at least three chunks: train, test and vali")
    q = query_ids.select("query_id").distinct().withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("query_id").cast("string"))))
    n = q.count()
    if n < k:
        raise ValueError(f"{n} queries cannot fill {k} chunks")
    ranked = positions(q, [F.col("_h"), F.col("query_id")], name="_p")
    if remainder == "spread":
        chunk = (F.floor((F.col("_p") - 1) * k / F.lit(n)) + 1).cast("int")
        return ranked.select("query_id", chunk.alias("chunk"))
    size = n // k
    return (ranked.filter(F.col("_p") <= k * size)
            .select("query_id", (F.floor((F.col("_p") - 1) / size) + 1).cast("int").alias("chunk")))


def rotate_folds(chunks: DataFrame, k: int = 5) -> DataFrame:
    """Fold ``f`` trains on ``k - 2`` chunks, tests on one and validates on one;
    the chunk roles rotate right by one from fold to fold."""
    r = F.pmod(F.col("chunk") + F.col("fold") - 2, F.lit(k))
    split = F.when(r < k - 2, "train").when(r == k - 2, "test").otherwise("vali")
    return (chunks.select("query_id", "chunk", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
            .select(F.col("fold").cast("int").alias("fold"), "query_id", "chunk", split.alias("split")))


# --- feature store lookups --------------------------------------------------------

def pair_lookup(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Entries whose (query, grade, document) is one of ``keys``."""
    return entries.join(keys.select(*ENTRY_KEY).distinct(), ENTRY_KEY, "left_semi")


def query_documents(entries: DataFrame, query_ids: DataFrame) -> DataFrame:
    queries = broadcast_if_small(query_ids.select("query_id").distinct())
    return entries.join(queries, "query_id", "left_semi").select(*ENTRY_KEY)


def image_paths(entries: DataFrame, image_dir: str = "shots",
                query_image_dir: str = "shots_query") -> DataFrame:
    """Document-level and query-specific screenshot paths of each entry."""
    return entries.withColumn("image_path", F.format_string(f"{image_dir}/%s.png", "doc_id")) \
        .withColumn("query_image_path",
                    F.format_string(f"{query_image_dir}/%d-%s.png", "query_id", "doc_id"))


def _path_set(*tables: DataFrame) -> DataFrame:
    paths = tables[0].select("path")
    for t in tables[1:]:
        paths = paths.unionByName(t.select("path"))
    return paths.distinct()


def image_filter(entries: DataFrame, assets: DataFrame, image_dir: str = "shots",
                 query_image_dir: str = "shots_query", query_specific: bool = False) -> DataFrame:
    """Entries whose screenshot exists in ``assets`` (a file listing or a cache
    manifest), with that path.  Paths match exactly, case included."""
    path = (F.format_string(f"{query_image_dir}/%d-%s.png", "query_id", "doc_id") if query_specific
            else F.format_string(f"{image_dir}/%s.png", "doc_id"))
    with_path = entries.withColumn("image_path", path)
    kept = with_path.join(_path_set(assets).withColumnRenamed("path", "image_path"),
                          "image_path", "left_semi")
    return kept.select(*entries.columns, "image_path")


def saliency_join(entries: DataFrame, *sources: DataFrame, saliency_dir: str = "saliency") -> DataFrame:
    """Attach ``saliency/<doc>.png`` when that path is in any of ``sources``
    (cache manifest or file listing), else null; never drops an entry."""
    path = F.format_string(f"{saliency_dir}/%s.png", "doc_id")
    known = _path_set(*sources).withColumnRenamed("path", "_s").withColumn("_hit", F.lit(True))
    return (entries.withColumn("_s", path).join(known, "_s", "left")
            .withColumn("saliency_path", F.when(F.col("_hit"), F.col("_s")))
            .drop("_s", "_hit"))


def all_entries(entries: DataFrame, image_assets: DataFrame | None = None,
                saliency_sources: tuple[DataFrame, ...] = (), image_dir: str = "shots",
                query_image_dir: str = "shots_query", saliency_dir: str = "saliency",
                query_specific: bool = False, only_with_image: bool = False) -> DataFrame:
    """Training view of a feature index: query, grade, document, features,
    screenshot path and saliency path.

    The screenshot is document-level or query-specific.  With
    ``only_with_image``, entries whose screenshot is not in ``image_assets``
    (a file listing or a cache manifest) are dropped.  The saliency path is
    set when the map is in any of ``saliency_sources`` and null otherwise; it
    never drops an entry.
    """
    if only_with_image:
        if image_assets is None:
            raise ValueError("only_with_image needs a file listing or cache manifest")
        view = image_filter(entries, image_assets, image_dir, query_image_dir, query_specific)
    else:
        path = (F.format_string(f"{query_image_dir}/%d-%s.png", "query_id", "doc_id") if query_specific
                else F.format_string(f"{image_dir}/%s.png", "doc_id"))
        view = entries.withColumn("image_path", path)
    if saliency_sources:
        view = saliency_join(view, *saliency_sources, saliency_dir=saliency_dir)
    else:
        view = view.withColumn("saliency_path", F.lit(None).cast("string"))
    return view.select(*ENTRY_KEY, "features", "image_path", "saliency_path")


def asset_coverage(entries: DataFrame, files: DataFrame, manifest: DataFrame,
                   image_dir: str = "shots", query_image_dir: str = "shots_query",
                   saliency_dir: str = "saliency") -> DataFrame:
    """Per query: entries, and how many have a screenshot on disk, a
    query-specific screenshot on disk, a cached screenshot and a saliency map."""
    on_disk = _path_set(files)
    cached = _path_set(manifest)
    either = _path_set(files, manifest)

    def flag(df, path_col, paths, name):
        hits = paths.withColumnRenamed("path", path_col).withColumn(name, F.lit(1))
        return df.join(hits, path_col, "left")

    e = image_paths(entries, image_dir, query_image_dir).withColumn(
        "_sal", F.format_string(f"{saliency_dir}/%s.png", "doc_id"))
    e = flag(e, "image_path", on_disk, "_img")
    e = flag(e, "query_image_path", on_disk, "_qimg")
    cached_hits = cached.withColumnRenamed("path", "image_path").withColumn("_cimg", F.lit(1))
    e = e.join(cached_hits, "image_path", "left")
    e = flag(e, "_sal", either, "_salh")
    return e.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count("_img").alias("n_image"),
        F.count("_qimg").alias("n_query_image"),
        F.count("_cimg").alias("n_cached_image"),
        F.count("_salh").alias("n_saliency"))


# --- rankings and quality ------------------------------------------------------------

def rank_by_relevance(entries: DataFrame) -> DataFrame:
    """Each query's entries by descending grade, ties by document id."""
    ranked = positions(entries.select(*ENTRY_KEY), [F.desc("relevance"), F.asc("doc_id")],
                       groups=["query_id"], name="rank")
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "relevance")


def rank_by_feature(entries: DataFrame, feature: int) -> DataFrame:
    """Each query's entries by descending value of one 0-based feature, ties by
    document id, then by descending grade."""
    scored = entries.select(*ENTRY_KEY, F.get("features", feature).alias("score"))
    ranked = positions(scored, [F.desc("score"), F.asc("doc_id"), F.desc("relevance")],
                       groups=["query_id"], name="rank")
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "relevance", "score")


def _dcg(ranked: DataFrame, group: list[str], name: str) -> DataFrame:
    gain = F.pow(F.lit(2.0), F.greatest(F.col("relevance"), F.lit(0))) - 1
    return ranked.groupBy(*group).agg(F.sum(gain / F.log2(F.col("rank") + 1)).alias(name))


def feature_ndcg(entries: DataFrame, k: int = 10) -> DataFrame:
    """NDCG at ``k`` of every (query, feature position) when the query's entries
    are ordered by that feature (descending, ties by document id then by
    descending grade); null when the ideal DCG is 0."""
    cells = entries.select(*ENTRY_KEY, F.posexplode("features").alias("feature", "value"))
    by_feature = top_k(cells, ["query_id", "feature"],
                       [F.desc("value"), F.asc("doc_id"), F.desc("relevance")], k)
    ideal = top_k(entries.select(*ENTRY_KEY), ["query_id"], [F.desc("relevance"), F.asc("doc_id")], k)
    dcg = _dcg(by_feature, ["query_id", "feature"], "dcg")
    idcg = _dcg(ideal, ["query_id"], "idcg")
    return (dcg.join(broadcast_if_small(idcg), "query_id")
            .select("query_id", F.col("feature").cast("int"),
                    F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).alias("ndcg")))
