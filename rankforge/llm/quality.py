"""Document quality with a hierarchical empirical Bayes prior per site."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import lower_ascii, saved

WORD_BUCKETS = 1 << 16


def features(text: Column) -> dict[str, Column]:
    """Numbers about the look of a text, each between 0 and about 10."""
    size = F.greatest(F.length(text), F.lit(1))
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    return {
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "word_length": F.least(size / words, F.lit(30)) / 10,
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "length": F.log1p(F.length(text)) / 3,
    }


def logit(p: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, mean: float, total: str = "good", rows: str = "n") -> float:
    """How many documents the prior of a level is worth, by the method of moments.

    The variance of group means beyond what their sizes explain is what really
    differs between groups; the less there is, the stronger the prior.
    """
    share = F.col(total) / F.col(rows)
    spread, sizes, squares, count = groups.agg(
        F.sum(F.col(rows) * (share - mean) ** 2), F.sum(rows), F.sum(F.col(rows) ** 2), F.count(F.lit(1))).first()
    within = mean * (1 - mean)
    if not count or count < 2 or within <= 0:
        return 1e6
    between = (spread - (count - 1) * within) / max(sizes - squares / sizes, 1e-9)
    return min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6


def fit_evidence(labelled: DataFrame):
    """A classifier of ``labelled`` (text, label) by its words and its look, or
    None unless both labels occur.

    Texts become vectors where they are read.  Only the vectors, of a bounded
    sample, are sorted into one partition, so that the same rows give the same
    model however they were stored.
    """
    words = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS, binary=True)
    both = VectorAssembler(inputCols=["counts", *features(F.col("text"))], outputCol="features")
    vectors = both.transform(words.transform(_described(labelled))).select(
        F.sha2(F.col("text").cast("binary"), 256).alias("key"), "label", "features")
    sample = saved(vectors.repartition(1).sortWithinPartitions("key", "label"))
    if sample.select("label").distinct().count() < 2:
        return None
    return PipelineModel([words, both, LogisticRegression(regParam=0.01, maxIter=50).fit(sample.coalesce(1))])


def _described(rows: DataFrame) -> DataFrame:
    """Add the words and the look of ``text``."""
    return rows.withColumns({"words": F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), **features(F.col("text"))})


def quality(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang",
            max_rows: int = 10_000) -> DataFrame:
    """Probability that each row of ``docs`` is worth training on.

    ``labels`` (doc_id, quality 0/1) rates some documents.  A classifier of
    words and look, fitted on about ``max_rows`` of them picked by a hash of
    their id, gives each document its own evidence.  All ratings together give
    the shares of good documents per site and per path of a site: a sparse path
    shrinks toward its site, a sparse site toward the corpus, by as much as the
    ratings themselves suggest.  A document's score moves its own evidence by
    how far its path differs from the corpus.

    Per row: doc_id, document_score, site_score, path_score, score and kept
    (score >= 0.5).  Null texts count as empty, null sites and paths as groups
    of their own.  Repeated rows are each scored; other columns are ignored.
    Without labels of both classes every document scores the same.
    """
    labels = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    buckets = 1 << 30
    bound = int(buckets * min(1.0, max_rows / max(labels.count(), 1)))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(buckets)) < bound)
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    # The chosen labels are about max_rows narrow rows; texts never move for them.
    model = fit_evidence(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select("text", "label"))

    places = [F.coalesce(F.col(site), F.lit("")).alias("site"), F.coalesce(F.col(path), F.lit("")).alias("path")]
    rated = docs.select("doc_id", *places).join(labels, "doc_id")
    paths = saved(rated.groupBy("site", "path").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")))
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    mean = good / n if n else 0.5
    sites = paths.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    site_prior = _strength(sites, mean, "site_good", "site_n")
    path_prior = _strength(paths, mean)
    sites = sites.withColumn("site_score", (F.col("site_good") + site_prior * mean) / (F.col("site_n") + site_prior))
    paths = paths.join(sites, "site").withColumn(
        "path_score", (F.col("good") + path_prior * F.col("site_score")) / (F.col("n") + path_prior)).select("site", "path", "path_score")

    rows = docs.select("doc_id", *places, text)
    if model is None:
        rows = rows.withColumn("document_score", F.lit(0.5))
    else:
        rows = model.transform(_described(rows)).withColumn("document_score", vector_to_array("probability")[1])
    site_score = F.coalesce("site_score", F.lit(mean))
    path_score = F.coalesce("path_score", site_score)  # nothing of the path, or the site, was rated
    moved = logit(F.col("document_score")) + logit(F.col("path_score")) - logit(F.lit(mean))
    return (rows.select("doc_id", "site", "path", "document_score")
            .join(sites.select("site", "site_score"), "site", "left").join(paths, ["site", "path"], "left")
            .select("doc_id", "document_score", site_score.alias("site_score"), path_score.alias("path_score"))
            .withColumn("score", 1 / (1 + F.exp(-moved))).withColumn("kept", F.col("score") >= 0.5))


def place(url: Column) -> tuple[Column, Column]:
    """Site (A-Z lower-cased, without port) and first directory of an address, each
    ``""`` when it has none."""
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (lower_ascii(F.regexp_extract(after, r"\A[^/?#:]*", 0)),
            F.regexp_extract(after, r"\A[^/?#]*/([^/?#]*)/", 1))


def neighbour_ratings(pages: DataFrame) -> DataFrame:
    """Each page's site and directory as the ratings of their other pages show them.

    ``pages`` has page_id, url and quality (null: not rated).  Output: page_id,
    quality, site, directory, n_site, site_prior, n_directory, directory_prior;
    a prior is the mean rating, null without ratings.  A page's own rating is
    taken out of its sums, so no page needs to be compared with another.
    Repeated rows count each time; a null url has neither site nor directory.
    """
    site, directory = place(F.coalesce(F.col("url"), F.lit("")))
    rows = pages.select("page_id", "quality", site.alias("site"), directory.alias("directory"))
    directories = rows.groupBy("site", "directory").agg(
        F.count("quality").alias("directory_n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("directory_sum"))
    sites = directories.groupBy("site").agg(F.sum("directory_n").alias("site_n"), F.sum("directory_sum").alias("site_sum"))
    own = F.coalesce(F.col("quality"), F.lit(0))

    def others(level: str) -> list[Column]:
        n = F.col(f"{level}_n") - F.col("quality").isNotNull().cast("long")
        return [n.alias(f"n_{level}"), F.try_divide((F.col(f"{level}_sum") - own).cast("double"), n.cast("double")).alias(f"{level}_prior")]
    return rows.join(directories.join(sites, "site"), ["site", "directory"]).select(
        "page_id", "quality", "site", "directory", *others("site"), *others("directory"))
