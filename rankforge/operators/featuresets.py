"""Upkeep of a LETOR feature set: damaged lines, merging a delivery, comparing
two versions, and documents without a screenshot.

Entries are rows of ``letor_scan``; the last line of a (query, grade, document)
in (source, line_no) order counts on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.letor import line_fault
from rankforge.operators.letor import ENTRY_KEY
from rankforge.sources.letor import letor_scan


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Untouched lines that cannot be used, with the first test they fail."""
    return lines.select("source", "line_no", "line", line_fault(F.col("line")).alias("reason")).filter("reason is not null")


def sound_entries(lines: DataFrame) -> DataFrame:
    """Parsed lines, without those that ``damaged_lines`` lists."""
    return letor_scan(lines.filter(line_fault(F.col("line")).isNull()))


def _both(existing: DataFrame, received: DataFrame) -> DataFrame:
    return (existing.withColumn("_received", F.lit(False))
            .unionByName(received.withColumn("_received", F.lit(True))))


def merge_entries(existing: DataFrame, received: DataFrame) -> DataFrame:
    """One row per (query, grade, document) of either side, in one aggregation.
    A received entry replaces the whole vector of the existing one, so merging
    the same delivery again changes nothing."""
    last = F.max_by("features", F.struct("_received", "source", "line_no"))
    return _both(existing, received).groupBy(*ENTRY_KEY).agg(last.alias("features"))


def compare_entries(existing: DataFrame, received: DataFrame) -> DataFrame:
    """Per 0-based feature position, how its values differ between the entries
    that both sides have.

    Output: feature, n_common, n_changed, mean_change (received minus existing),
    max_change (absolute) and correlation, null when a side has one value only.
    """
    def last(side: Column) -> Column:
        return F.max_by("features", F.when(side, F.struct("source", "line_no")))
    entries = (_both(existing, received).groupBy(*ENTRY_KEY)
               .agg(last(~F.col("_received")).alias("old"), last(F.col("_received")).alias("new"))
               .filter("old is not null and new is not null"))
    cells = (entries.select(F.posexplode(F.arrays_zip("old", "new")).alias("feature", "_v"))
             .select("feature", "_v.old", "_v.new").filter("old is not null and new is not null"))
    change = F.col("new") - F.col("old")
    varies = (F.min("old") < F.max("old")) & (F.min("new") < F.max("new"))
    # corr() itself stops at a column with one value.
    correlation = F.try_divide(F.covar_pop("old", "new"), F.stddev_pop("old") * F.stddev_pop("new"))
    return cells.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_common"), F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
        F.avg(change).alias("mean_change"), F.max(F.abs(change)).alias("max_change"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))


def screenshot_backlog(entries: DataFrame, assets: DataFrame, documents: DataFrame,
                       image_dir: str = "shots") -> DataFrame:
    """Documents of ``entries`` whose screenshot is not in ``assets``, with the url
    that ``documents`` (doc_id, url) has for them and the queries that need them."""
    wanted = entries.groupBy("doc_id").agg(F.count_distinct("query_id").alias("n_queries"))
    missing = (wanted.withColumn("path", F.format_string(f"{image_dir}/%s.png", "doc_id"))
               .join(assets.select("path"), "path", "left_anti"))
    return missing.join(documents.select("doc_id", "url"), "doc_id", "left").select("doc_id", "url", "n_queries")
