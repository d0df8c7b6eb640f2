"""Features of a document's address and of the links around it, and pages with a query's words marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.config import broadcast_if_small
from rankforge.functions.html import payload_text, strip_hidden
from rankforge.functions.marks import marked
from rankforge.functions.text import tokenize
from rankforge.functions.urls import host
from rankforge.operators.crawl import current_records, response_documents
from rankforge.operators.graph import host_edges

# The start of an anchor that has a target before its tag ends.
LINK = r"(?i)<a(?=\s(?:[^>]*\s)?href\s*=)"


def web_features(records: DataFrame) -> DataFrame:
    """One row per document, from its current fetch: doc_id, url_length and
    url_slashes (null without a url), n_links of the page, and n_linking_hosts,
    the other hosts that link to its host.

    Links are counted where a page is read, so no page is shuffled.
    """
    links = F.regexp_count(strip_hidden(payload_text(F.col("payload"))), F.lit(LINK)).cast("long")
    fetches = response_documents(records).select(
        F.col("trec_id").alias("doc_id"), "record_id", "warc_date", F.col("target_uri").alias("url"), links.alias("n_links"))
    current = (fetches.groupBy("doc_id")
               .agg(F.max_by(F.struct("url", "n_links"), F.struct("warc_date", "record_id")).alias("c"))
               .select("doc_id", "c.url", "c.n_links", host(F.col("c.url")).alias("host")))
    _, edges = host_edges(records)
    linking = edges.groupBy(F.col("dst").alias("host")).agg(F.count(F.lit(1)).alias("n_linking_hosts"))
    return current.join(broadcast_if_small(linking), "host", "left").select(
        "doc_id", F.length("url").cast("long").alias("url_length"),
        (F.length("url") - F.length(F.replace("url", F.lit("/"), F.lit("")))).cast("long").alias("url_slashes"),
        "n_links", F.coalesce("n_linking_hosts", F.lit(0).cast("long")).alias("n_linking_hosts"))


def highlighted_pages(records: DataFrame, topics: DataFrame, judgments: DataFrame, assets: DataFrame,
                      query_image_dir: str = "shots_query") -> DataFrame:
    """The pages to render for query-specific screenshots that ``assets`` lacks.

    One row per judged pair of a topic and a crawled document: query_id, doc_id,
    image_path, html (its current page with the topic's words in ``<mark>``
    elements) and n_marks.  Pages without any of the words stay as they are.
    Pairs are narrowed down first, so only the pages they need are shuffled.
    """
    pairs = (judgments.select("query_id", "doc_id").distinct()
             .withColumn("image_path", F.format_string(f"{query_image_dir}/%d-%s.png", "query_id", "doc_id"))
             .join(assets.select(F.col("path").alias("image_path")), "image_path", "left_anti")
             .join(topics.select("query_id", F.array_remove(F.array_distinct(tokenize(F.col("title"))), "").alias("words")), "query_id"))
    wanted = response_documents(records).join(pairs.select(F.col("doc_id").alias("trec_id")), "trec_id", "left_semi")
    pages = current_records(wanted, columns=["payload"]).select(F.col("trec_id").alias("doc_id"), payload_text(F.col("payload")).alias("page"))
    return (pairs.join(pages, "doc_id").withColumn("m", marked("page", "words"))
            .select("query_id", "doc_id", "image_path", "m.html", "m.n_marks"))
