"""Text extraction from crawl records (see ``functions.html`` for the rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rankforge.config import spread
from rankforge.functions import html as H


def html_extract(records: DataFrame, keep: tuple[str, ...] = (), complete: bool = False) -> DataFrame:
    """Turn crawl records into documents.

    Output: ``record_id``, ``doc_id`` (the collection id), ``url``, ``title``,
    ``content`` and ``error``, plus the record columns named in ``keep``.
    ``error`` is null when extraction succeeded.  A record without payload
    bytes, or whose text cannot be decoded, gets a reason instead, so callers
    can count and skip failures without stopping the job.  Only the columns
    needed here are read from the records.

    ``complete`` extracts the complete payload: the HTTP header, a line break
    and the body, as some models and published features were made.
    """
    header = ("http_header",) if complete else ()
    records = spread(records.select(*dict.fromkeys(["record_id", "trec_id", "target_uri", "payload", *header, *keep])))
    body = F.col("payload")
    if complete:
        head = F.concat(F.col("http_header"), F.lit("\r\n")).cast("binary")
        body = F.when(F.col("http_header").isNull(), body).otherwise(F.concat(head, body))
    visible = H.strip_hidden(H.payload_text(body))
    stripped = records.select(
        "record_id",
        F.col("trec_id").alias("doc_id"),
        F.col("target_uri").alias("url"),
        *keep,
        H.strip_tags(H.first_title_markup(visible)).alias("_title"),
        H.strip_tags(visible).alias("_content"),
        F.col("payload").isNull().alias("_missing"),
    )
    decoded = stripped.select(
        "record_id", "doc_id", "url", *keep, "_missing",
        H.decode_character_references(F.col("_title")).alias("_title"),
        H.decode_character_references(F.col("_content")).alias("_content"),
    )
    error = F.when(F.col("_missing"), F.lit("missing payload")).otherwise(
        F.coalesce(F.col("_content.error"), F.col("_title.error")))

    def text(name: str):
        return F.when(error.isNull(), F.coalesce(H.collapse_space(F.col(name)), F.lit("")))
    return decoded.select("record_id", "doc_id", "url", *keep, text("_title.text").alias("title"),
                          text("_content.text").alias("content"), error.alias("error"))


def counted(docs: DataFrame) -> tuple[DataFrame, Observation]:
    """``docs`` with a count of its rows (``n_records``) and of those whose
    extraction failed (``n_failed``).

    The counts are taken while the next job reads the rows, at no extra pass;
    the observation's ``get`` returns them once that job is done.
    """
    counts = Observation()
    return docs.observe(counts, F.count(F.lit(1)).alias("n_records"), F.count("error").alias("n_failed")), counts


def drop_failed_records(docs: DataFrame) -> DataFrame:
    """Documents whose extraction succeeded."""
    return docs.filter(F.col("error").isNull())


def failed_records(docs: DataFrame) -> DataFrame:
    """Documents whose extraction failed, with the reason."""
    return docs.filter(F.col("error").isNotNull())
