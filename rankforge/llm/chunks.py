"""Substring deduplication with content-defined chunks.

A gear hash rolls over the bytes of each text and cuts wherever five of its
bits are zero, every 32 bytes on average.  The cut depends on the last 16 bytes
alone, so a passage is cut alike wherever it stands, and text inserted before
it shifts nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import saved

GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, np.uint32)
CUT_BITS = np.uint32(0b11111 << 11)  # bit k of the hash depends on the last k + 1 bytes


def cuts(data: np.ndarray) -> np.ndarray:
    """End offsets of the chunks of ``data``, the bytes of a UTF-8 text."""
    gear = GEAR[data]
    for shift in (1, 2, 4, 8):  # each step doubles the number of bytes in the hash
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    ends = np.flatnonzero((gear & CUT_BITS) == 0) + 1
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # never cut inside a character
    return np.unique(np.append(starts[np.searchsorted(starts, ends)], len(data)))


def window_table(docs: DataFrame, min_bytes: int) -> DataFrame:
    """One row per window of ``docs`` (doc_id, text): doc_id, ``version`` (a hash
    of id and text), start and end in bytes, and the window's digest.

    A window starts with each chunk and takes as many as give ``min_bytes``.
    """
    def chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns: list[tuple] = []
            for row, text in enumerate(batch["text"]):
                if text:
                    data = text.encode()
                    ends = cuts(np.frombuffer(data, np.uint8))
                    starts = np.append(0, ends[:-1])
                    last = np.searchsorted(ends, starts + min_bytes)
                    starts, ends = starts[last < len(ends)], ends[last[last < len(ends)]]
                    digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                    columns.append((np.full(len(ends), row), starts, ends, np.array(digests, np.uint64).view(np.int64)))
            if columns:
                row, start, end, digest = map(np.concatenate, zip(*columns, strict=True))
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[row], "version": batch["version"].to_numpy()[row],
                                    "start": start, "end": end, "digest": digest})
    return (docs.filter("doc_id is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("version"), "text")
            .mapInPandas(chunked, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, "
                                  "start int, end int, digest long"))


def repeated_spans(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Passages of ``docs`` that a document with a smaller id holds too.

    Single chunks are so short that many occur somewhere else by chance, so
    windows of chunks with at least ``min_bytes`` bytes are compared.  The
    smallest doc_id keeps a window; in the others it is a span to remove.  Per
    document with spans: doc_id, version, ``spans`` (start and end in bytes)
    and ``first_ids``, the documents that keep the passages.
    """
    chunks = saved(window_table(docs, min_bytes))
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .filter("first_id < last_id").drop("last_id"))
    found = (chunks.join(shared, "digest").filter("doc_id > first_id").groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end", "first_id"))).alias("found")))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = [_runs(found) for found in batch.pop("found")]
            batch = batch.assign(spans=[spans for spans, _ in merged], first_ids=[ids for _, ids in merged])
            yield batch[batch["spans"].map(len) > 0]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInPandas(runs, f"doc_id {id_type}, version long, spans array<struct<start:int,end:int>>, "
                                   f"first_ids array<{id_type}>")


def _runs(windows: list[dict]) -> tuple[list[dict], list]:
    """Join windows that touch or overlap."""
    runs: list[dict] = []
    for window in windows:
        if not runs or runs[-1]["end"] < window["start"]:
            runs.append({"start": window["start"], "end": window["end"], "ids": set()})
        runs[-1]["end"] = max(runs[-1]["end"], window["end"])
        runs[-1]["ids"].add(window["first_id"])
    return ([{"start": r["start"], "end": r["end"]} for r in runs], sorted(set().union(*(r["ids"] for r in runs))))


def remove_repeats(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """``docs`` (doc_id, text) with every passage left in one document only.

    Returns doc_id, the remaining text, removed_bytes, spans and first_ids (see
    ``repeated_spans``; empty lists where nothing repeats).  Null and empty
    texts come back as they are, and so do rows without an id.  Rows equal in
    id and text count as one document: all of them keep or lose a passage.
    """
    @F.pandas_udf("string")
    def cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def left(text, found):
            data, bounds = text.encode(), [0, *(x for span in found for x in (span["start"], span["end"])), None]
            return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()
        return pd.Series([left(*row) for row in zip(texts, spans, strict=True)], dtype=object)

    spans = saved(repeated_spans(docs, min_bytes)).withColumnRenamed("doc_id", "_id").withColumnRenamed("version", "_version")
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    joined = rows.join(spans, (F.col("doc_id") == F.col("_id")) & (F.col("_row") == F.col("_version")), "left")
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return joined.select(
        "doc_id", F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(cut_out(F.coalesce("text", F.lit("")), F.coalesce("spans", F.array()))).alias("text"),
        F.coalesce(removed, F.lit(0)).alias("removed_bytes"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("first_ids", F.array()).alias("first_ids"))
