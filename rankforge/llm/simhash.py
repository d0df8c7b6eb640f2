"""SimHash near-duplicates, matched through codewords of the Golay code.

The binary Golay code [23, 12] is perfect: every 23-bit word lies within three
bits of exactly one codeword.  A word and its 23 one-bit neighbours decode to
one or six codewords, and two words at most two bits apart share at least one,
because some word lies within one bit of both.  A 64-bit fingerprint is cut
into three segments; of two differing bits at least one segment has none.  So
two fingerprints within two bits agree on one whole segment and on a codeword
of the next, and that pair is the key they meet under.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.components import connected_components
from rankforge.llm.shared import ROW_KEY, keyed, saved

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 2
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, repeats included."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        stop = min(count, start + BLOCK)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), seed)
                              for i in range(start, stop)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in ``carry`` and fingerprint of every row; a text without words has fingerprint 0."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words, seed) for t in texts], dtype="int64")
    return docs.select("doc_id", *carry, of_text("text").alias("fingerprint"))


@functools.cache
def _errors() -> np.ndarray:
    """The error pattern of at most three bits behind each of the 2,048 syndromes."""
    bits = [0, *(1 << i for i in range(23))]
    patterns = np.array(sorted({a | b | c for a in bits for b in bits for c in bits}), np.int64)
    table = np.zeros(2048, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    rest = words.copy()
    for shift in range(11, -1, -1):
        rest ^= ((rest >> (shift + 11)) & 1) * (GENERATOR << shift)
    return rest


def codewords(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word, the sorted indices of the codewords that it and its
    one-bit neighbours decode to; repeats are -1."""
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(23))], np.int64)
    found = np.sort((near ^ _errors()[_syndrome(near)]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        parts = [(prints >> start) & ((1 << width) - 1) for start, width in SEGMENTS]
        for i, part in enumerate(parts):
            found = codewords(parts[(i + 1) % len(parts)])
            row, column = np.nonzero(found >= 0)
            yield pd.DataFrame({"key": (i << 40) | (part[row] << 12) | found[row, column], "fingerprint": prints[row]})


def _midpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    flips = np.array([0, *(1 << i for i in range(64))], np.uint64).view(np.int64)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        yield pd.DataFrame({"midpoint": (prints[:, None] ^ flips).ravel(), "fingerprint": np.repeat(prints, 65)})


def links(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly those fingerprints of ``distinct``
    that chains of links of at most two bits connect.

    Nearly every key has one or two fingerprints, and two are a pair to verify.
    Fingerprints of fuller keys meet at their midpoints instead: two are within
    two bits when flipping at most one bit of each gives the same word.  At most
    65 fingerprints share a midpoint, so a large group of near copies costs work
    in proportion to its members, not to its pairs.
    """
    keys = distinct.mapInPandas(_keys, "key long, fingerprint long")
    buckets = saved(keys.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"),
                                            F.count(F.lit(1)).alias("n")).filter("n > 1"))
    pairs = buckets.filter(f"n = 2 and bit_count(a ^ b) <= {MAX_BITS}").select("a", "b")
    crowded = keys.join(buckets.filter("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    met = (crowded.mapInPandas(_midpoints, "midpoint long, fingerprint long")
           .groupBy("midpoint").agg(F.collect_set("fingerprint").alias("members")).filter("size(members) > 1")
           .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a != b"))
    return pairs.unionByName(met).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint and component_id,
    the smallest doc_id that chains of links reach, its own included.

    Fingerprints link at two or fewer differing bits.  Null and empty texts
    have fingerprint 0 and link like any other; null ids never name a component
    unless all its ids are null.  Repeated rows are kept, other columns ignored.
    """
    return _placed(fingerprints(docs, words, seed)).select("doc_id", "fingerprint", "component_id")


def _placed(prints: DataFrame) -> DataFrame:
    """``prints`` with component_id and ``root``, the fingerprint that tells
    components apart even where their ids are null or shared."""
    prints = saved(prints)
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(links(nodes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each component left, one with its smallest doc_id, columns as they were."""
    rows = keyed(docs)
    kept = (_placed(fingerprints(rows, words, seed, (ROW_KEY,))).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(ROW_KEY).alias(ROW_KEY)).select(ROW_KEY))
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)
