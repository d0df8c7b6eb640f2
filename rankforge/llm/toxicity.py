"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Each word of a document, padded to a window of its own, is compressed with
both.  Toxic words shrink further with the toxic dictionary; how much further
they must shrink is calibrated per compressed length on labelled documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import saved

# Letters and non-ASCII bytes stay, A-Z turn to lower case, all else separates.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
PAD = b" " * 16  # compressors look for no match in the last bytes of a block
CACHED_WORDS = 500_000
PIECE = 5  # bytes of a word, or of its edge and the space beside it, that tell toxic text
LEAST_RATIO = 8  # how many times more often they occur there


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class ToxicityModel:
    toxic: bytes  # the trained dictionaries
    ordinary: bytes
    weights: dict[tuple[int, int], float]  # evidence by (length with ordinary dictionary, bytes saved by the toxic one)
    per_word: float  # evidence against, for each word
    slope: float = 1.0
    offset: float = 0.0

    def window_lengths(self):
        """A function from a word to its (ordinary length, bytes saved)."""
        def compressor(content: bytes):
            settings = zstd.ZstdCompressionParameters(
                window_log=17, hash_log=12, chain_log=12, search_log=4, min_match=3, target_length=32,
                strategy=zstd.STRATEGY_BTOPT, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                write_dict_id=False)
            return zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(content), compression_params=settings).compress
        toxic, ordinary = compressor(self.toxic), compressor(self.ordinary)

        def lengths(word: bytes) -> tuple[int, int]:
            window = PAD + word + PAD
            size = len(ordinary(window))
            return size, size - len(toxic(window))
        return lengths

    def evidence(self):
        """A function from a text to its log-likelihood ratio of being toxic."""
        lengths = self.window_lengths()

        class Known(dict):
            def __missing__(self, word):
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = value = weights.get(lengths(word), 0.0)
                return value

        weights, known = self.weights, Known()

        def of_text(text: str | None) -> float:
            words = words_of(text)
            return sum(map(known.__getitem__, words)) - self.per_word * len(words)
        return of_text


def _surprise(a: int, b: int, total_a: int, total_b: int) -> float:
    """Log-likelihood ratio statistic of a word found ``a`` and ``b`` times."""
    a, b = min(a, total_a), min(b, total_b)

    def fit(k, n, p):
        return (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if n > k else 0.0)
    p = (a + b) / (total_a + total_b)
    return 2 * (fit(a, total_a, a / total_a) + fit(b, total_b, b / total_b) - fit(a, total_a, p) - fit(b, total_b, p))


def _dictionary(words: list[bytes], size: int) -> bytes:
    """A zstandard dictionary trained on ``words``, each seen in changing company."""
    order = np.random.default_rng(7)
    rounds = -(-60_000 // len(words))
    lines = [[words[i] for i in order.permutation(len(words))] for _ in range(rounds)]
    samples = [b"  ".join([b"", *line[i:i + 4], b""]) for line in lines for i in range(0, len(line), 4)]
    return zstd.train_dictionary(size, samples, k=24, d=6).as_bytes()


def _pieces(word: bytes) -> list[int]:
    """The five-byte pieces of a word with a space on either side, as numbers."""
    padded = b" " + word + b" "
    return [int.from_bytes(padded[i:i + PIECE]) for i in range(max(1, len(padded) - PIECE + 1))]


def _first_places(words: list[bytes]) -> dict[bytes, bytes]:
    """Each distinct word with the word before its first place."""
    first: dict[bytes, bytes] = {}
    for before, word in zip([b"", *words], words):
        first.setdefault(word, before)
    return first


def fit_toxicity(labelled: DataFrame, max_rows: int = 10_000, max_words: int = 20_000,
                 least_surprise: float = 20.0) -> ToxicityModel | None:
    """Train on ``labelled`` (doc_id, text, toxic 0/1); other columns are ignored.

    About ``max_rows`` documents, picked by a hash of their id, bound the
    training data, and ``max_words`` words that of each dictionary.  Toxic text
    is mostly ordinary words, so its dictionary learns from the words whose
    pieces are significantly more frequent there; pieces find rare forms too.
    A piece counts once per document and once per word before it, so neither a
    long document nor its copies outweigh others.  Returns None when a class is
    missing or nothing tells the two apart.
    """
    labelled = labelled.filter("toxic in (0, 1) and text is not null")
    buckets = 1 << 30
    bound = int(buckets * min(1.0, max_rows / max(labelled.count(), 1)))
    sample = saved(labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < bound)
                   .select("text", F.col("toxic").cast("int").alias("toxic")))
    n = dict.fromkeys((0, 1), 0) | {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n[0] or not n[1]:
        return None

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in batch.itertuples(index=False):
                places: dict[int, int] = {}
                for word, before in _first_places(words_of(text)).items():
                    for piece in _pieces(word):
                        places.setdefault(piece, zlib.crc32(before))
                yield pd.DataFrame({"toxic": toxic, "piece": list(places), "place": list(places.values())}, dtype="int64")

    pieces = (sample.mapInPandas(contexts, "toxic int, piece long, place long").distinct().groupBy("piece")
              .agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
              .filter(F.col("a") / n[1] > LEAST_RATIO * F.col("b") / n[0]).orderBy(F.desc("a"), "piece").limit(max_words))
    telling = {r.piece for r in pieces.collect() if _surprise(r.a, r.b, n[1], n[0]) > least_surprise}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, toxic in batch.itertuples(index=False):
                for word in set(words_of(text)):
                    if not toxic:
                        counts[0, word] += 1
                    elif telling and (found := [p in telling for p in _pieces(word)]) and (found[0] or 2 * sum(found) >= len(found)):
                        counts[1, word] += 1
        yield pd.DataFrame([(*key, k) for key, k in counts.items()], columns=["toxic", "word", "n"])

    words = sample.mapInPandas(counted, "toxic int, word binary, n long").groupBy("toxic", "word").agg(F.sum("n").alias("n"))
    ordinary, toxic = ([bytes(r.word) for r in words.filter(F.col("toxic") == label)
                        .orderBy(F.desc("n"), "word").limit(max_words).collect()] for label in (0, 1))
    if not toxic or not ordinary:
        return None
    model = ToxicityModel(_dictionary(toxic, 2048), _dictionary(ordinary, 8192), {}, 0.0)
    _calibrate(model, sample)
    return model


def _calibrate(model: ToxicityModel, sample: DataFrame) -> None:
    """Set the evidence of each pair of window lengths, then the score's scale."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, counts = model.window_lengths(), Counter()
        for batch in batches:
            for toxic, group in batch.groupby("toxic"):
                for word, n in Counter(w for text in group["text"] for w in words_of(text)).items():
                    counts[toxic, *lengths(word)] += n
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["toxic", "size", "saved", "n"])

    table = (sample.mapInPandas(tally, "toxic int, size int, saved int, n long")
             .groupBy("size", "saved").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
                                           F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")).toPandas())
    total_a, total_b = table["a"].sum(), table["b"].sum()
    for size, saving, a, b in table.itertuples(index=False):
        rate_a, rate_b = (a + 0.01) / total_a, (b + 0.01) / total_b
        if a >= 5 and rate_a > 4 * rate_b:
            model.weights[size, saving] = min(math.log(rate_a / rate_b), 8.0)
            model.per_word += rate_a - rate_b

    scored = sample.select("toxic", _scorer(model)("text").alias("x")).toPandas()
    x, y = scored["x"].to_numpy(), scored["toxic"].to_numpy()
    design, weights = np.column_stack([np.clip(x, -30, 30), np.ones(len(x))]), np.zeros(2)
    for _ in range(50):  # logistic regression on the evidence, lightly damped so that separable data stay finite
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    model.slope, model.offset = map(float, weights)


def _scorer(model: ToxicityModel):
    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of_text = model.evidence()
        for texts in batches:
            yield pd.Series([of_text(t) for t in texts], dtype="float64")
    return evidence


def toxicity(docs: DataFrame, model: ToxicityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with column ``name``, the probability that the text is toxic.

    Every word of the whole text counts.  Null and empty texts score like a
    text without toxic words.  Without a model every score is 0.  A column of
    that name is replaced.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    x = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), _scorer(model)("text")))
    return docs.withColumn(name, 1 / (1 + F.exp(-(x * model.slope + model.offset))))
