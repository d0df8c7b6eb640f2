"""Hard negatives from an inverted multi-index.

Each half of a vector has its own codebook, and a pair of codewords is a cell.
The score of a query with any row of a cell is at most the sum of two half
scores: query half times codeword, plus the length of the query half times the
radius of the codeword's rows.  A heap visits the cells in the order of these
bounds and stops once no later cell can change a result, so the search is exact
whatever the codebooks are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.shared import saved

LIMIT = 2 ** 28  # components beyond it could overflow a 64-bit score
EVERY = 2 ** 62


def nearest(halves: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", codewords, codewords) - 2 * halves @ codewords.T).argmin(axis=1)


def codebook(halves: np.ndarray, size: int, steps: int = 10) -> np.ndarray:
    """``size`` codewords for the rows of ``halves``, by k-means."""
    words = halves[np.linspace(0, len(halves) - 1, min(size, len(halves))).astype(int)].copy()
    for _ in range(steps):
        owner = nearest(halves, words)
        for k in np.unique(owner):
            words[k] = halves[owner == k].mean(axis=0)
    return words


class Cells:
    """One block of the index: rows in the order of their cells, searched in memory."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray]):
        self.ids, self.labels, cells = rows["id"].to_numpy(), rows["label"].to_numpy(), rows["cell"].to_numpy()
        whole = np.frombuffer(b"".join(rows["vector"]), "<i4").reshape(len(rows), -1)
        self.whole, self.vectors, self.books = whole, whole.astype(float), books
        self.largest = int(np.abs(whole).max(initial=0)) * whole.shape[1]
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.spans = dict(zip(cells[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cells)], strict=True), strict=True))
        width = len(books[1])
        self.radii = []
        for book, half, owner in zip(books, self._halves(self.vectors), (cells // width, cells % width), strict=True):
            radii = np.full(len(book), -np.inf)  # a codeword without rows in this block
            np.maximum.at(radii, owner, np.sqrt(((half - book[owner]) ** 2).sum(axis=1)))
            self.radii.append(radii)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.books[0].shape[1]
        return vectors[..., :middle], vectors[..., middle:]

    def search(self, vector: np.ndarray, own: int, label: int, same: bool,
               windows: list[tuple[int, int]], count: int) -> Iterator[tuple[int, int, int]]:
        """Per window (lowest, highest score) the first ``count`` rows in it whose
        label is, or is not, ``label``: (window, id, score), best first."""
        if self.largest * int(np.abs(vector).max(initial=0)) < 2 ** 53:  # exact in floating point, which is faster
            table, query = self.vectors, vector.astype(float)
        else:
            table, query = self.whole, vector
        order, bounds = [], []
        for book, radii, half in zip(self.books, self.radii, self._halves(vector.astype(float)), strict=True):
            bound = np.where(np.isneginf(radii), -np.inf, book @ half + np.linalg.norm(half) * np.maximum(radii, 0))
            found = np.argsort(-bound)[:np.isfinite(bound).sum()]
            order.append(found.tolist())
            bounds.append(bound[found].tolist())
        wanted = [low if low <= high else EVERY for low, high in windows]  # lowest score that still counts
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        lowest, highest, width = min(wanted), max(high for _, high in windows), len(self.books[1])
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound * (1 + 1e-9) + 1 < lowest:
                break  # every window is certain
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            span = self.spans.get(order[0][i] * width + order[1][j])
            if span is None:
                continue
            rows = slice(*span)
            scores = table[rows] @ query
            hits = np.flatnonzero((scores >= lowest) & (scores <= highest))
            if not len(hits):
                continue
            hits = hits[((self.labels[rows][hits] == label) == same) & (self.ids[rows][hits] != own)]
            scores, ids = scores[hits].astype(np.int64), self.ids[rows][hits]
            for w, (_, high) in enumerate(windows):
                inside = (scores >= wanted[w]) & (scores <= high)
                if inside.any():
                    all_scores, all_ids = np.append(best[w][0], scores[inside]), np.append(best[w][1], ids[inside])
                    first = np.lexsort((all_ids, -all_scores))[:count]
                    best[w] = all_scores[first], all_ids[first]
                    if len(first) == count:
                        wanted[w] = int(best[w][0][-1])
            lowest = min(wanted)
        for w, (scores, ids) in enumerate(best):
            yield from ((w, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True))


def _search(index: DataFrame, queries: DataFrame, books: list[np.ndarray], blocks: int, same: bool, count: int) -> DataFrame:
    """The first ``count`` rows of ``index`` in each window of each query.

    ``queries`` (key, id, label, vector, windows) go to every block; a task
    holds one block at a time and streams the queries past it.  Returns key,
    window, rank, id and score.
    """
    shared = index.sparkSession.sparkContext.broadcast(books)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, block, cells = [], None, None
        for batch in batches:
            for (at, is_query), rows in batch.groupby(["block", "is_query"]):
                if not is_query:
                    if at != block:
                        parts, block = [], at
                    parts.append(rows)
                    cells = None
                elif at == block:
                    cells = cells or Cells(pd.concat(parts), shared.value)
                    found = []
                    for row in rows.itertuples():
                        windows = [(w["low"], w["high"]) for w in row.windows]
                        vector = np.frombuffer(row.vector, "<i4").astype(np.int64)
                        found += [(row.key, *hit) for hit in cells.search(vector, row.id, row.label, same, windows, count)]
                    yield pd.DataFrame(found, columns=["key", "window", "id", "score"])

    columns = ["block", "is_query", "key", "id", "label", "cell", "vector", "windows"]
    rows = index.withColumns({"is_query": F.lit(False), "windows": F.lit(None).cast("array<struct<low:long,high:long>>")})
    sent = queries.withColumns({"is_query": F.lit(True), "cell": F.lit(-1),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    found = (rows.select(columns).union(sent.select(columns)).repartition(blocks, "block")
             .sortWithinPartitions("block", "is_query", "cell")
             .mapInPandas(searched, "key long, window int, id long, score long"))
    order = Window.partitionBy("key", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), codewords: int = 16, sample_rows: int = 10_000,
                   block_rows: int = 16_384) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives.

    ``rows`` has id (long), label (int) and vector (array of whole numbers); a
    score is the inner product with the anchor.  An anchor's positives are the
    ``positives`` best other rows of its label.  Its negatives for one of them
    are the ``negatives`` best rows of other labels that score between the two
    ``percent`` of the positive's score.  Ties go to the smaller id.

    Codebooks are fitted on ``sample_rows`` rows, chosen by a hash of their id;
    all rows are indexed and searched, and the codebooks change no result.  A
    task holds ``block_rows`` rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component, or with
    a component of 2^28 or more in size, take no part.  Repeated rows count
    once.  Shorter vectors are filled up with zeros.  No anchors, or no row
    within reach, give no rows.
    """
    sound = ~F.exists("vector", lambda x: x.isNull() | (F.abs(x) >= LIMIT))
    rows = saved(rows.select("id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                 .dropna().filter(sound).withColumn("key", F.xxhash64("id", "label", "vector")).dropDuplicates(["key"]))
    total, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(size or 0, 2)
    sample = rows.orderBy(F.xxhash64("id"), "key").limit(sample_rows).select("vector").toPandas()["vector"]

    def filled(vectors: pd.Series) -> np.ndarray:
        whole = np.zeros((len(vectors), size), np.int64)
        for at, vector in enumerate(vectors):
            whole[at, :len(vector)] = vector
        return whole
    known = filled(sample).astype(float) if len(sample) else np.zeros((1, size))
    books = [codebook(known[:, :size // 2], codewords), codebook(known[:, size // 2:], codewords)]
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = filled(batch["vector"])
            first, second = shared.value
            cell = nearest(whole[:, :size // 2], first) * len(second) + nearest(whole[:, size // 2:], second)
            yield batch.assign(vector=[row.tobytes() for row in whole.astype("<i4")], cell=cell)

    blocks = max(-(-total // block_rows), 1)
    index = saved(rows.mapInPandas(placed, "id long, label int, vector binary, is_anchor boolean, key long, cell int")
                  .repartitionByRange(blocks, "cell", "key").withColumn("block", F.spark_partition_id()))
    anchors = index.filter("is_anchor").select("key", "id", "label", "vector")

    whole = F.array(F.struct(F.lit(-EVERY).alias("low"), F.lit(EVERY).alias("high")))
    best = saved(_search(index, anchors.withColumn("windows", whole), books, blocks, True, positives)
                 .select("key", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score").cast("decimal(20,0)") * p / 100 for p in percent)
    windows = best.groupBy("key").agg(F.array_sort(F.collect_list(
        F.struct("window", F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high")))).alias("found"))
    windows = windows.select("key", F.transform("found", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    near = _search(index, anchors.join(windows, "key"), books, blocks, False, negatives)
    return (near.join(best, ["key", "window"]).join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
