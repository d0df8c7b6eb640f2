"""Benchmark decontamination with a positional inverted index.

The index is split by documents, as search engines do: each row is a segment
that holds whole documents and, for every benchmark term in them, the sorted
list of its positions.  A phrase never leaves its segment, so searching needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.shared import ROW_KEY, keyed, saved

# Letters, digits and every byte of a non-ASCII character stay; A-Z turn to
# lower case; all else separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))
SEGMENT_WORDS = 2_000_000
SEARCH_ROWS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Postings of the ``vocabulary`` terms in every document of ``docs``.

    One row per segment of about two million words: ``doc_ids``; ``starts``,
    the position of each document's first word and the end of the last;
    ``terms`` with ``term_starts`` into ``positions``.  Terms are numbered as
    in ``vocabulary``.
    """
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        ids, starts, tokens = [], [0], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = words_of(text.as_py())
                ids.append(doc_id.as_py())
                starts.append(starts[-1] + len(words))
                tokens.append(np.fromiter((number.get(w, -1) for w in words), np.int32, len(words)))
                if starts[-1] >= SEGMENT_WORDS:
                    yield _segment(ids, starts, tokens, batch.schema.field(0).type)
                    ids, starts, tokens = [], [0], []
        if ids:
            yield _segment(ids, starts, tokens, batch.schema.field(0).type)

    return docs.select("doc_id", "text").mapInArrow(
        segments, f"doc_ids array<{id_type}>, starts array<long>, terms array<int>, "
                  "term_starts array<long>, positions array<int>")


def _segment(ids: list, starts: list[int], tokens: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    stream = np.concatenate(tokens)
    order = np.argsort(stream, kind="stable")
    order = order[np.searchsorted(stream[order], 0):]
    terms, first = np.unique(stream[order], return_index=True)
    columns = {"doc_ids": pa.array(ids, id_type), "starts": pa.array(starts, pa.int64()), "terms": pa.array(terms),
               "term_starts": pa.array(np.append(first, len(order)), pa.int64()),
               "positions": pa.array(order.astype(np.int32))}
    return pa.RecordBatch.from_pydict({k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                                       for k, v in columns.items()})


def phrase_windows(items: list[tuple], length: int, number: dict[bytes, int]) -> dict[int, tuple]:
    """Every run of ``length`` consecutive words of each (item_id, text), or the
    whole item when it is shorter: by run length, the item numbers and terms."""
    found: dict[int, tuple[list, list]] = {}
    for k, (_, text) in enumerate(items):
        terms = [number[w] for w in words_of(text)]
        size = min(length, len(terms))
        for i in range(len(terms) - size + 1 if size else 0):
            owners, rows = found.setdefault(size, ([], []))
            owners.append(k)
            rows.append(terms[i:i + size])
    return {n: (np.array(owners), np.array(rows, np.int64)) for n, (owners, rows) in found.items()}


def match(keys: np.ndarray, windows: np.ndarray, frequency: np.ndarray, slop: int) -> Iterator[tuple]:
    """Find ``windows`` in a segment whose postings are ``keys``, the sorted
    values term << 32 | position.

    Starts from the rarest term's list and keeps a start while each next-rarer
    term stands at its offset, give or take ``slop``.  Yields blocks of
    (window, start, exact), exact where no term is out of place.
    """
    offsets = np.argsort(frequency[windows], axis=1, kind="stable")
    rarest = np.take_along_axis(windows, offsets[:, :1], axis=1)[:, 0]
    low, high = np.searchsorted(keys, rarest << 32), np.searchsorted(keys, (rarest + 1) << 32)
    ends = np.cumsum(high - low)
    done = 0
    while done < (ends[-1] if len(ends) else 0):  # blocks of rows: memory stays bounded however long the lists are
        rows = np.arange(done, min(done + SEARCH_ROWS, ends[-1]))
        done = rows[-1] + 1
        window = np.searchsorted(ends, rows, side="right")
        start = (keys[rows - ends[window] + high[window]] & 0xFFFFFFFF) - offsets[window, 0]
        exact = np.ones(len(rows), bool)
        for column in range(1, windows.shape[1]):
            offset = offsets[window, column]
            wanted = (windows[window, offset] << 32) + start + offset
            at = keys[np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)]
            near = (at >= wanted - slop) & (at <= wanted + slop)
            if slop:
                at = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)]
            exact = (exact & (at == wanted))[near]
            window, start = window[near], start[near]
        yield window, start, exact


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 2,
                  max_test_chars: int = 500_000_000) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, text) repeats ``items``
    (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  A phrase is ``length`` consecutive words of an item, or all
    of a shorter one.  Per row of ``docs``: doc_id; n_words; n_hit, its words
    inside any exact match; items, the sorted ids with an exact match;
    near_items, those found only with words up to ``slop`` places out of line.

    Null and empty texts have no words and match nothing, as do items without
    words.  Repeated rows are each reported.  The items are broadcast, so their
    total size is checked first; a larger set must be split by the caller.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > max_test_chars:
        raise ValueError(f"the test set has {size} characters; split it into sets of at most {max_test_chars}")
    tests = [(r.item_id, r.text) for r in items.select("item_id", "text").collect()]
    vocabulary = sorted({w for _, text in tests for w in words_of(text)})
    index = saved(build_index(docs, vocabulary))
    frequency = np.zeros(len(vocabulary), np.int64)
    counts = (index.select(F.posexplode("terms").alias("i", "term"), "term_starts")
              .groupBy("term").agg(F.sum(F.expr("term_starts[i + 1] - term_starts[i]")).alias("n")))
    for term, n in counts.collect():  # one row per test term
        frequency[term] = n
    windows = phrase_windows(tests, length, {w: i for i, w in enumerate(vocabulary)})
    shared = docs.sparkSession.sparkContext.broadcast(
        ([item_id for item_id, _ in tests], windows, frequency))
    item_type = items.schema["item_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, windows, frequency = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, terms, term_starts, positions = (column[row].values for column in batch.columns)
                yield _report(ids, starts.to_numpy(), terms.to_numpy(), term_starts.to_numpy(),
                              positions.to_numpy(), item_ids, windows, frequency, slop, out_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_words long, n_hit long, items array<{item_type}>, "
              f"near_items array<{item_type}>")
    out_type = None if items.schema["item_id"].dataType.simpleString() == "string" else pa.int64()
    return index.mapInArrow(search, schema)


def _report(ids, starts, terms, term_starts, positions, item_ids, windows, frequency, slop, out_type) -> pa.RecordBatch:
    """The result rows of one segment."""
    keys = (np.repeat(terms.astype(np.int64), np.diff(term_starts)) << 32) | positions
    total, docs = int(starts[-1]), len(starts) - 1
    edges = np.zeros(total + 1, np.int64)
    found = {True: set(), False: set()}
    for length, (owners, rows) in windows.items():
        for window, start, exact in match(keys, rows, frequency, slop) if len(keys) else ():
            doc = np.searchsorted(starts, start, side="right") - 1
            inside = (start >= 0) & (start + length <= starts[np.minimum(doc + 1, docs)])
            window, start, exact, doc = window[inside], start[inside], exact[inside], doc[inside]
            np.add.at(edges, start[exact], 1)
            np.add.at(edges, start[exact] + length, -1)
            for kind in found:
                pairs = np.unique(doc[exact == kind] * len(item_ids) + owners[window[exact == kind]])
                found[kind].update(pairs.tolist())
    hit = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
    lists = {True: [[] for _ in range(docs)], False: [[] for _ in range(docs)]}
    for kind, pairs in ((True, found[True]), (False, found[False] - found[True])):
        for pair in sorted(pairs):
            lists[kind][pair // len(item_ids)].append(item_ids[pair % len(item_ids)])
    value = pa.string() if out_type is None else out_type
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "n_words": np.diff(starts), "n_hit": hit[starts[1:]] - hit[starts[:-1]],
        "items": pa.array(lists[True], pa.list_(value)), "near_items": pa.array(lists[False], pa.list_(value))})


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10, least_words: int = 1) -> DataFrame:
    """``docs`` without the rows that repeat any phrase of ``items``.

    Items of fewer than ``least_words`` words are left out: a text about Paris
    need not have leaked from an item that says "Paris".
    """
    rows = keyed(docs)
    items = items.filter(F.regexp_count(F.col("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= least_words)
    found = contamination(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), items, length, slop=0)
    dirty = found.filter("n_hit > 0").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(dirty, ROW_KEY, "left_anti").select(docs.columns)
