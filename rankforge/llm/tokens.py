"""Token counts per section from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pre-tokenizer pattern that byte-level rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# White space so long that the pre-tokenizer would give up on it.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{1000,})")


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a whole text, whatever it holds.

    Long white space is one pre-token, but for a last character before more
    text, which starts the next one; it is encoded apart from the rest.
    """
    parts = LONG_SPACE.split(text)
    tokens = encoding.encode_ordinary(parts[0])
    for space, rest in zip(parts[1::2], parts[2::2], strict=True):
        whole, start = (space[:-1], space[-1]) if rest else (space, "")
        tokens += encoding._encode_single_piece(whole) + encoding.encode_ordinary(start + rest)
    return tokens


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section.  Both arrays hold byte offsets and tile the text.

    A token that crosses a boundary counts once: for the section of its first
    byte, of its last byte, or the one that holds most of it (the earlier one
    on a tie).
    """
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = {"first": first, "last": last, "most": first.copy()}[rule]
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.concatenate([[starts[i]], section_ends[first[i]:last[i]], [token_ends[i]]])
            owner[i] += np.argmax(np.diff(edges))
    return np.bincount(owner, minlength=len(section_ends))


def token_counts(docs: DataFrame, ranks_path: str, rule: str = "first") -> DataFrame:
    """Tokens of every document and of each of its lines.

    The text is encoded once and whole, so the counts of the lines add up to
    the count of the document.  A token's place follows from the byte lengths
    of the tokens before it.  A line includes its line break; ``rule`` places
    tokens that cross lines (see ``allocate``).

    Per row of ``docs`` (doc_id, text): doc_id, n_tokens and ``sections``, an
    array of (start, end, n_tokens) with offsets in code points.  Null and
    empty texts have 0 tokens and no sections.  Repeated rows are each counted.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            totals, sections = [], []
            for text in batch.pop("text"):
                lines = (text or "").split("\n")
                lines = [line + "\n" for line in lines[:-1]] + ([lines[-1]] if lines[-1] else [])
                tokens = encode_text(encoding, text or "")
                totals.append(len(tokens))
                ends = np.cumsum([len(line.encode()) for line in lines])
                counts = allocate(np.cumsum(sizes[tokens]), ends, rule) if tokens else []
                at, spans = 0, []
                for line, n in zip(lines, counts, strict=True):
                    spans.append({"start": at, "end": at + len(line), "n_tokens": int(n)})
                    at += len(line)
                sections.append(spans)
            yield batch.assign(n_tokens=totals, sections=sections)

    return docs.select("doc_id", "text").mapInPandas(
        counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                 "sections array<struct<start:int,end:int,n_tokens:int>>")
