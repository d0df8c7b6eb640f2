"""BPE encoding and decoding with a tokenization automaton.

The automaton accepts exactly the token sequences that the merge rules lead to.
Its arcs are labelled with tokens, and all arcs with one label end in one
state, so a state is known by the token read last.  It starts out accepting
every sequence of single symbols; each merge rule then changes it by a gadget:

* the new token leaves every state that its left part leaves,
* it ends in a copy of the state that its right part ends in,
* the right part no longer follows the left part.

With some 50,000 states the full arc table would have billions of entries.  A
state therefore stores only what it was copied from and when; an arc is looked
up through the copies the first time it is needed and kept in a table.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

KEPT_TEXTS = 250_000  # pieces and words whose tokens a task remembers at a time
KEPT_LENGTH = 40  # characters of the longest one it remembers
BATCH_ROWS = 500  # rows that a task hands back at a time
PRINTABLE = "".join(map(chr, range(33, 127)))
CONTROLS, SPACES = re.compile(r"[\x1c-\x1f]"), re.compile(r"[^\S\x1c-\x1f]+")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Automaton:
    """The accepted token sequences of a vocabulary (token to id) and its merge rules."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.final = {t.removesuffix(word_end): i for t, i in vocabulary.items() if t.endswith(word_end)}
        self.inner = {t: i for t, i in vocabulary.items() if not word_end or not t.endswith(word_end)}
        self.longest = max(map(len, [*self.final, *self.inner]), default=1)
        size = max(vocabulary.values(), default=-1) + 1
        self.born = [-1] * size  # the rule that made a token; -1 for single symbols
        self.left, self.right = list(range(size)), list(range(size))
        self.cut: dict[tuple[int, int], int] = {}  # removed arcs and the rule that removed them
        unused = set()  # tokens of rules whose pair no sequence has
        for rule, (left, right) in enumerate(merges):
            if {left, right} & unused or not self._merge(rule, vocabulary[left], vocabulary[right], vocabulary[left + right]):
                unused.add(left + right)
        for token in unused:
            if token.endswith(word_end):
                self.final.pop(token.removesuffix(word_end))
            self.inner.pop(token, None)
        self.arcs: dict[tuple[int, int], bool] = {}

    def _merge(self, rule: int, left: int, right: int, merged: int) -> bool:
        """Apply the gadget of one rule; false if no sequence has its pair."""
        if not self._follows(left, right):
            return False
        self.born[merged], self.left[merged], self.right[merged] = rule, left, right
        self.cut[left, right] = rule
        return True

    def _follows(self, last: int, token: int) -> bool:
        """Is there an arc ``token`` out of the state after ``last``?"""
        born, before = self.born, len(self.born)
        while True:
            if self.cut.get((last, token), before) < before:
                return False
            if born[last] == born[token] == -1:
                return True
            before = max(born[last], born[token])
            newer_last, newer_token = born[last] == before, born[token] == before
            if newer_token and self.left[token] == self.right[token] == last:
                return False  # of three equal parts in a row the first two merge
            last, token = (self.right[last] if newer_last else last), (self.left[token] if newer_token else token)

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word: the only path of arcs that spells it.

        Long tokens are tried first.  Every prefix has exactly one accepted
        sequence, so a place that leads nowhere is never entered again.
        """
        arcs, end = self.arcs, len(word)
        tokens, starts, dead = [-1], [0], set()
        start, stop = 0, min(end, self.longest)
        while start < end:
            last = tokens[-1]
            while stop > start:
                token = (self.inner if stop < end else self.final).get(word[start:stop])
                if token is not None and stop not in dead:
                    follows = arcs.get((last, token)) if start else True
                    if follows is None:
                        follows = arcs[last, token] = self._follows(last, token)
                    if follows:
                        break
                stop -= 1
            if stop > start:
                tokens.append(token)
                starts.append(stop)
                start, stop = stop, min(end, stop + self.longest)
            elif not start:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
            else:
                dead.add(start)
                tokens.pop()
                stop = starts.pop() - 1
                start = starts[-1]
        return tokens[1:]


def remember(known: dict[str, bytes], text: str, tokens: bytes) -> bytes:
    """Keep the tokens of a short text for its next occurrence, within bounded memory."""
    if len(text) <= KEPT_LENGTH:
        if len(known) >= KEPT_TEXTS:
            known.clear()
        known[text] = tokens
    return tokens


class TextEncoder:
    """Tokens of whole texts.  White space only separates, so each piece between
    white space is encoded on its own, and frequent pieces only once."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        if (tokenizer.decoder or model["type"] != "BPE" or not self.normalizer
                or self.normalizer.normalize_str("\t \n") != " " or self.pre_tokenizer.pre_tokenize_str(" ")):
            raise ValueError(f"{path} is not a BPE of words that only white space and the pre-tokenizer separate")
        letters = string.ascii_lowercase
        self.plain_ascii = (self.normalizer.normalize_str(PRINTABLE) == PRINTABLE.lower()
                            and self.pre_tokenizer.pre_tokenize_str(letters)[0][0] == letters)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.labels = {i: token for token, i in (model["vocab"] | self.added).items()}
        names = sorted(self.added, key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})")
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        tokens = self.automaton.encode(word)
        return remember(self.words, word, struct.pack(f"<{len(tokens)}I", *tokens))

    def _piece(self, piece: str) -> bytes:
        plain = self.plain_ascii and piece.isascii()
        normal = piece.lower() if plain else self.normalizer.normalize_str(piece)
        if plain and normal.isalpha():
            packed = self.words.get(normal) or self._word(normal)
        else:
            packed = b"".join([self.words.get(word) or self._word(word)
                               for word, _ in self.pre_tokenizer.pre_tokenize_str(normal)])
        return remember(self.pieces, piece, packed)

    def _plain(self, text: str) -> bytes:
        """Tokens of a text without names of added tokens."""
        # str.split also splits at four control characters that are not white space here.
        pieces, found = self.pieces, SPACES.split(text) if CONTROLS.search(text) else text.split()
        return b"".join([pieces[p] if p in pieces else self._piece(p) for p in found])

    def encode(self, text: str) -> bytes:
        if not self.names.search(text):
            return self._plain(text)
        return b"".join([struct.pack("<I", self.added[part]) if part in self.added else self._plain(part)
                         for part in self.names.split(text)])


def _names(encoder: TextEncoder) -> np.ndarray:
    """The label of every token, by id."""
    names = np.full(max(encoder.labels) + 1, "", object)
    names[list(encoder.labels)] = list(encoder.labels.values())
    return names


def _spell(ids: bytes | None, names: np.ndarray) -> str:
    return " ".join(names[np.frombuffer(ids or b"", "<u4")])


def encode(docs: DataFrame, path: str, with_decoded: bool = False) -> DataFrame:
    """Add ``ids``: the tokens of each ``text``, as packed little-endian unsigned
    32-bit integers.

    ``path`` is a tokenizer file, read on the driver.  Its automaton, as large
    as the vocabulary, is sent to the tasks.  Names of added tokens in a text
    become those tokens.  Null and empty texts have no tokens.  Returns doc_id
    and ids, one row for every row of ``docs``, and with ``with_decoded`` also
    ``decoded`` as from ``decode``; other columns are ignored.
    """
    encoder = TextEncoder(path)
    shared = docs.sparkSession.sparkContext.broadcast((encoder, _names(encoder)))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, names = shared.value
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[start:start + BATCH_ROWS]
                rows = pd.DataFrame({"doc_id": part["doc_id"], "ids": [encoder.encode(text or "") for text in part["text"]]})
                yield rows.assign(decoded=[_spell(ids, names) for ids in rows["ids"]]) if with_decoded else rows

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return docs.select("doc_id", "text").mapInPandas(encoded, schema + (", decoded string" if with_decoded else ""))


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` to ``tokens`` (doc_id, ids as from ``encode``): the labels
    of the arcs taken, one space apart.  No or null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(_names(TextEncoder(path)))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(decoded=[_spell(ids, shared.value) for ids in batch["ids"]])

    return tokens.select("doc_id", "ids").mapInPandas(
        decoded, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
