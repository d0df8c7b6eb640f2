import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankforge.llm.bpe import Automaton, TextEncoder, decode, encode, tokenizer_file


def merged(word, merges):
    """Merge by the rules one after the other, each from left to right."""
    for rule in merges:
        out = []
        for symbol in word:
            if out and (out[-1], symbol) == rule and not done:
                out[-1], done = out[-1] + symbol, True
            else:
                out.append(symbol)
                done = False
        word = out
    return word


def test_automaton_accepts_what_the_merges_give():
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 12:
            rule = (rng.choice(tokens), rng.choice(tokens))
            if "".join(rule) not in tokens:
                merges.append(rule)
                tokens.append("".join(rule))
        automaton = Automaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == merged(list(word), merges)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_texts_encode_and_decode_as_by_the_library(library):
    rng = random.Random(2)
    encoder = TextEncoder(tokenizer_file())
    parts = [*"abehinst'!1² \n\x1c\x85\x00İΣßé中가가", "é", "​", "😀", "<|endoftext|>", "'ll", "the", " of "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "a" * 200_000, " " * 1_000_000, "ab" * 50_000 + "é"]:
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_every_row_is_encoded(library, odd_docs):
    path = tokenizer_file()
    got = decode(encode(odd_docs, path), path).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert sorted(map(repr, encode(odd_docs, path, with_decoded=True).collect())) == sorted(map(repr, got))
    assert decode(encode(odd_docs.limit(0), path), path).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        TextEncoder(tokenizer_file("byte_bpe_50k.json"))
