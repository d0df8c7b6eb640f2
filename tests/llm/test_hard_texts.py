"""Texts that are unusual in length, letters or layout, and repeated deliveries."""

import random
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from rankforge.llm.chunks import remove_repeats
from rankforge.llm.exact import exact_duplicates
from rankforge.llm.quality import quality
from rankforge.llm.secrets import scan_secrets
from rankforge.llm.shared import lower_ascii
from rankforge.llm.template import main_text
from rankforge.llm.tokens import PATTERN, encode_text, load_ranks, rank_file
from tests.llm.test_dedup import sentence


def test_long_white_space_is_encoded_as_by_the_library():
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=load_ranks(rank_file()), special_tokens={})
    for space in (" ", "\n", " \n", "  "):
        for before, after in (("", ""), ("a", "b"), ("a ", "\x1cb"), ("", "!"), ("x", "")):
            text = before + space * 1500 + after
            assert encode_text(encoding, text) == encoding.encode_ordinary(text)
    assert encoding.decode(encode_text(encoding, "a" + " " * 1_000_000 + "b")) == "a" + " " * 1_000_000 + "b"


def test_many_secrets_in_one_text(make_docs):
    # Made-up hashes and tokens.
    rng = random.Random(1)
    words = [f"{rng.getrandbits(160):040x}" if i % 2 else f"Aa1{rng.getrandbits(160):040X}z" for i in range(40_000)]
    start = time.time()
    row = scan_secrets(make_docs([(1, " ".join(words))])).first()
    assert row.n_hex == 20_000 and len(row.spans.split(",")) == 40_000
    assert row.spans.split(",")[-1].endswith(str(len(" ".join(words))))
    assert time.time() - start < 60


def test_only_ascii_letters_are_lowered(make_docs):
    text = "".join(chr(c) for c in range(1, 0x1F000) if not 0xD800 <= c < 0xE000)
    expected = "".join(c.lower() if c.isascii() else c for c in text)
    assert make_docs([(1, text)]).select(lower_ascii(F.col("text"))).first()[0] == expected


def test_a_later_delivery_is_matched_with_earlier_ones(make_docs, scratch):
    first = make_docs([(1, "Same"), (2, "other"), (5, "third")])
    second = make_docs([(3, "same"), (4, "new"), (2, "THIRD")])
    assert all(r.kept for r in exact_duplicates(first, state=f"{scratch}/state").collect())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(second, state=f"{scratch}/state").collect()}
    assert got == {3: (3, 2, True), 4: (4, 1, True), 2: (5, 2, False)}


def test_text_of_many_short_borrowings_stays_whole(make_docs):
    rng = random.Random(3)
    texts = [sentence(rng, 80) for _ in range(40)]
    mosaic = " ".join(text[100:140] for text in texts)
    shared = sentence(rng, 60)
    rows = [*enumerate(texts), (100, mosaic), (101, f"{sentence(rng, 50)} {shared}"), (102, f"{shared} {sentence(rng, 50)}")]
    got = {r.doc_id: r.removed_bytes for r in remove_repeats(make_docs(rows)).collect()}
    assert [doc_id for doc_id, removed in got.items() if removed] == [102]
    assert got[102] > len(shared) / 2


@pytest.mark.parametrize("body,expected", [
    ('<article><div class="elementor-widget"><p>One</p></div><p>Two</p></article>', "One Two"),
    ('<article><p>One</p><svg class="i"/><p>Two</p><svg><path/></svg></article>', "One Two"),
    ('<article><p>One</p></article><div class="comment-list"><article><p>I agree</p></article></div>', "One"),
    ('<div class="no-comments has-sidebar"><article><p>One</p></article></div>', "One"),
    ('<article><p>One</p><div class="newsletter"><p>Subscribe</p></div></article>', "One"),
])
def test_article_layouts(body, expected):
    assert main_text(f"<html><body><nav>Menu</nav>{body}<footer>End</footer></body></html>", set()) == expected


def test_quality_is_the_same_for_any_partitioning(make_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["good", "fine", "plain"] if i % 2 else ["bad", "poor", "plain"], k=30)), rng.choice("ab"))
            for i in range(300)]
    docs = make_docs(rows)
    labels = docs.filter("doc_id % 3 != 0").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = [{r.doc_id: r.score for r in quality(d, labels).collect()} for d in (docs.repartition(7), docs.repartition(2, "text"))]
    assert scores[0] == scores[1]
    held_out = {i: s for i, s in scores[0].items() if i % 3 == 0}
    assert all((s > 0.5) == bool(i % 2) for i, s in held_out.items())
