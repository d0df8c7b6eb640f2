import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rankforge.llm.chunks import cuts, remove_repeats
from rankforge.llm.components import connected_components
from rankforge.llm.exact import drop_exact_duplicates, exact_duplicates
from rankforge.llm.simhash import codewords, drop_near_duplicates, fingerprint, links, near_duplicates


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def roots(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {a: find(a) for a in parent}


def test_equal_texts_keep_the_largest_id(make_docs):
    rows = [(1, "Abc"), (5, "aBC"), (3, "abc"), (2, "Äb"), (4, "äb"), (7, None), (6, ""), (5, "aBC"), (None, "abc")]
    got = sorted(map(tuple, exact_duplicates(make_docs(rows)).select("doc_id", "keep_id", "group_size", "kept", "digest")
                     .collect()), key=str)
    assert sum(r[3] for r in got) == 4
    assert {r[:3] for r in got} == {(1, 5, 5), (3, 5, 5), (5, 5, 5), (None, 5, 5), (2, 2, 1), (4, 4, 1), (7, 7, 2), (6, 7, 2)}
    assert {r[4] for r in got if r[1] == 5} == {hashlib.sha256(b"abc").hexdigest()}


def test_colliding_digests_are_told_apart_by_their_text(make_docs):
    docs = make_docs([(1, "aa"), (2, "bb"), (3, "aa"), (4, "ccc")])
    got = exact_duplicates(docs, digest=lambda text: F.length(text).cast("string")).select("doc_id", "keep_id", "group_size")
    assert sorted(map(tuple, got.collect())) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)]


def test_components_of_a_random_graph(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(170)] + [(i, i + 1) for i in range(300, 400)]
    expected = {a: r for a, r in roots(pairs).items() if a != r}
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == expected and len(got) == len(expected)


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 5_000)
    other = words ^ (1 << rng.integers(0, 23, 5_000)) ^ (1 << rng.integers(0, 23, 5_000))
    for a, b in zip(codewords(words), codewords(other), strict=True):
        a, b = set(a[a >= 0]), set(b[b >= 0])
        assert a & b and len(a) in (1, 6)


def test_links_connect_what_two_bits_connect(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(250):  # chains and crowds of fingerprints a few bits apart
        prints.add(rng.choice(sorted(prints)[:12]) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    got = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert roots([(r.a, r.b) for r in got]) == roots(near)


def test_fingerprint_takes_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d e", "c d e b", "d e b c", "b c d e")]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint("A b\tC  d e B c d e", 3, 42) % (1 << 64) == expected
    assert fingerprint("Two words", 3, 42) % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)


def test_near_copies_share_a_component(make_docs):
    rng = random.Random(8)
    text = sentence(rng, 3000)
    rows = [(9, text), (4, text + " end"), (7, text.upper()), (2, sentence(rng, 3000)), (3, None), (8, "  ")]
    got = {r.doc_id: r.component_id for r in near_duplicates(make_docs(rows)).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 2: 2, 3: 3, 8: 3}
    assert {r.doc_id for r in drop_near_duplicates(make_docs(rows)).collect()} == {2, 3, 4}


def test_cuts_do_not_shift():
    rng = random.Random(2)
    text = sentence(rng, 500).encode()
    ends = cuts(np.frombuffer(text, np.uint8))
    moved = cuts(np.frombuffer("é inserted ".encode() + text, np.uint8)) - 12
    assert set(ends[ends > 16]) == set(moved[moved > 16]) and ends[-1] == len(text)


def test_repeated_passage_stays_in_one_document(make_docs):
    rng = random.Random(4)
    passage = "ü " + sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 80)} {passage} {sentence(rng, 80)}") for i in (3, 1, 2)] + [(5, sentence(rng, 200)), (6, None)]
    got = {r.doc_id: r for r in remove_repeats(make_docs(rows)).collect()}
    middle = passage[120:-120]
    assert [middle in got[i].text for i in (1, 2, 3)] == [True, False, False]
    assert list(got[3].first_ids) == [1] and got[3].removed_bytes > len(passage) / 2
    assert got[1].text == dict(rows)[1] and got[5].text == dict(rows)[5] and got[6].text is None
    assert all(rows_text[:300] == got[i].text[:300] for i, rows_text in rows[:3])


def test_odd_rows(spark, odd_docs):
    for operator, rows in ((exact_duplicates, 8), (near_duplicates, 8), (remove_repeats, 8)):
        assert operator(odd_docs).count() == rows
        assert operator(odd_docs.limit(0)).count() == 0
    for operator, rows in ((drop_exact_duplicates, 6), (drop_near_duplicates, 5)):
        left = operator(odd_docs)
        assert left.columns == odd_docs.columns and left.count() == rows
        assert operator(odd_docs.limit(0)).count() == 0
