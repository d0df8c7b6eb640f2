import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rankforge.llm.merkle import FIELDS, leaf, manifest, proof_digest, verify


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, arity):
    """Root and, per leaf, the sibling digests level by level, by plain lists."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for leaf_at, at in enumerate(places):
            run = runs[at // arity]
            proofs[leaf_at] += run[:at % arity] + run[at % arity + 1:]
        nodes, places = [sha(*run) for run in runs], [at // arity for at in places]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_tree_of_lists(spark, arity):
    rng = random.Random(arity)
    langs = ["en"] * 21 + ["de"] * 8 + [None] * 5 + ["fr", "", "é", "ｆ"]
    rows = [(i, rng.choice(["text ä", None, ""]), rng.choice(["web", None]), lang, rng.choice([None, i])) for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    rows += [(3, "again", "web", "en", 1), (3, "again", "web", "en", 1), (None, "no id", "web", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    changed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    docs = docs.withColumns({"received": leaf(*[changed if f == "n_chars" else f for f in FIELDS]), "index": F.lit(1), "tree": F.lit(2)})
    got = verify(manifest(docs, keep=["received", "n_chars"], arity=arity), "received", arity).withColumn("proof", proof_digest()).collect()

    def plain_leaf(row):
        doc_id, text, source, lang, n_chars = row
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = []
    for lang in names:
        order = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        subtrees.append(([plain_leaf(r) for r in order], *tree([plain_leaf(r) for r in order], arity)))
    root, upper = tree([subroot for _, subroot, _ in subtrees], arity)
    expected = sorted((digest, subroot, root, sha(*proof, *above)) for (leaves, subroot, proofs), above in zip(subtrees, upper, strict=True)
                      for digest, proof in zip(leaves, proofs, strict=True))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected
    for r in got:
        assert r.verified == (r.doc_id is None or r.doc_id % 7 != 0 or r.n_chars is None)
        assert r.verified == (r.folded_root == root)


def test_one_row_and_no_rows(spark, make_docs):
    one = manifest(make_docs([(1, "x")])).collect()
    assert [(r.leaf, r.path) for r in one] == [(one[0].root, [])]
    assert manifest(make_docs([])).count() == 0
