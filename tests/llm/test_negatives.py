import random

import pytest
from pyspark.sql import functions as F

from rankforge.llm.negatives import hard_negatives

SCHEMA = "id long, label int, vector array<long>, score int"


def brute(rows, count=5):
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and None not in v}
    out = []
    for own, label, anchor in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(anchor, v, strict=False)), i, other) for i, other, v in rows if i != own)
        for p, positive, _ in [s for s in scored if s[2] == label][:count]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:count]
            out += [(own, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread,size", [(2, 6), (300, 7), (2 ** 27, 4)])
def test_negatives_equal_brute_force(spark, spread, size):
    """Few distinct values give many ties; large ones leave the range of exact floats."""
    rng = random.Random(size)
    centres = [[rng.randint(-spread, spread) for _ in range(size)] for _ in range(5)]
    rows = [(i, rng.choice([0, 0, 1, 2]), [c + rng.randint(-1, 1) * (spread // 4) for c in rng.choice(centres)]) for i in range(300)]
    rows += [rows[10], (301, None, [1] * size), (302, 1, None), (303, 1, [None] * size), (None, 1, [1] * size), (310, 1, [5]), (320, 2, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = hard_negatives(table, F.col("id") % 10 == 0, codewords=4, sample_rows=100, block_rows=70)
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1, 2], 0)], SCHEMA)
    assert hard_negatives(one, F.lit(True)).count() == 0
    assert hard_negatives(one, F.lit(False)).count() == 0
