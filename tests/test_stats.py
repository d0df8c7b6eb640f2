"""Host PageRank, sketches and the linear ranker."""

from collections import Counter

import numpy as np
import pytest

from rankforge.operators.approx import approx_distinct_terms
from rankforge.plans.workload import FeatureWorkload


def _power_iteration(nodes, edges, d=0.85, iters=2000):
    index = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    out = Counter(s for s, _ in edges)
    pr = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        lost = sum(pr[index[h]] for h in nodes if out[h] == 0)
        new += d * lost / n
        for s, t in edges:
            new[index[t]] += d * pr[index[s]] / out[s]
        pr = new
    return {h: pr[i] for h, i in index.items()}


def test_distinct_terms_sketch_is_one_value(spark):
    rows = [("content", ["", "a", "b"]), ("content", ["a", "", "c"]), ("title", [""])]
    found = approx_distinct_terms(spark.createDataFrame(rows, "field string, tokens array<string>"))
    assert {r.field: r.n_terms_estimate for r in found.collect()} == {"content": 4.0, "title": 1.0}
    steps = [found._jdf.queryExecution().sparkPlan()]
    while steps:
        step = steps.pop()
        assert step.output().size() <= 3  # a sketch spread over columns fills memory in every task
        steps += [step.children().apply(i) for i in range(step.children().size())]
