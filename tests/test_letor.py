"""LETOR parsing, writing, normalization, folds and feature-store views."""

import math

import pytest
from pyspark.sql import functions as F

from rankforge.operators import letor as E
from rankforge.sinks.text import write_letor
from rankforge.sources.letor import letor_lines_by_query, letor_scan, read_letor_files

LINES = [
    # Made-up LETOR lines for the test.
    ("f-a.txt", 1, "2 qid:7 1:0.500000 2:3.000000 #docid = d1 inc = 0.5 prob = 0.12"),
    ("f-a.txt", 2, "-2 qid:7 1:1.000000 2:0.000000 #docid = d2 "),
    ("f-b.txt", 1, "0 qid:8 0:0.1234567891 1:-2.0000000000 #docid = d3"),
    ("f-a.txt", 3, "2 qid:7 1:9.000000 2:9.000000 #docid = d1"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "source string, line_no bigint, line string")


def test_parse_positions_and_comment(spark):
    got = {(r.source, r.line_no): r for r in letor_scan(_lines(spark)).collect()}
    r = got[("f-a.txt", 1)]
    assert (r.query_id, r.doc_id, r.relevance, r.features) == (7, "d1", 2, [0.5, 3.0])
    assert got[("f-a.txt", 2)].relevance == -2 and got[("f-a.txt", 2)].doc_id == "d2"
    assert got[("f-b.txt", 1)].features == [0.1234567891, -2.0]


def test_missing_comment_fails_clearly(spark):
    bad = _lines(spark, [("x", 1, "1 qid:3 0:1.0")])
    with pytest.raises(Exception, match="comment"):
        letor_scan(bad).collect()


def test_lines_by_query_keep_text(spark):
    got = {r.line_no: r for r in letor_lines_by_query(_lines(spark)).filter("source = 'f-a.txt'").collect()}
    assert got[2].line.endswith("d2 ") and got[2].query_id == 7


def test_dedupe_last_line_wins(spark):
    got = {(r.query_id, r.relevance, r.doc_id): r.features
           for r in E.dedupe_entries(letor_scan(_lines(spark))).collect()}
    assert got[(7, 2, "d1")] == [9.0, 9.0]
    assert len(got) == 3


def test_format_and_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, "d1", 3, [1 / 2048, -0.5, 0.0, 123.45678901236, -16.1180956510])],
                                 "query_id bigint, doc_id string, relevance int, features array<double>")
    line = E.letor_lines(rows).first().line
    assert line == ("3 qid:1 0:0.0004882812 1:-0.5000000000 2:0.0000000000 3:123.4567890124 "
                    "4:-16.1180956510 #docid = d1")
    write_letor(E.letor_lines(rows), scratch)
    back = letor_scan(read_letor_files(spark, scratch)).first()
    assert (back.query_id, back.doc_id, back.relevance) == (1, "d1", 3)
    for a, b in zip(back.features, rows.first().features):
        assert abs(a - b) <= 5e-11 + 1e-16


def test_normalization_golden(spark):
    rows = spark.createDataFrame(
        [(1, "d1", 0, [3.0, 0.0, -5.0]), (1, "d2", 0, [4.0, 0.0, 12.0]), (2, "d1", 0, [7.0, -2.0, 0.0])],
        "query_id bigint, doc_id string, relevance int, features array<double>")
    got = {(r.query_id, r.doc_id): r.features for r in E.normalize_per_query(rows).collect()}
    assert got[(1, "d1")] == pytest.approx([0.6, 0, -0.384615], abs=1e-6)
    assert got[(1, "d2")] == pytest.approx([0.8, 0, 0.923077], abs=1e-6)
    assert got[(2, "d1")] == pytest.approx([1, -1, 0], abs=1e-6)


def test_normalized_columns_have_unit_or_zero_norm(spark, small):
    from rankforge.plans.letor import normalize_letor
    rows = normalize_letor(spark, small).collect()
    sums = {}
    for r in rows:
        for j, v in enumerate(r.features):
            sums[(r.query_id, j)] = sums.get((r.query_id, j), 0.0) + v * v
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) or s == 0.0 for s in sums.values())


def test_chunks_golden(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 8)], "query_id bigint")
    got = {r.query_id: r.chunk for r in E.assign_chunks(ids, k=3, seed=42).collect()}
    assert got == {5: 1, 6: 1, 3: 2, 7: 2, 1: 3, 2: 3}


def test_folds_golden(spark):
    chunks = spark.createDataFrame([(c, c) for c in range(1, 6)], "query_id bigint, chunk int")
    got = {}
    for r in E.rotate_folds(chunks, k=5).collect():
        got.setdefault(r.fold, {}).setdefault(r.split, []).append(r.chunk)
    assert sorted(got[1]["train"]) == [1, 2, 3] and got[1]["test"] == [4] and got[1]["vali"] == [5]
    assert sorted(got[2]["train"]) == [1, 2, 5] and got[2]["test"] == [3] and got[2]["vali"] == [4]
    assert sorted(got[5]["train"]) == [2, 3, 4] and got[5]["test"] == [5] and got[5]["vali"] == [1]


def test_fold_properties(spark, odd):
    from rankforge.plans.letor import assign_chunks, rotate_folds
    chunks = assign_chunks(spark, odd).collect()
    n = len({r.query_id for r in letor_scan(_table(spark, odd)).collect()})
    assert len(chunks) == 5 * (n // 5)
    sizes = {}
    for r in chunks:
        sizes[r.chunk] = sizes.get(r.chunk, 0) + 1
    assert set(sizes.values()) == {n // 5}
    roles = {}
    for r in rotate_folds(spark, odd).collect():
        roles.setdefault(r.query_id, []).append(r.split)
    assert all(sorted(v) == ["test", "train", "train", "train", "vali"] for v in roles.values())


def _table(spark, tables):
    from rankforge.sources.tables import read_table
    return read_table(spark, tables, "letor_lines")


def test_chunks_do_not_depend_on_partitioning(spark, small):
    lines = letor_scan(_table(spark, small))
    a = sorted(E.assign_chunks(lines.repartition(1)).collect())
    b = sorted(E.assign_chunks(lines.repartition(7)).collect())
    assert a == b


def test_rankings_match_sorting(spark, odd):
    entries = E.dedupe_entries(letor_scan(_table(spark, odd)))
    rows = entries.collect()
    by_rel = {(r.query_id, r.rank): (r.doc_id, r.relevance) for r in E.rank_by_relevance(entries).collect()}
    by_feat = {(r.query_id, r.rank): (r.doc_id, r.relevance) for r in E.rank_by_feature(entries, 10).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r.query_id, []).append(r)
    for q, items in groups.items():
        rel = sorted(items, key=lambda r: (-r.relevance, r.doc_id))
        feat = sorted(items, key=lambda r: (-r.features[10], r.doc_id, -r.relevance))
        for i, r in enumerate(rel, 1):
            assert by_rel[(q, i)] == (r.doc_id, r.relevance)
        for i, r in enumerate(feat, 1):
            assert by_feat[(q, i)] == (r.doc_id, r.relevance)
    assert len(by_rel) == len(rows) == len(by_feat)


def test_ndcg_matches_direct_computation(spark, small):
    entries = E.dedupe_entries(letor_scan(_table(spark, small)))
    rows = entries.collect()
    got = {(r.query_id, r.feature): r.ndcg for r in E.feature_ndcg(entries).collect()}

    def dcg(items):
        return sum((2 ** max(r.relevance, 0) - 1) / math.log2(i + 2) for i, r in enumerate(items[:10]))

    groups = {}
    for r in rows:
        groups.setdefault(r.query_id, []).append(r)
    for q, items in groups.items():
        ideal = dcg(sorted(items, key=lambda r: -r.relevance))
        for j in range(len(items[0].features)):
            ranked = sorted(items, key=lambda r: (-r.features[j], r.doc_id, -r.relevance))
            expected = dcg(ranked) / ideal if ideal > 0 else None
            assert (got[(q, j)] is None) == (expected is None)
            if expected is not None:
                assert got[(q, j)] == pytest.approx(expected, rel=1e-12)


def test_asset_views(spark):
    entries = spark.createDataFrame([(1, 0, "d1", [0.0]), (1, 2, "d2", [0.0]), (2, 1, "d1", [0.0])],
                                    "query_id bigint, relevance int, doc_id string, features array<double>")
    files = spark.createDataFrame([("shots/d1.png",), ("shots_query/2-d1.png",), ("saliency/d2.png",),
                                   ("shots/d2.PNG",)], "path string")
    manifest = spark.createDataFrame([("shots/d2.png",), ("saliency/d1.png",), ("saliency/d1.png",)],
                                     "path string")
    q = {(r.query_id, r.doc_id) for r in E.image_filter(entries, files, query_specific=True).collect()}
    assert q == {(2, "d1")}
    cached = {(r.query_id, r.doc_id) for r in E.image_filter(entries, manifest).collect()}
    assert cached == {(1, "d2")}
    sal = {(r.query_id, r.doc_id): r.saliency_path for r in E.saliency_join(entries, manifest, files).collect()}
    assert sal == {(1, "d1"): "saliency/d1.png", (1, "d2"): "saliency/d2.png", (2, "d1"): "saliency/d1.png"}
    cov = {r.query_id: (r.n_entries, r.n_image, r.n_query_image, r.n_cached_image, r.n_saliency)
           for r in E.asset_coverage(entries, files, manifest).collect()}
    assert cov == {1: (2, 1, 0, 1, 2), 2: (1, 1, 1, 0, 1)}


def test_positions_split_a_large_group(spark):
    from pyspark.sql import Window
    from rankforge.operators.ranking import positions
    # Made-up rows: one group holds most rows, with ties broken by id.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("g"),
        (F.col("id") % 13).alias("v"), F.col("id"))
    got = positions(df.repartition(9), [F.desc("v"), F.asc("id")], groups=["g"], name="p")
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id"))
    exp = df.withColumn("p", F.row_number().over(w))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_all_entries_options(spark):
    entries = spark.createDataFrame([(1, 0, "d1", [0.5]), (2, 1, "d2", [0.0])],
                                    "query_id bigint, relevance int, doc_id string, features array<double>")
    files = spark.createDataFrame([("shots_query/1-d1.png",), ("saliency/d2.png",)], "path string")
    plain = {r.doc_id: (r.image_path, r.saliency_path) for r in E.all_entries(entries).collect()}
    assert plain == {"d1": ("shots/d1.png", None), "d2": ("shots/d2.png", None)}
    kept = E.all_entries(entries, files, (files,), query_specific=True, only_with_image=True).collect()
    assert [(r.doc_id, r.image_path, r.saliency_path) for r in kept] == [("d1", "shots_query/1-d1.png", None)]
    with pytest.raises(ValueError):
        E.all_entries(entries, only_with_image=True)
