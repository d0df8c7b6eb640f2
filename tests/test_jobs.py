"""Path-based jobs write complete, reloadable outputs."""

import os

from pyspark.sql import functions as F

from rankforge.operators import letor as E
from rankforge.plans import jobs
from rankforge.plans.workload import FeatureWorkload
from rankforge.sources.letor import letor_scan, read_letor_files


def test_crawl_to_folds_job(spark, small, scratch):
    t = lambda name: os.path.join(small, f"{name}.parquet")
    jobs.crawl_to_folds_job(spark, t("crawl_records"), t("id_list"), t("pagerank_lines"), t("topics"),
                            t("judgments"), scratch)
    scored = FeatureWorkload(spark, small).ranking_features(log=True)
    full = letor_scan(read_letor_files(spark, f"{scratch}/full_set"))
    assert full.count() == scored.count()
    normalized = letor_scan(read_letor_files(spark, f"{scratch}/normalized_set"))
    assert normalized.count() == scored.count()
    folds = spark.read.text(f"{scratch}/folds")
    n_assigned = E.assign_chunks(scored).count()
    per_query = scored.groupBy("query_id").count()
    assigned_rows = per_query.join(E.assign_chunks(scored), "query_id").agg(F.sum("count")).first()[0] or 0
    assert folds.count() == 5 * assigned_rows
    assert n_assigned % 5 == 0


def test_fit_then_features_job(spark, small, scratch):
    t = lambda name: os.path.join(small, f"{name}.parquet")
    jobs.fit_text_model_job(spark, t("crawl_records"), t("id_list"), f"{scratch}/model")
    got = jobs.document_features_job(spark, t("crawl_records"), t("id_list"), f"{scratch}/model",
                                     t("pagerank_lines"), f"{scratch}/out")
    expected = FeatureWorkload(spark, small).doc_features
    assert sorted(got.collect()) == sorted(expected.collect())


def test_folds_job_keeps_queries_together(spark, odd, scratch):
    from rankforge.plans.letor import create_folds_job
    from rankforge.sinks.text import write_letor
    from rankforge.sources.tables import read_table
    lines = read_table(spark, odd, "letor_lines")
    entries = letor_scan(lines)
    write_letor(E.letor_lines(entries), f"{scratch}/in")
    create_folds_job(spark, f"{scratch}/in", f"{scratch}/out")
    for root, _, files in os.walk(f"{scratch}/out/folds"):
        for f in files:
            if not f.startswith("part-"):
                continue
            qids = [line.split(" ")[1] for line in open(os.path.join(root, f)) if line.strip()]
            seen, last = set(), None
            for q in qids:
                if q != last:
                    assert q not in seen
                    seen.add(q)
                last = q


def test_audit_job_writes_reports(spark, odd, scratch):
    from rankforge.sinks.text import write_letor
    from rankforge.sources.tables import read_table
    t = lambda name: os.path.join(odd, f"{name}.parquet")
    lines = read_table(spark, odd, "letor_lines")
    # A made-up malformed line joins the file to show it is quarantined.
    bad = spark.createDataFrame([("x", 1, "1 qid:5 0:1.0 no comment")], lines.schema)
    write_letor(lines.unionByName(bad).withColumn("query_id", F.lit(0)), f"{scratch}/letor")
    jobs.audit_job(spark, f"{scratch}/audit", t("crawl_records"), t("id_list"), t("judgments"),
                   f"{scratch}/letor")
    quarantine = spark.read.parquet(f"{scratch}/audit/letor_quarantine").collect()
    assert [r.error for r in quarantine] == ["no ' #' comment"]
    report = spark.read.parquet(f"{scratch}/audit/letor_files").first()
    assert report.n_lines == lines.count() + 1
    assert spark.read.parquet(f"{scratch}/audit/crawl_quarantine").count() > 0
    assert spark.read.parquet(f"{scratch}/audit/repeated_judgments").count() > 0
