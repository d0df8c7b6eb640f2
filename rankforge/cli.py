"""Command line: ``spark-submit rankforge/cli.py <job> [options]``.

Jobs: ``fit`` (text model), ``features`` (document features under a saved
model), ``normalize`` (per-query normalization of LETOR files), ``folds``
(chunks and cross-validation folds of LETOR files), ``merge`` (received LETOR files
into existing ones), ``extend`` (LETOR files by the crawl's features), ``audit`` (quarantined
records and input reports) and ``all`` (crawl to folds).  Run a job with ``--help`` for its options.
"""

from __future__ import annotations

import argparse

from rankforge.config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankforge")
    sub = parser.add_subparsers(dest="job", required=True)

    def crawl_args(p):
        p.add_argument("--crawl", required=True, help="Parquet table of records, WARC files or SequenceFiles; several paths with commas")
        p.add_argument("--crawl-format", default="parquet", help="parquet, warc or sequencefile; one per path")
        p.add_argument("--id-list", required=True, help="document id list (text or .parquet)")

    p = sub.add_parser("fit")
    crawl_args(p)
    p.add_argument("--model", required=True)
    p = sub.add_parser("features")
    crawl_args(p)
    p.add_argument("--model", required=True)
    p.add_argument("--pagerank", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("normalize")
    p.add_argument("--letor", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("folds")
    p.add_argument("--letor", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("merge")
    p.add_argument("--letor", required=True)
    p.add_argument("--received", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("extend")
    crawl_args(p)
    for name in ("--letor", "--pagerank", "--topics", "--out"):
        p.add_argument(name, required=True)
    p = sub.add_parser("audit")
    p.add_argument("--out", required=True)
    for name in ("--crawl", "--id-list", "--judgments", "--letor"):
        p.add_argument(name)
    p.add_argument("--crawl-format", default="parquet", help="parquet, warc or sequencefile; one per path")
    p = sub.add_parser("all")
    crawl_args(p)
    for name in ("--pagerank", "--topics", "--judgments", "--out"):
        p.add_argument(name, required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"rankforge-{args.job}")
    from rankforge.plans import jobs, letor
    if args.job == "fit":
        jobs.fit_text_model_job(spark, args.crawl, args.id_list, args.model, args.crawl_format)
    elif args.job == "features":
        jobs.document_features_job(spark, args.crawl, args.id_list, args.model, args.pagerank, args.out,
                                   args.crawl_format)
    elif args.job == "normalize":
        letor.normalize_letor_job(spark, args.letor, args.out)
    elif args.job == "merge":
        letor.merge_letor_job(spark, args.letor, args.received, args.out)
    elif args.job == "extend":
        jobs.extend_letor_job(spark, args.letor, args.crawl, args.id_list, args.pagerank, args.topics, args.out,
                              args.crawl_format)
    elif args.job == "audit":
        jobs.audit_job(spark, args.out, args.crawl, args.id_list, args.judgments, args.letor,
                       args.crawl_format)
    elif args.job == "folds":
        letor.create_folds_job(spark, args.letor, args.out, args.k, args.seed)
    else:
        jobs.crawl_to_folds_job(spark, args.crawl, args.id_list, args.pagerank, args.topics,
                                args.judgments, args.out, args.crawl_format)


if __name__ == "__main__":
    main()
