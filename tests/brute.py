"""Plain-Python versions of the pipeline's rules, used as test oracles."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import duckdb

MAX_BYTES = 1_000_000
K1, B = 2.5, 0.8


def table(tables_dir, name):
    return duckdb.connect().execute(f"select * from '{tables_dir}/{name}.parquet'").fetch_df()


def extract(payload: bytes) -> tuple[str, str]:
    s = payload.decode("utf-8", "replace")
    s = re.sub(r"(?s)<!--.*?-->", "", s)
    s = re.sub(r"(?is)<script(?=[ \t\n\x0b\f\r/>])[^>]*>.*?</script(?=[ \t\n\x0b\f\r/>])[^>]*>"
               r"|<style(?=[ \t\n\x0b\f\r/>])[^>]*>.*?</style(?=[ \t\n\x0b\f\r/>])[^>]*>", "", s)
    m = re.search(r"(?is)<title(?=[ \t\n\x0b\f\r/>])[^>]*>(.*?)</title(?=[ \t\n\x0b\f\r/>])[^>]*>", s)

    def rest(x):
        x = re.sub(r"(?i)</?(?:a|b|i|em|strong|span|font)(?=[ \t\n\x0b\f\r/>])[^>]*>", "", x)
        x = re.sub(r"<[A-Za-z/!][^>]*>", " ", x)
        x = html.unescape(x)
        return re.sub(r"[ \t\r\n\f]+", " ", x).strip(" ")

    return (rest(m.group(1)) if m else ""), rest(s)


def tokenize(text: str | None) -> list[str]:
    text = text or ""
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def qualifying(tables_dir):
    rec = table(tables_dir, "crawl_records")
    ids = set(table(tables_dir, "id_list")["doc_id"])
    rec = rec[rec["trec_id"].notna()]
    keep = (rec["content_length"] <= MAX_BYTES) | rec["trec_id"].isin(ids)
    return rec[keep], ids


def documents(tables_dir):
    """(record_id, doc_id, url, warc_date, title, content) of qualifying records."""
    rec, ids = qualifying(tables_dir)
    out = []
    for r in rec.itertuples():
        title, content = extract(bytes(r.payload))
        out.append((r.record_id, r.trec_id, r.target_uri, r.warc_date, title, content))
    return out, ids


def fit(docs, vocab_size=262_144):
    model = {}
    for fi, field in ((5, "content"), (4, "title")):
        cf, df, total = Counter(), Counter(), 0
        for d in docs:
            toks = tokenize(d[fi])
            total += len(toks)
            cf.update(toks)
            df.update(set(toks))
        n = len(docs)
        order = sorted(cf, key=lambda t: (-cf[t], t.encode("utf-8")))[:vocab_size]
        terms = {t: (i, cf[t], df[t], math.log((n + 1) / (df[t] + 1))) for i, t in enumerate(order)}
        model[field] = (terms, n, total / n if n else None)
    return model


def current(docs, ids=None):
    best = {}
    for d in docs:
        if ids is not None and d[1] not in ids:
            continue
        key = (d[3], d[0])
        if d[1] not in best or key > (best[d[1]][3], best[d[1]][0]):
            best[d[1]] = d
    return best


def ranking_features(tables_dir, log=True):
    docs, ids = documents(tables_dir)
    model = fit(docs)
    listed = current(docs, ids)
    pr_lines = table(tables_dir, "pagerank_lines")["line"]
    import numpy as np
    pagerank = {}
    for line in pr_lines:
        parts = line.split(" ")
        pagerank.setdefault(parts[0], []).append(float(np.float32(parts[1])))
    topics = table(tables_dir, "topics")
    qterms = {}
    for q in topics.itertuples():
        qterms[q.query_id] = Counter(tokenize(q.title))
    rows = []
    for j in table(tables_dir, "judgments").itertuples():
        if j.query_id not in qterms or j.doc_id not in listed or j.doc_id not in pagerank:
            continue
        d = listed[j.doc_id]
        feats = {}
        for fi, field in ((5, "content"), (4, "title")):
            terms, n, avgdl = model[field]
            toks = tokenize(d[fi])
            tf = Counter(toks)
            q = {t: c for t, c in qterms[j.query_id].items() if t in terms}
            matched = [t for t in q if t in tf]
            feats[f"{field}_length"] = float(len(toks))
            feats[f"{field}_tf"] = float(sum(q[t] * tf[t] for t in matched))
            feats[f"{field}_idf"] = float(sum(q[t] * terms[t][3] for t in q))
            feats[f"{field}_tfidf"] = feats[f"{field}_tf"] * feats[f"{field}_idf"]
            dl = len(toks)
            feats[f"{field}_bm25"] = float(sum(
                (tf[t] * terms[t][3]) * tf[t] * (K1 + 1) / (tf[t] + K1 * (1 - B + B * dl / avgdl))
                for t in matched))
        for p in pagerank[j.doc_id]:
            row = dict(feats, pagerank=p * 1e6)
            if log:
                row = {k: math.log(v + 1e-7) for k, v in row.items()}
            rows.append((j.query_id, j.doc_id, j.relevance, row))
    return rows
