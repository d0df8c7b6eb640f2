import random

import corpus_pipeline
from rankforge.llm.decontaminate import drop_contaminated
from rankforge.llm.mixture import mix, take_mixture
from rankforge.llm.simhash import drop_near_duplicates
from tests.llm.test_dedup import sentence


def test_stages_keep_clean_documents(spark, make_docs, scratch):
    rng = random.Random(12)
    texts = {i: sentence(rng, 300) for i in range(40)}
    leak = sentence(rng, 30)
    texts |= {100: texts[1], 101: texts[2] + " end", 102: f"{texts[3][:200]} {leak} {texts[4][:200]}", 103: None}
    make_docs(list(texts.items())).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
    kept = {r.doc_id for r in docs.collect()}
    assert kept >= set(texts) - {1, 2, 101, 102, 103} and 102 not in kept and 1 not in kept
    assert len(kept & {2, 101}) == 1 or {2, 101} <= kept
    assert set(corpus_pipeline.run(spark, scratch).columns) == {*docs.columns, "copies"}


def test_rows_with_null_or_shared_ids_stand_for_themselves(spark, make_docs):
    rng = random.Random(13)
    leak = sentence(rng, 30)
    texts = [sentence(rng, 100 + 10 * i) for i in range(8)]
    docs = make_docs([(None if i % 2 else 5, text) for i, text in enumerate(texts)])
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted(texts)
    leaks = make_docs([(None, f"{leak} one"), (5, f"{leak} two")])
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert sorted(r.text for r in drop_contaminated(docs.unionByName(leaks), items).collect()) == sorted(texts)
    expected = sorted((r["size"], r.copies) for r in mix(docs).collect() if r.copies)
    assert sorted((len(r.text.split()), r.copies) for r in take_mixture(docs).collect()) == expected
    assert len({copies for _, copies in expected}) > 1
