"""The pipeline's stages over odd rows and over a small corpus with known faults."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import invented


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, make_docs, scratch):
    clean = {k: f"{invented('aa', k, 60)}\n{invented('aa', k + 500, 60)}" for k in range(40)}
    item = invented("aa", 9999, 30)
    rows = [(k, t, "aa", f"s{k % 14}") for k, t in clean.items()]
    rows += [(100, "12345 !!!", "aa", "s1"), (101, clean[3], "aa", "s2"), (102, f"{item} {invented('aa', 77, 60)}", "aa", "s3")]
    rows = [(i, f"{t}\nmada laga shared notice bana", lang, s) for i, t, lang, s in rows] + [(103, None, None, None)]
    docs = make_docs(rows).select("doc_id", "text", "lang", "source", F.lit(0).cast("long").alias("n_chars"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(clean) <= set(out) and not {101, 102, 103} & set(out)
    assert all(r["lossless"] for r in out.values())


def test_stages_take_odd_rows(spark, odd_docs, scratch):
    spark.createDataFrame([(None, None), (1, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == odd_docs.columns
        docs.count()
