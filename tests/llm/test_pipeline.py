"""The whole pipeline, stage by stage, on made-up and on given documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from parasol.llm.language import fit, predict
from parasol.session import saved


def test_stages_on_odd_documents(spark):
    # Made-up texts.
    rows = [(i, f"the quick fox number {i} ran over the hill with {i * 7} others and it was good " * 3, "en", "a", 5)
            for i in range(60)] + [(100 + i, f"der schnelle Fuchs {i} lief über den Hügel und es war gut für ihn " * 3,
                                    "de", None, None) for i in range(60)]
    rows += [rows[3], (None, "the one without an id was there", None, "a", 1), (200, None, "en", "b", 0), (201, "12 34", "en", "b", 5),
             (202, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            before = now
            now = saved(stage(spark, now, "unused"), name)
            if name != "packing":
                assert now.columns == docs.columns
            if name == "language":
                assert {r.doc_id for r in before.collect()} - {r.doc_id for r in now.collect()} <= {200, 201, 202}
        assert now.count() > 0 or table is not docs


def test_language_stage_keeps_mixed_and_unlabelled_texts(spark):
    # Made-up texts.
    says = {"en": "the quick brown fox ran over the green hill with the others",
            "de": "der schnelle braune Fuchs lief mit den anderen über den Berg",
            "fr": "le renard brun et rapide courait avec les autres sur la butte"}
    rows = [(100 * k + i, f"{text} {i} " * 3, lang) for k, (lang, text) in enumerate(says.items()) for i in range(60)]
    mixed = " ".join(says.values())
    docs = spark.createDataFrame([*rows, (900, mixed, None), (901, "12 34", None)], "doc_id long, text string, lang string")
    assert predict(fit(docs), [mixed])[1][0] < 0.4
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "unused").collect()}
        assert kept == {r[0] for r in rows} | {900}


def test_run_on_given_documents(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.agg({"length": "sum"}).first()[0] > 10_000


def test_python_workers_hold_few_texts_at_a_time(spark):
    import tracemalloc

    import numpy as np

    from parasol.llm import grams
    from parasol.session import BATCH_ROWS

    before = spark.conf.get(BATCH_ROWS)
    docs = spark.range(5000).selectExpr("id doc_id", "concat('some words ', id) text", "'en' lang", "'web' source").coalesce(1)
    try:
        corpus_pipeline.drop_near_duplicates(spark, docs, "")
        sizes = docs.mapInPandas(lambda it: (b[:1].assign(n=len(b))[["n"]] for b in it), "n long").collect()
        assert sum(r.n for r in sizes) == 5000 and max(r.n for r in sizes) <= 2000
    finally:
        spark.conf.set(BATCH_ROWS, before)
    table, rows = np.ones((grams.TABLE, 4), np.float32), np.ones(1 << 20, np.int64)
    tracemalloc.start()
    try:
        assert grams.pooled(table, rows, np.arange(0, 1 << 20, 8)).sum() == 4 << 20
        assert tracemalloc.get_traced_memory()[1] < 10e6
    finally:
        tracemalloc.stop()
