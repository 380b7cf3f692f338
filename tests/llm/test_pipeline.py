"""All stages of the corpus pipeline on small invented rows."""

import random

import corpus_pipeline
from topicflow.llm.tables import keep_marked

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity int"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorstu", k=rng.randint(3, 8))) for _ in range(words))


def test_stages_keep_one_of_each_group_and_pack_the_rest(spark, scratch_dir):
    # Made up for the test: insults are the invented words "grumpf" and "snarz".
    toxic = [(i, f"{prose(i)} grumpf snarz {prose(100 + i)}", "en", "a", 1, 0) for i in range(40)]
    clean = [(i, prose(i), "en" if i % 2 else "de", "b", 1, 0) for i in range(100, 180)]
    near = prose(100).rsplit(" ", 1)[0] + " changed"
    odd = [(200, prose(100), "en", "b", 1, 0), (201, near, "en", None, 1, None), (202, None, None, None, None, None), (203, "", "en", "b", 0, 0)]
    repeated = [clean[5], clean[5], (clean[6][0], prose(999), "en", "b", 1, 0)]  # a row that comes again, and an id with a second text
    docs = spark.createDataFrame([*toxic, *clean, *odd, *repeated], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in [*range(40), *range(100, 180)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, scratch_dir)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.where("doc_id >= 100").collect()}
    kept = stages["exact_dedup"](spark, kept, scratch_dir)
    texts = [r.text or "" for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts)) == len({r[1] or "" for r in [*clean, *odd, *repeated]})
    kept = stages["near_dedup"](spark, kept, scratch_dir)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 1
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.collect()} <= {r.doc_id for r in kept.collect()} | {200, 201} and pieces.count() > 40
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0


def test_rows_are_dropped_by_id_and_text(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (2, "a", 0), (2, "a", 0), (None, "a", 0), (None, "a", 0)], "doc_id int, text string, dropped_id int")
    from pyspark.sql import functions as F

    marked = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), (F.expr("not (doc_id = 1 and text = 'a')")).alias("kept")).where("doc_id is not null")
    got = sorted((r.doc_id or 0, r.text) for r in keep_marked(docs, marked).collect())
    assert got == [(0, "a"), (0, "a"), (1, "b"), (2, "a")]
