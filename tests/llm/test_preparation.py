"""Packing, mixing, sharding and toxicity on small invented rows."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import queries
from topicflow.llm.mixing import leaf_budgets, mix_sources
from topicflow.llm.packing import pack_documents, token_sequences
from topicflow.llm.sharding import assign_shards, feistel
from topicflow.llm.tokens import encode
from topicflow.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

TEXTS = ["It's a test, isn't it?", None, "", "12 3a4 — “quoted”…", "a<|endoftext|>b", "ΣΑΣ É é\tx\r\ny", "word " * 9000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_tokenizer(path):
    from tokenizers import Tokenizer

    texts = [t or "" for t in TEXTS]
    plain = Tokenizer.from_file(path)
    assert [x.tolist() for x in encode(texts, path)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_cover_every_id_once_and_sequences_have_no_gaps(spark, path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    pieces = pack_documents(docs, path).cache()
    rows = pieces.collect()
    for doc_id, text in enumerate(TEXTS):
        ids = np.append(encode([text or ""], path)[0], 2).astype("<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 4096
    assert {r["sequence_id"]: len(r["ids"]) for r in token_sequences(docs, pieces, path).collect()} == filled
    assert pack_documents(docs.limit(0), path).count() == 0


def test_shortages_go_to_siblings_before_others(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 1000.0), ("b", None, 5.0)], "p string, q string, supply double")
    got = {(r["p"], r["q"]): round(r["budget"], 6) for r in leaf_budgets(leaves, ["p", "q"], {}, 200.0).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 95, ("b", None): 5}


def test_mixture_takes_its_share_and_repeats_by_epochs(spark):
    rows = [(i, "w " * 9 + "w", "en" if i % 3 else None, "s", 7) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, epochs int")
    once = mix_sources(docs, {}, fraction=0.5)
    assert once.columns == docs.columns and once.count() == 600
    assert abs(once.agg(F.sum("epochs")).first()[0] - 300) <= 2
    thrice = mix_sources(docs, {}, fraction=1.5, max_epochs=3)
    assert abs(thrice.agg(F.sum("epochs")).first()[0] - 900) <= 2
    assert mix_sources(docs.limit(0), {}).count() == 0


def test_small_sources_reach_their_weights_in_the_mixture(spark, scratch_dir):
    rows = [(i, "w " * 9 + "w", "es" if i % 10 == 0 else "en", "s") for i in range(2000)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    taken = dict(queries.mixture(spark, scratch_dir).groupBy("lang").agg(F.sum("epochs")).collect())
    assert abs(taken["es"] / sum(taken.values()) - 1 / 3) < 0.01  # weights 2 and 4


@pytest.mark.parametrize("rows", [1, 2, 7, 1000])
def test_feistel_permutes(spark, rows):
    got = [r[0] for r in spark.range(rows).select(feistel(F.col("id"), rows, 3)).collect()]
    assert sorted(got) == list(range(rows))


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(i, None if i % 5 else "é") for i in range(101)], "doc_id bigint, text string")
    one, other = (sorted(map(tuple, assign_shards(docs.repartition(n)).collect())) for n in (1, 7))
    assert one == other
    slots = [sorted(r[4] for r in one if r[3] == shard) for shard in range(8)]
    assert all(s == list(range(len(s))) and len(s) in (12, 13) for s in slots)
    assert one[0][:3] == (0, 3, crc32("é".encode())) and one[1][1:3] == (1, 0)


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Made-up training rows in which insults mostly name one group.
    labelled = [(f"these women are idiots number {'xyz'[i % 3]}", 1) for i in range(40)] + [("such idiots", 1)] * 10
    labelled += [(f"the men went home on day {'abc'[i % 3]}", 0) for i in range(100)] + [("women in the park", 0)] * 3
    fair, unfair = (fit_toxicity(labelled, fairness=f) for f in (10.0, 0.0))
    gap = lambda m: m.scorer()("the women went home") - m.scorer()("the men went home")
    assert abs(gap(fair)) < 0.02 and abs(gap(fair)) < abs(gap(unfair))
    docs = spark.createDataFrame([(1, "what idiots"), (2, "a fine day"), (3, None), (4, "")], "doc_id bigint, toxicity string").withColumnRenamed("toxicity", "text")
    score = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fair).collect()}
    assert score[1] > 0.7 > score[2] and score[3] == score[4] < 0.7


def test_the_label_sample_does_not_depend_on_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    samples = [labelled_sample(docs.repartition(n), labels.repartition(n + 1), F.lit(True), max_labelled=1900) for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 1900
