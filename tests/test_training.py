"""Training jobs: exports read back, held-out documents, numbers of topics, and topics that keep their numbers."""

import glob
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from topicflow.plans import jobs, report
from topicflow.plans.inputs import NewsTables
from topicflow.sources.dense import read_dense_counts
from topicflow.sources.docword import count_vectors, docword_triples


def test_heldout_documents_are_scored_by_training_counts(spark, sf001):
    trained = {r.term_id: r.n for r in jobs.docword_scan(spark, sf001).groupBy("term_id").agg(F.sum("n").alias("n")).collect()}
    lines = spark.read.parquet(f"{sf001}/heldout_lines.parquet")
    expected = defaultdict(float)
    for r in docword_triples(lines, None, 2803).collect():
        expected[r.file, r.doc_id] += r.n * trained.get(r.term_id, 0)
    found = defaultdict(list)
    for r in jobs.heldout_topics(spark, sf001).collect():
        found[r.file, r.doc_id].append(r)
    assert found.keys() == expected.keys() and {len(rows) for rows in found.values()} == {10}
    for key, rows in found.items():
        assert all(math.isclose(r.total_score, expected[key], rel_tol=1e-6, abs_tol=1e-9) for r in rows)
        assert math.isclose(sum(r.topic_share for r in rows), 1, rel_tol=1e-9) if expected[key] else {r.topic_share for r in rows} == {None}


def test_topic_report_from_a_small_corpus(spark, sf001, scratch_dir):
    rows = report.topic_report(NewsTables(spark, sf001), scratch_dir, max_iter=3).collect()
    words = {r.pos: r.term for r in spark.read.parquet(f"{sf001}/vocab_lines.parquet").collect()}
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        found[r.topic].append(r)
        assert r.term == words[r.term_id]
    assert sorted(found) == list(range(10)) and all([r["rank"] for r in top] == list(range(1, 11)) for top in found.values())
    for top in found.values():
        shares = [r.probability for r in top]
        assert shares == sorted(shares, reverse=True) and shares[-1] > 0 and sum(shares) <= 1
    # One partition holds this corpus, so each iteration runs one task a stage and the model is saved by one.
    assert len(glob.glob(f"{scratch_dir}/model/oldModel/data/topicCounts/part-*")) == 1


def test_dense_lines_are_numbered_over_files_where_they_are_read(spark, scratch_dir):
    for name, first in (("b", 300), ("a", 0)):
        with open(f"{scratch_dir}/{name}.txt", "w") as out:
            out.writelines(f"{i}.0 0.0\n" for i in range(first, first + 300))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "700")
    try:
        dense = read_dense_counts(spark, scratch_dir)
        assert sorted((r.line_id, r.counts[0]) for r in dense.collect()) == [(i, float(i)) for i in range(600)]
    finally:
        spark.conf.set(setting, before)
    assert "FileScan text" in dense._jdf.queryExecution().executedPlan().toString()  # not a sorted copy of the lines
