"""LDA training: invariants of the fitted matrix, planted topics, save and load."""

import math
from collections import defaultdict
from topicflow.plans import jobs
from topicflow.plans.report import train_topic_model


def planted_lines(spark, docs_per_group=12, words=10):
    # Made-up corpus: two groups of documents over disjoint word sets.
    lines = [str(2 * docs_per_group), str(2 * words), str(2 * docs_per_group * words)]
    for d in range(2 * docs_per_group):
        base = 0 if d < docs_per_group else words
        for w in range(words):
            lines.append(f"{d + 1} {base + w + 1} {20 + (d * 7 + w * 3) % 11}")
    lines.append("")
    return spark.createDataFrame([("planted.txt", i + 1, s) for i, s in enumerate(lines)], "file string, line_no bigint, line string")


def test_planted_topics_recovered(spark, scratch_dir):
    lines = planted_lines(spark)
    fitted = train_topic_model(lines, f"{scratch_dir}/model", k=2, max_iter=30, seed=7)
    m = fitted.matrix(spark)
    rows = m.collect()
    assert len(rows) == 20 * 2 and all(r.weight > 0 for r in rows)
    from topicflow.operators.scoring import top_topic_terms

    top = defaultdict(set)
    for r in top_topic_terms(m, 5).collect():
        top[r.topic].add(r.term_id < 10)
    assert all(len(v) == 1 for v in top.values())
    assert {next(iter(v)) for v in top.values()} == {True, False}


def test_matrix_rows_sum_to_counts(spark, sf001, scratch_dir):
    fitted = train_topic_model(spark.read.parquet(f"{sf001}/docword_lines.parquet"), f"{scratch_dir}/model", k=10, max_iter=5, seed=1)
    m = fitted.matrix(spark).collect()
    v = fitted.vocab_size
    # The saved files list terms under ids of their own; each must get the weights that the model in memory has for it.
    in_memory = fitted.model.topicsMatrix().toArray()
    assert all(r.weight == in_memory[r.term_id, r.topic] for r in m)
    assert len(m) == v * 10 and all(r.weight >= 0 for r in m)
    totals = defaultdict(float)
    for r in m:
        totals[r.term_id] += r.weight
    counts = defaultdict(float)
    for r in jobs.docword_scan(spark, sf001).collect():
        counts[r.term_id] += r.n
    for t in range(v):
        assert math.isclose(totals[t], counts.get(t, 0.0), rel_tol=1e-6, abs_tol=1e-9)
    # Terms that occur in training documents get a positive weight in every topic.
    assert all(r.weight > 0 for r in m if counts.get(r.term_id, 0.0) > 0)


def test_model_round_trip(spark, sf001):
    rows = jobs.lda_model_io(spark, sf001).collect()
    assert rows and all(r.weight_before == r.weight_after for r in rows)


def test_fit_summary(spark, sf001):
    r = jobs.lda_fit(spark, sf001).first()
    n_docs = jobs.count_vectors(spark, sf001).count()
    assert (r.k, r.vocab_size, r.n_docs, r.iterations) == (10, 2803, n_docs, 20)
