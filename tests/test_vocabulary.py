"""Vocabularies, encodings, counts and bags."""

from collections import Counter

import bruteforce as bf
from topicflow.operators import vocabulary as vo
from topicflow.operators.ordinals import assign_dense_ids
from topicflow.plans import jobs


def standard_terms_by_article(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/archive_files.parquet").select("file_path", "xml", "arrived_at").collect()]
    stops = [r[0] for r in spark.read.parquet(f"{folder}/stopword_list.parquet").collect()]
    return {k: bf.standard_terms(t, stops) for k, (_d, t) in bf.article_texts(rows).items()}


def test_build_vocabulary(spark, odd):
    terms = standard_terms_by_article(spark, odd)
    expected = sorted({t for ts in terms.values() for t in ts}, key=lambda s: s.encode("utf-8"))
    got = sorted((r.term_id, r.term) for r in jobs.build_vocabulary(spark, odd).collect())
    assert got == list(enumerate(expected))


def test_frequent_vocabulary_and_estimate(spark, odd):
    terms = standard_terms_by_article(spark, odd)
    df = Counter(t for ts in terms.values() for t in set(ts))
    kept = sorted((t for t, n in df.items() if n >= 5), key=lambda s: s.encode("utf-8"))
    got = sorted((r.term_id, r.term, r.df) for r in jobs.frequent_term_vocabulary(spark, odd).collect())
    assert got == [(i, t, df[t]) for i, t in enumerate(kept)]
    est = jobs.distinct_term_estimate(spark, odd).first()
    assert abs(est.n_terms - len(df)) <= 0.05 * len(df)
    assert est.n_articles == len(terms)
    assert est.n_occurrences == sum(len(ts) for ts in terms.values())


def test_encode_filter_counts_bags(spark, odd):
    terms = standard_terms_by_article(spark, odd)
    vocab = [tuple(r) for r in spark.read.parquet(f"{odd}/vocab_lines.parquet").select("pos", "term").collect()]
    ids = bf.vocab_ids(vocab)
    enc = {(r.file_path, r.ordinal): list(r.term_ids) for r in jobs.vocabulary_encode(spark, odd).collect()}
    assert enc == {k: [ids[t] for t in ts if t in ids] for k, ts in terms.items()}
    flt = {(r.file_path, r.ordinal): list(r.terms) for r in jobs.vocabulary_filter(spark, odd).collect()}
    assert flt == {k: [t for t in ts if t in ids] for k, ts in terms.items()}
    counts = {(r.file_path, r.ordinal, r.term_id): r.n for r in jobs.term_counts(spark, odd).collect()}
    expected = {}
    for k, ts in terms.items():
        for w, n in Counter(ids[t] for t in ts if t in ids).items():
            expected[(*k, w)] = n
    assert counts == expected
    bags = {(r.file_path, r.ordinal): [(p.term_id, p.n) for p in r.bag] for r in jobs.ngram_bags(spark, odd).collect()}
    assert bags == {k: sorted(Counter(ids[t] for t in ts if t in ids).items()) for k, ts in terms.items()}


def test_vocabulary_scan_and_duplicates(spark, sf001):
    vocab = [tuple(r) for r in spark.read.parquet(f"{sf001}/vocab_lines.parquet").select("pos", "term").collect()]
    assert sorted(tuple(r) for r in jobs.vocabulary_scan(spark, sf001).collect()) == sorted(vocab)
    c = Counter(t for _, t in vocab)
    dup = {r.term: (r.first_pos, r.n_lines) for r in jobs.vocabulary_duplicates(spark, sf001).collect()}
    assert dup == {t: (min(p for p, x in vocab if x == t), n) for t, n in c.items() if n > 1}


def test_sector_bags_and_preview(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/archive_files.parquet").select("file_path", "xml", "arrived_at").collect()]
    kws = [r.keyword for r in spark.read.parquet(f"{odd}/sector_keywords.parquet").collect() if r.sector == "technology"]
    texts = bf.article_texts(rows)
    raw = {k: bf.raw_terms(t) for k, (_d, t) in texts.items()}
    vocab = {t: i for i, t in enumerate(sorted({t for ts in raw.values() for t in ts}, key=lambda s: s.encode("utf-8")))}
    got = {(r.file_path, r.ordinal): [(p.term_id, p.n) for p in r.bag] for r in jobs.sector_bags(spark, odd).collect()}
    expected = {k: sorted(Counter(vocab[t] for t in raw[k]).items()) for k, (_d, t) in texts.items() if bf.mentions(t, kws)}
    assert got == expected
    first_two = sorted(texts)[:2]
    prev = {(r.file_path, r.ordinal, r.term_id): r.n for r in jobs.corpus_bag_preview(spark, odd).collect()}
    assert prev == {(*k, vocab[t]): n for k in first_two for t, n in Counter(raw[k]).items()}


def test_only_known_terms_and_one_more_row_reach_an_article_s_list(spark):
    analyzed = spark.createDataFrame([("a", 0, ["x", "y", "z", "k", "k"]), ("b", 0, ["y", "x"]), ("c", 0, [])], "file_path string, ordinal int, terms array<string>")
    rows = vo._per_article_lists(analyzed, spark.createDataFrame([("k", 7)], "term string, term_id bigint"), vo.ARTICLE_KEYS, "terms")
    assert Counter(r["file_path"] for r in rows.collect()) == {"a": 3, "b": 1, "c": 1}
    kept = vo.vocabulary_filter(analyzed, spark.createDataFrame([("k",)], "term string"))
    assert {r["file_path"]: r["terms"] for r in kept.collect()} == {"a": ["k", "k"], "b": [], "c": []}


def test_dense_ids_and_bags_shuffle_rows_once(spark):
    words = spark.createDataFrame([(w,) for w in "dbcafe"], "term string")
    ids = assign_dense_ids(words, ["term"], "term_id", 3)
    assert {r["term"]: r["term_id"] for r in ids.collect()} == {w: i for i, w in enumerate("abcdef")}
    assert "row_number" not in ids._jdf.queryExecution().toString()
    analyzed = spark.createDataFrame([("a", 0, ["b", "a", "b"]), ("a", 0, ["b"]), ("c", 0, [])], "file_path string, ordinal int, terms array<string>")
    bags = vo.ngram_bags(analyzed, ids)
    assert {r["file_path"]: [tuple(p) for p in r["bag"]] for r in bags.collect()} == {"a": [(0, 1), (1, 3)], "c": []}
