"""Topic scoring and the daily jobs against a plain-Python computation."""

import math

import pytest

import bruteforce as bf
from topicflow.operators.analyze import term_occurrences, with_terms
from topicflow.operators.scoring import article_scores, count_scores, scores_rows, share_rows, top_topic_terms
from topicflow.plans import jobs
from topicflow.sources.vocabulary import vocabulary_ids

VOCAB = [(0, "chip"), (1, "maker"), (2, "zzz_chip_maker"), (3, "zzz_intel")]
WEIGHTS = [(0, 0, 3.0), (0, 1, 1.0), (1, 0, 2.0), (1, 1, 2.0), (2, 0, 1.0), (2, 1, 0.0), (3, 0, 0.0), (3, 1, 5.0)]


def table_rows(spark, folder, name, cols):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*cols).collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_scores_and_shares_by_hand(spark):
    texts = spark.createDataFrame(
        [("a", 0, "chip chip maker"), ("b", 0, "The chip maker, Intel."), ("c", 0, "banana")],
        "file_path string, ordinal int, text string",
    )
    analyzed = with_terms(texts, "standard", ["the"])
    vocab = vocabulary_ids(spark.createDataFrame(VOCAB, "pos bigint, term string"))
    weights = spark.createDataFrame(WEIGHTS, "term_id bigint, topic int, weight double")
    per_doc, topics = article_scores(term_occurrences(analyzed, ["file_path", "ordinal"]), vocab, weights, ["file_path", "ordinal"])
    scores = {(r.file_path, r.topic): r.score for r in scores_rows(per_doc, ["file_path", "ordinal"], topics).collect()}
    assert scores == {("a", 0): 9.0, ("a", 1): 4.0, ("b", 0): 6.0, ("b", 1): 8.0}
    shares = {(r.file_path, r.topic): r.topic_share for r in share_rows(per_doc, ["file_path", "ordinal"], topics).collect()}
    assert close(shares[("a", 0)], 9 / 13) and close(shares[("b", 1)], 4 / 7)
    assert shares[("c", 0)] is None and shares[("c", 1)] is None


@pytest.mark.parametrize("folder,query,text,shift", [
    ("sf0.01", "daily_sector_topics", "first_paragraph", 0),
    ("odd", "daily_sector_topics", "first_paragraph", 0),
    ("sf0.01", "full_text_daily_topics", "full_text", 0),
    ("sf0.01", "legacy_shifted_scores", "first_paragraph", 1),
])
def test_daily_topics_match_bruteforce(spark, data_dir, folder, query, text, shift):
    path = f"{data_dir}/{folder}"
    rows = table_rows(spark, path, "archive_files", ["file_path", "xml", "arrived_at"])
    stops = [r[0] for r in table_rows(spark, path, "stopword_list", ["word"])]
    kws = [k for s, k in table_rows(spark, path, "sector_keywords", ["sector", "keyword"]) if s == "technology"]
    ids = bf.vocab_ids(table_rows(spark, path, "vocab_lines", ["pos", "term"]))
    m = bf.matrix(table_rows(spark, path, "topic_weights", ["term_id", "topic", "weight"]))
    topics = sorted({t for w in m.values() for t in w})
    expected = {}
    for (fp, ordinal), (day, txt) in bf.article_texts(rows, text, year=2007).items():
        if not bf.mentions(txt, kws):
            continue
        mix = bf.topic_mix(bf.standard_terms(txt, stops), ids, m, topics, shift)
        for t, share in mix.items():
            expected[(fp, ordinal, t)] = (day, share)
    got = {(r.file_path, r.ordinal, r.topic): (r.pub_date, r.topic_share) for r in getattr(jobs, query)(spark, path).collect()}
    assert got.keys() == expected.keys()
    for k, (day, share) in expected.items():
        assert got[k][0] == day and close(got[k][1], share), k


def test_document_topics_cover_every_article(spark, odd):
    got = jobs.document_topics(spark, odd).collect()
    arts = {(r.file_path, r.ordinal) for r in jobs.first_paragraph(spark, odd).collect()}
    k = len({r[1] for r in table_rows(spark, odd, "topic_weights", ["term_id", "topic"])})
    assert len(got) == len(arts) * k
    by_doc = {}
    for r in got:
        by_doc.setdefault((r.file_path, r.ordinal), []).append(r.topic_share)
    for shares in by_doc.values():
        assert all(s is None for s in shares) or math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def test_multi_sector_equals_per_sector(spark, sf001):
    multi = {(r.sector, r.file_path, r.ordinal, r.topic): r.topic_share for r in jobs.multi_sector_daily_topics(spark, sf001).collect()}
    from topicflow.plans import daily
    from topicflow.plans.inputs import NewsTables

    t = NewsTables(spark, sf001)
    for sector in t.keywords_by_sector():
        one = {(sector, r.file_path, r.ordinal, r.topic): r.topic_share for r in daily.daily_sector_topics(t, sector=sector).collect()}
        assert {k: v for k, v in multi.items() if k[0] == sector} == one


def test_docword_topics(spark, sf001):
    lines = table_rows(spark, sf001, "docword_lines", ["file", "line_no", "line"])
    triples, _bad, _h = bf.docword(lines)
    m = bf.matrix(table_rows(spark, sf001, "topic_weights", ["term_id", "topic", "weight"]))
    topics = sorted({t for w in m.values() for t in w})
    docs = {}
    for (f, d, w), n in triples.items():
        docs.setdefault((f, d), {})[w] = n
    got = {(r.file, r.doc_id, r.topic): r.topic_share for r in jobs.docword_topics(spark, sf001).collect()}
    for (f, d), bag in docs.items():
        scores = {t: sum(n * m.get(w, {}).get(t, 0.0) for w, n in bag.items()) for t in topics}
        total = sum(scores.values())
        for t in topics:
            assert close(got[(f, d, t)], scores[t] / total if total else None)
    assert len(got) == len(docs) * len(topics)


def test_top_topic_terms(spark, sf001):
    weights = table_rows(spark, sf001, "topic_weights", ["term_id", "topic", "weight"])
    got = {(r.topic, r.rank): (r.term_id, r.probability) for r in jobs.top_topic_terms(spark, sf001).collect()}
    for topic in {t for _, t, _ in weights}:
        ws = sorted([(w, tid) for tid, t, w in weights if t == topic], key=lambda x: (-x[0], x[1]))
        total = sum(w for w, _ in ws)
        for rank, (w, tid) in enumerate(ws[:20], start=1):
            assert got[(topic, rank)][0] == tid and close(got[(topic, rank)][1], w / total)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sector_day_counts_match_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = table_rows(spark, path, "archive_files", ["file_path", "xml", "arrived_at"])
    stops = [r[0] for r in table_rows(spark, path, "stopword_list", ["word"])]
    by_sector = {}
    for s, k in table_rows(spark, path, "sector_keywords", ["sector", "keyword"]):
        if s is not None and k is not None:
            by_sector.setdefault(s, []).append(k)
    ids = bf.vocab_ids(table_rows(spark, path, "vocab_lines", ["pos", "term"]))
    m = bf.matrix(table_rows(spark, path, "topic_weights", ["term_id", "topic", "weight"]))
    topics = sorted({t for w in m.values() for t in w})
    expected = {}
    for (fp, ordinal), (day, txt) in bf.article_texts(rows, "first_paragraph", year=2007).items():
        sectors = [s for s, kws in by_sector.items() if bf.mentions(txt, kws)]
        if not sectors:
            continue
        mix = bf.topic_mix(bf.standard_terms(txt, stops), ids, m, topics)
        scored = any(v is not None for v in mix.values())
        for s in sectors:
            sel, sc = expected.get((s, day), (0, 0))
            expected[(s, day)] = (sel + 1, sc + int(scored))
    got = {(r.sector, r.pub_date): (r.selected_articles, r.scored_articles) for r in jobs.sector_day_counts(spark, path).collect()}
    assert got == expected
