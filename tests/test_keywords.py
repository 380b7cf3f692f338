"""Keyword selection: whole words, phrases, and keywords that can never match."""

from topicflow.functions.keywords import is_whole_word_keyword, mentions_keyword, mentions_phrase
from topicflow.plans import jobs

KEYWORDS = ["INTEL", "APPLE INC", "H.P."]
CASES = [
    ("Intel's profit", True, True),
    ("intelligence", False, False),
    ("Apple Inc. rose", False, True),
    ("H.P. fell", False, True),
    ("", False, False),
    ("INTEL", True, True),
    ("apple  inc", False, True),
]


def test_keyword_and_phrase_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    out = df.select(mentions_keyword("text", KEYWORDS).alias("k"), mentions_phrase("text", KEYWORDS).alias("p")).collect()
    assert [(r["k"], r["p"]) for r in out] == [(k, p) for _, k, p in CASES]


def test_unmatchable_rule():
    assert is_whole_word_keyword("INTEL")
    assert is_whole_word_keyword("Sulvortri")
    for k in ["APPLE INC", "H.P.", "KLA-TENCOR", "VORFA'S", "VILTRIPELVEL ", "ÉARKA", ""]:
        assert not is_whole_word_keyword(k)


def test_unmatchable_keywords_job(spark, sf001):
    rows = jobs.unmatchable_keywords(spark, sf001).collect()
    kws = {(r["sector"], r["keyword"]) for r in rows}
    table = {(r["sector"], r["keyword"]) for r in spark.read.parquet(f"{sf001}/sector_keywords.parquet").collect()}
    assert kws == {(s, k) for s, k in table if not is_whole_word_keyword(k)}
    assert all(r["reason"] for r in rows)


def test_phrase_filter_keeps_whole_word_matches(spark, sf001):
    whole = {(r[0], r[1]) for r in jobs.keyword_filter(spark, sf001).select("file_path", "ordinal").collect()}
    phrase = {(r[0], r[1]) for r in jobs.phrase_keyword_filter(spark, sf001).select("file_path", "ordinal").collect()}
    assert whole <= phrase
