"""Analyzers, token functions and n-grams on hand-built rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from topicflow.functions import text as tx
from topicflow.operators.analyze import with_terms

STOPS = ["the", "of", "a", "and"]
SAMPLE = "The chip maker, Intel."


def terms(spark, text, analyzer, max_n=2, stops=STOPS):
    df = spark.createDataFrame([(0, 0, text)], "file_path int, ordinal int, text string")
    return with_terms(df, analyzer, stops, max_n).first()["terms"]


def test_standard_analyzer_example(spark):
    assert terms(spark, SAMPLE, "standard") == ["zzz_intel", "chip", "maker", "zzz_chip_maker", "zzz_maker_intel"]


def test_raw_analyzer_example(spark):
    assert terms(spark, SAMPLE, "raw") == [
        "The", "chip", "maker", "", "Intel", "", "zzzThe_chip", "zzzchip_maker", "zzzmaker_", "zzz_Intel", "zzzIntel_",
    ]


def test_tagged_analyzer_example(spark):
    assert terms(spark, SAMPLE, "tagged") == [
        "zzz_the", "chip", "maker", "zzz_intel", "zzzzzz_the_chip", "zzzchip_maker", "zzzmaker_zzz_intel",
    ]


def test_empty_and_odd_texts(spark):
    assert terms(spark, "", "raw") == [""]
    assert terms(spark, "", "standard") == []
    assert terms(spark, "", "tagged") == []
    assert terms(spark, None, "standard") == []
    assert terms(spark, "eBay", "standard") == ["zzz_ebay"]
    assert terms(spark, "café", "standard") == ["caf"]
    assert terms(spark, "the of 42", "standard") == []
    assert terms(spark, "42 !!", "tagged") == []


def test_contractions_split_keep_case(spark):
    df = spark.createDataFrame([("I CanNot go, gonna wanna lemme gimme Gotta cannotx",)], "text string")
    out = df.select(tx.word_tokens(tx.letters_only("text")).alias("t")).first()["t"]
    assert out == ["I", "Can", "Not", "go", "gon", "na", "wan", "na", "lem", "me", "gim", "me", "Got", "ta", "cannotx"]


def test_letters_only_law(spark):
    text = "Zürn café 100% <org>A&B</org>\nend\U0001f600x"
    clean = spark.createDataFrame([(text,)], "text string").select(tx.letters_only("text").alias("c")).first()["c"]
    assert len(clean) == len(text)
    assert clean == bf.letters_only(text)


def test_split_tokens_law(spark):
    text = "  two  spaces, and trailing. "
    toks = spark.createDataFrame([(text,)], "text string").select(tx.split_tokens(tx.letters_only("text")).alias("t")).first()["t"]
    assert " ".join(toks) == bf.letters_only(text)
    assert toks == bf.split_tokens(text)


words = st.lists(st.sampled_from(["a", "B", "the", "Chip", "maker", "x", "THE", "eBay"]), max_size=12)


@settings(max_examples=25, deadline=None)
@given(words, st.integers(min_value=1, max_value=5))
def test_analyzers_match_bruteforce(spark, ws, max_n):
    text = " ".join(ws) + ", end."
    assert terms(spark, text, "standard", max_n) == bf.standard_terms(text, STOPS, max_n)
    assert terms(spark, text, "raw", max_n) == bf.raw_terms(text, max_n)
    assert terms(spark, text, "tagged", max_n) == bf.tagged_terms(text, max_n)


def test_ngram_counts(spark):
    df = spark.createDataFrame([(list("abcdefg"),), ([],), (["x"],)], "t array<string>")
    out = [r[0] for r in df.select(tx.ngram_range("t", "p", 5).alias("g")).collect()]
    assert [len(g) for g in out] == [6 + 5 + 4 + 3, 0, 0]
    assert out[0][:2] == ["pa_b", "pb_c"]
    assert out[0][-1] == "pc_d_e_f_g"


def test_long_text_is_linear(spark):
    text = " ".join(f"Word{i % 50} alpha beta" for i in range(6000))
    n = terms(spark, text, "raw", max_n=5)
    assert len(n) == len(bf.raw_terms(text, 5))


def test_terms_are_made_without_repeated_work(spark):
    df = spark.createDataFrame([("Intel cannot wait",)], "text string")
    plan = with_terms(df, "tagged", max_n=5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2  # letters, then every contraction at once
    assert "array_join(" not in plan  # a longer n-gram is a shorter one and a word
