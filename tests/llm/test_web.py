"""URL filter, web archives and vector search on small invented rows."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm.url_filter import judge_urls
from topicflow.llm.vector_search import search_inner_products
from topicflow.llm.warc import read_archives, read_records, warc_record, write_archives


def test_rules_and_learned_templates(spark):
    rows = [(i, f"http://A.example.org/spam/{i}", 1) for i in range(40)] + [(100 + i, f"http://a.example.org/news/{i}?x=1", 0) for i in range(40)]
    rows += [(200, "https://www.example.com/en/1", None), (201, "https://x.example.com/en/1", None), (202, None, None), (203, "no scheme", None), (204, "http://a.example.org/spam/99", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, bad int")
    rules = [("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    got = {r["page_id"]: r for r in judge_urls(pages, rules, F.col("bad")).collect()}
    assert len(got) == len(rows)
    assert (got[200]["rule"], got[200]["verdict"]) == ("www.example.com/en/", "allow")
    assert (got[201]["rule"], got[201]["verdict"]) == ("example.com/en/", "block")
    assert got[204]["verdict"] == "block" and got[100]["verdict"] == "allow" and got[0]["host"] == "a.example.org"
    assert all((got[i]["host"], got[i]["path"], got[i]["verdict"]) == ("", "", "allow") for i in (202, 203))
    assert judge_urls(pages.limit(0), rules, F.col("bad")).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (5, "v", ""), (7, "w", "é" * 100_000)], "page_id bigint, url string, html string")
    archives = write_archives(pages, f"file://{scratch_dir}/warc")
    got = {int(r["record_id"]): r for r in read_archives(archives).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 5: ("revisit", "2"), 7: ("response", None)
    }
    assert bytes(got[7]["payload"]).decode() == "é" * 100_000 and got[3]["payload_bytes"] == 4
    assert read_archives(write_archives(pages.limit(0), f"file://{scratch_dir}/none")).count() == 0


def test_damaged_archives_are_noticed():
    record = warc_record("1", "http://a", b"text")
    assert [r["payload"] for r in read_records(io.BytesIO(record * 2))] == [b"text", b"text"]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(record + record[:-20])))  # deliberately cut short


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, (rng.normal(size=8) * (1 + i % 3)).astype("float32").tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 330)] + [(400, None), (420, [float("nan")] * 8), (440, [1.0, None] * 4), (460, [1.0])]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    valid = np.array([np.floor(64 * np.array(x, float)) for _, x in vectors[:330]])
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search_inner_products(frame, F.col("vec_id") % 20 == 0, k=5, pivots=4).collect()}
    expected = {}
    for q in range(0, 330, 20):
        best = sorted((-int(s), i) for i, s in enumerate(valid @ valid[q]) if i != q)[:5]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert search_inner_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_small_bad_section_of_a_large_host_is_blocked(spark):
    # Invented addresses: 100 of 20,000 pages are in a section that is bad throughout.
    pages = spark.range(20000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://a.example/"), F.when(F.col("id") < 100, "spam/").otherwise("news/"), F.col("id")).alias("url")
    )
    judged = judge_urls(pages, [], (F.col("page_id") < 100).cast("int"))
    assert judged.where("(verdict = 'block') != (page_id < 100)").count() == 0 and judged.count() == 20000


def test_sections_deep_in_a_path_are_told_apart(spark):
    # Invented addresses that differ only from the fifth segment on.
    rows = [(i, f"http://a.example/a/b/c/d/{'spam' if i % 2 else 'news'}/x/{i}", i % 2) for i in range(80)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, bad int"), [], F.col("bad")).collect()
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in judged)
    assert {r["template"] for r in judged} == {f"a.example/*/*/*/*/{x}/*/*" for x in ("spam", "news")}


def test_every_cut_of_an_archive_is_noticed(spark, scratch_dir):
    record = warc_record("1", "http://a", b"text")
    for left in (1, 5, 15, 40, len(record) - 1):
        with pytest.raises(ValueError, match="ends inside"):
            list(read_records(io.BytesIO(record + record[:left])))
    archives = write_archives(spark.createDataFrame([(1, "u", "x")], "page_id bigint, url string, html string"), f"file://{scratch_dir}/one")
    with pytest.raises(Exception, match="holds 1 records, not 2"):
        read_archives(archives.withColumn("records", F.lit(2))).collect()
