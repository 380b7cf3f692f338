"""Bag-of-words files: header, triples, rejected lines, validation, vectors."""

import bruteforce as bf
from topicflow.plans import jobs
from topicflow.sources import docword as dw

# A made-up docword file with dirty lines.
LINES = ["3", "4", "5", "1 1 2", "1 2 1", "1 3 1 ", "3 4 5", "3 4 1", "2\t1\t1", "x 1 1", "1 5 1", "1 1 n/a", "0 1 1", "2 2 1.5 7", ""]


def lines_df(spark):
    return spark.createDataFrame([("f.txt", i + 1, s) for i, s in enumerate(LINES)], "file string, line_no bigint, line string")


def test_by_hand(spark):
    df = lines_df(spark)
    assert [tuple(r) for r in dw.docword_header(df).collect()] == [("f.txt", 3, 4, 5)]
    triples = {(r.doc_id, r.term_id): r.n for r in dw.docword_triples(df).collect()}
    assert triples == {(0, 0): 2.0, (0, 1): 1.0, (0, 2): 1.0, (2, 3): 6.0, (1, 1): 1.5}
    bad = {r.line_no for r in dw.docword_bad_lines(df).collect()}
    assert bad == {9, 10, 11, 12, 13}
    vec = {r.doc_id: (r.size, list(r.indices), list(r["values"])) for r in dw.count_vectors(df).collect()}
    assert vec[0] == (4, [0, 1, 2], [2.0, 1.0, 1.0])
    assert vec[2] == (4, [3], [6.0])
    v = dw.docword_validation(df).first()
    assert (v.valid_lines, v.bad_lines, v.repeated_pairs, v.docs_present, v.max_doc, v.entries_match) == (6, 5, 1, 3, 3, False)


def test_against_bruteforce(spark, odd, sf001):
    for folder in (odd, sf001):
        lines = spark.read.parquet(f"{folder}/docword_lines.parquet").select("file", "line_no", "line").collect()
        triples, bad, header = bf.docword([tuple(r) for r in lines])
        got = {(r.file, r.doc_id, r.term_id): r.n for r in jobs.docword_scan(spark, folder).collect()}
        assert got == triples
        assert {(r.file, r.line_no) for r in jobs.docword_bad_lines(spark, folder).collect()} == bad
        assert {r.file: (r.n_docs, r.n_terms, r.n_entries) for r in jobs.docword_header(spark, folder).collect()} == header
