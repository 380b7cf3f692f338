"""Queries with a reference SQL statement, checked against DuckDB on the same tables."""

import math

import duckdb
import pytest

from topicflow.operators.scoring import LABELLED_TOP_10_TOPIC_TERMS_SQL, TOP_20_TOPIC_TERMS_SQL
from topicflow.plans import jobs
from topicflow.plans.report import STORED_TOPIC_MATRIX_SQL
from topicflow.sources.archive import DATED_ARCHIVE_2007_SQL
from topicflow.sources.docword import (
    COUNT_VECTORS_SQL,
    DOCWORD_HEADER_SQL,
    DOCWORD_TRIPLES_SQL,
    DOCWORD_VALIDATION_SQL,
)
from topicflow.sources.vocabulary import VOCABULARY_DUPLICATES_SQL, VOCABULARY_SCAN_SQL

CASES = [
    ("docword_header", DOCWORD_HEADER_SQL),
    ("docword_scan", DOCWORD_TRIPLES_SQL),
    ("docword_validation", DOCWORD_VALIDATION_SQL),
    ("count_vectors", COUNT_VECTORS_SQL),
    ("docword_topics", jobs.DOCWORD_TOPIC_MIX_SQL),
    ("dated_archive_scan", DATED_ARCHIVE_2007_SQL),
    ("vocabulary_scan", VOCABULARY_SCAN_SQL),
    ("vocabulary_duplicates", VOCABULARY_DUPLICATES_SQL),
    ("top_topic_terms", TOP_20_TOPIC_TERMS_SQL),
    ("label_topic_terms", LABELLED_TOP_10_TOPIC_TERMS_SQL),
    ("topic_matrix_io", STORED_TOPIC_MATRIX_SQL),
]
TABLES = ["archive_files", "docword_lines", "vocab_lines", "topic_weights", "sector_keywords", "stopword_list", "selection_log"]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    expected = sorted((tuple(normal(v) for v in row) for row in rel.fetchall()), key=repr)
    fn = {"label_topic_terms": jobs.label_topic_terms_job}.get(name, getattr(jobs, name, None))
    df = fn(spark, path).select(*cols)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
