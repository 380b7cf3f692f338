"""Physical plan shape: JVM-only operators, one article shuffle, one parse per file."""

import pytest

from topicflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "daily_sector_topics_plan", "full_text_daily_topics", "multi_sector_daily_topics", "document_topics",
    "term_counts", "ngram_bags", "vocabulary_encode", "build_vocabulary", "frequent_term_vocabulary",
    "distinct_term_estimate", "docword_validation", "count_vectors", "top_topic_terms", "terms_raw",
    "terms_tagged", "article_terms", "phrase_keyword_filter", "sector_day_counts",
])
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_main_job_plan_shape(spark, sf001):
    plan = plan_of(jobs.daily_sector_topics_plan(spark, sf001))
    # The only exchange over article data is the latest-delivery aggregate.
    assert plan.count("Exchange hashpartitioning(file_path") == 1
    assert "SinglePartition" not in plan
    assert plan.count("from_xml(") == 1
    # The year filter reaches the Parquet scan.
    assert "StringStartsWith(file_path,2007/)" in plan
