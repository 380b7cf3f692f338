"""Input that is easily lost, and jobs that run again after their inputs have changed."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from topicflow.functions.keywords import is_whole_word_keyword
from topicflow.plans import daily, selection
from topicflow.plans.articles import build_article_table
from topicflow.plans.inputs import NewsTables
from topicflow.sources.docword import docword_triples
from topicflow.streaming.ingest import article_table, run_ingest, streamed_daily_topics

ARTICLE = "<nitf><body><body.content><block><p>{}</p></block></body.content></body></nitf>"


def archive(spark, rows):
    return spark.createDataFrame([(p, ARTICLE.format(t), dt.datetime(2008, 1, 1)) for p, t in rows], "file_path string, xml string, arrived_at timestamp")


def test_undated_paths_and_old_files_are_ingested(spark, scratch_dir):
    rows = archive(spark, [("2007/01/02/1.xml", "one"), ("inbox/2.xml", "two")])
    assert {r["file_path"] for r in build_article_table(rows, f"{scratch_dir}/batch").collect()} == {"2007/01/02/1.xml", "inbox/2.xml"}
    landing = f"{scratch_dir}/landing"
    for part in (rows.where("file_path like '2007%'"), rows.where("file_path like 'inbox%'")):
        part.coalesce(1).write.mode("append").parquet(landing)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    month_ago = time.time() - 30 * 86400
    os.utime(f"{landing}/{files[0]}", (month_ago, month_ago))
    run_ingest(spark, landing, f"{scratch_dir}/stream")
    assert {r["file_path"] for r in article_table(spark, f"{scratch_dir}/stream").collect()} == {"2007/01/02/1.xml", "inbox/2.xml"}


def test_files_with_and_without_header_are_read_whole(spark):
    headed, plain = ["1", "2", "2", "1 1 5", "1 3 9"], ["1 1 4", "1 3 7", "2 9 1"]
    lines = [(f, i, x) for f, ls in (("a", headed), ("b", plain)) for i, x in enumerate(ls, 1)]
    got = docword_triples(spark.createDataFrame(lines, "file string, line_no bigint, line string"), None, 3).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 0, 5.0), ("b", 0, 0, 4.0), ("b", 0, 2, 7.0)]


def test_a_rerun_follows_its_inputs(spark, data_dir, scratch_dir):
    class Changed(NewsTables):
        """The tables after a correction has removed the text of every article of one day."""

        def archive(self):
            gone = F.col("file_path").startswith(day.strftime("%Y/%m/%d"))
            return super().archive().withColumn("xml", F.when(gone, ARTICLE.format("nothing")).otherwise(F.col("xml")))

    rows = lambda df: sorted((r["file_path"], r["ordinal"], r["topic"], r["topic_share"]) for r in df.collect())
    smallest = os.path.join(data_dir, "sf0.001")
    t = NewsTables(spark, smallest)
    first = daily.run_daily_sector_topics(t, scratch_dir).cache()
    before, day = rows(first), first.agg(F.min("pub_date")).first()[0]
    # Another matrix makes finished days stale.
    swapped = t.topic_weights().withColumn("weight", F.col("weight") * (F.col("topic") + 1))
    assert rows(daily.run_daily_sector_topics(t, scratch_dir, topic_weights=swapped)) == rows(daily.daily_sector_topics(t, topic_weights=swapped)) != before
    # A full rerun replaces the run date's rows, also where none are left.
    changed = Changed(spark, smallest)
    after = rows(daily.run_daily_sector_topics(changed, scratch_dir, resume=False))
    assert after == [r for r in before if not r[0].startswith(day.strftime("%Y/%m/%d"))] and len(after) < len(before)
    assert daily.late_arrival_rescore(t, scratch_dir, "2030-01-01 00:00:00").count() == 0


def test_files_without_a_valid_day_are_in_no_year(spark, odd, scratch_dir):
    paths = ["2007/03/01/a.xml", "2007/02/30/b.xml", "2007/inbox/c.xml"]
    name = next(k for k in NewsTables(spark, odd).keywords("technology") if is_whole_word_keyword(k))
    rows = archive(spark, [(p, name) for p in paths])

    class Tables(NewsTables):
        def archive(self):
            return rows

    tables = Tables(spark, odd)
    batch = [daily.daily_sector_topics(tables), daily.multi_sector_daily_topics(tables), selection.sector_selection(tables)]
    batch.append(daily.article_table_sector_topics(tables, build_article_table(rows, f"{scratch_dir}/table")))
    batch.append(daily.run_daily_sector_topics(tables, f"{scratch_dir}/store"))
    rows.write.parquet(f"{scratch_dir}/landing")
    run_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/stream", tables=tables)
    batch.append(streamed_daily_topics(spark, f"{scratch_dir}/stream"))
    for result in batch:
        assert {r["file_path"] for r in result.select("file_path").collect()} == {paths[0]}
