"""Jobs that write tables: sinks, restartable selection, upserts, the article table."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

import bruteforce as bf
from topicflow.plans import daily, jobs, selection
from topicflow.plans.articles import build_article_table, merge_deliveries, read_quarantine, upsert_archive
from topicflow.plans.inputs import NewsTables


def key_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_job_restart_and_run_dates(spark, odd, scratch_dir):
    t = NewsTables(spark, odd)
    plan = key_rows(daily.daily_sector_topics(t), "file_path", "ordinal", "topic", "topic_share")
    first = daily.run_daily_sector_topics(t, scratch_dir, run_date="2008-01-02")
    assert key_rows(first, "file_path", "ordinal", "topic", "topic_share") == plan
    log = spark.read.parquet(f"{scratch_dir}/day_log")
    n_days = t.archive().where(F.col("file_path").startswith("2007/")).select(F.substring("file_path", 1, 10)).distinct().count()
    assert log.count() == n_days
    again = daily.run_daily_sector_topics(t, scratch_dir, run_date="2008-01-02")
    assert key_rows(again, "file_path", "ordinal", "topic", "topic_share") == plan
    assert spark.read.parquet(f"{scratch_dir}/day_log").count() == n_days
    daily.run_daily_sector_topics(t, scratch_dir, run_date="2008-02-01")
    both = daily.stored_daily_topics(t, scratch_dir)
    assert both.select("run_date").distinct().count() == 2
    assert both.count() == 2 * len(plan)
    bad = {r.file_path for r in read_quarantine(spark, scratch_dir).collect()}
    assert bad and all(p.startswith("2007/") for p in bad)


def test_incremental_selection(spark, odd, scratch_dir):
    t = NewsTables(spark, odd)
    log = t.selection_log()
    settings = selection.DEFAULT_SETTINGS
    done = {r.pub_date for r in log.where((F.col("settings") == settings) & (F.col("status") == "done")).collect()}
    full = {(r.file_path, r.ordinal): r.pub_date for r in selection.sector_selection(t).collect()}
    got = selection.incremental_selection(t, scratch_dir, log)
    assert {(r.file_path, r.ordinal) for r in got.collect()} == {k for k, d in full.items() if d not in done}
    rerun = selection.incremental_selection(t, scratch_dir, log)
    assert rerun.count() == 0


def test_upsert_in_any_order_is_idempotent(spark, odd, scratch_dir):
    archive = NewsTables(spark, odd).archive()
    rows = [tuple(r) for r in archive.collect()]
    newer = archive.where(F.col("arrived_at") >= F.lit("2007-07-01").cast("timestamp"))
    older = archive.where(F.col("arrived_at") < F.lit("2007-07-01").cast("timestamp"))
    table = f"{scratch_dir}/current"
    upsert_archive(newer, table)
    upsert_archive(older, table)
    out = upsert_archive(newer, table)
    cur = bf.current_rows(rows)
    got = {r.file_path: (r.arrived_at, r.xml, r.deliveries) for r in out.collect()}
    deliveries = Counter(fp for fp, _at in {(fp, at) for fp, _x, at in rows})
    assert got == {fp: (at, x, deliveries[fp]) for fp, (at, x) in cur.items()}


def test_article_table_rebuilds_only_changed_days(spark, odd, scratch_dir):
    archive = NewsTables(spark, odd).archive()
    table = build_article_table(archive, scratch_dir)
    rows = [tuple(r) for r in archive.collect()]
    texts = bf.article_texts(rows)
    full = bf.article_texts(rows, "full_text")
    got = {(r.file_path, r.ordinal): (r.pub_date, r.first_paragraph, r.full_text) for r in table.collect()}
    assert got == {k: (d, t, full[k][1]) for k, (d, t) in texts.items()}
    assert read_quarantine(spark, scratch_dir).count() == sum(
        1 for _at, x in bf.current_rows(rows).values() if bf.parse(x) is None
    )
    before = {f.name for f in __import__("pathlib").Path(scratch_dir, "articles").iterdir()}
    # A made-up correction of one file arrives much later.
    fp = sorted(texts)[0][0]
    fix = spark.createDataFrame(
        [(fp, "<nitf><body><body.content><block><p>Corrected</p></block></body.content></body></nitf>", dt.datetime(2009, 1, 1))],
        "file_path string, xml string, arrived_at timestamp",
    )
    table2 = build_article_table(archive.unionByName(fix), scratch_dir)
    after = {(r.file_path, r.ordinal): r.first_paragraph for r in table2.collect()}
    assert after[(fp, 0)] == "Corrected"
    assert {k: v for k, v in after.items() if k[0] != fp} == {k: v[1] for k, v in texts.items() if k[0] != fp}
    assert before == {f.name for f in __import__("pathlib").Path(scratch_dir, "articles").iterdir()}


def test_late_arrival_rescore(spark, odd):
    since = "2008-01-01 00:00:00"
    got = key_rows(jobs.late_arrival_rescore(spark, odd, since), "file_path", "ordinal", "topic", "topic_share")
    archive = spark.read.parquet(f"{odd}/archive_files.parquet")
    days = {r[0] for r in archive.where(F.col("arrived_at") > F.lit(since).cast("timestamp")).select(F.substring("file_path", 1, 10)).collect()}
    full = jobs.daily_sector_topics_plan(spark, odd)
    expected = key_rows(full.where(F.date_format("pub_date", "yyyy/MM/dd").isin(sorted(days))), "file_path", "ordinal", "topic", "topic_share")
    assert got == expected


def test_selection_and_text_corpus(spark, odd):
    sel = jobs.sector_article_selection(spark, odd).collect()
    kf = jobs.keyword_filter(spark, odd).where(F.year("pub_date") == 2007).collect()
    assert sorted((r.file_path, r.ordinal, r.text) for r in sel) == sorted((r.file_path, r.ordinal, r.text) for r in kf)
    lines = Counter(r.line for r in jobs.text_corpus_io(spark, odd).collect())
    assert lines == Counter(r.text.replace("\r", " ").replace("\n", " ") for r in sel)


def test_article_table_topics_equal_archive_plan(spark, odd, scratch_dir):
    t = NewsTables(spark, odd)
    table = build_article_table(t.archive(), scratch_dir)
    cols = ("file_path", "ordinal", "pub_date", "topic", "topic_share")
    from_table = key_rows(daily.article_table_sector_topics(t, table), *cols)
    assert from_table and from_table == key_rows(daily.daily_sector_topics(t), *cols)
    full = key_rows(daily.article_table_sector_topics(t, table, text="full_text"), *cols)
    assert full == key_rows(daily.daily_sector_topics(t, text="full_text"), *cols)


def test_upsert_by_hand_with_undated_and_often_delivered_paths(spark, scratch_dir):
    ts = lambda s: dt.datetime.fromisoformat(s)
    schema = "file_path string, xml string, arrived_at timestamp"
    # Made-up deliveries: one path sent many times, one without day folders, replays.
    first = [("2007/01/02/a.xml", f"<a{i}/>", ts(f"2007-01-02 00:{i:02d}:00")) for i in range(40)]
    first += [("loose/b.xml", "<b1/>", ts("2007-03-01 10:00:00"))] * 3
    second = [
        ("2007/01/02/a.xml", "<old/>", ts("2007-01-01 23:00:00")),
        ("loose/b.xml", "<b2/>", ts("2007-03-02 10:00:00")),
        ("2007/05/06/c.xml", "<c/>", ts("2007-05-06 08:00:00")),
    ]
    table = f"{scratch_dir}/current"
    upsert_archive(spark.createDataFrame(first, schema), table)
    upsert_archive(spark.createDataFrame(second, schema), table)
    out = upsert_archive(spark.createDataFrame(second + first[:5], schema), table)
    got = {r.file_path: (r.pub_date, r.arrived_at, r.xml, r.deliveries) for r in out.collect()}
    assert got == {
        "2007/01/02/a.xml": (dt.date(2007, 1, 2), ts("2007-01-02 00:39:00"), "<a39/>", 41),
        "loose/b.xml": (None, ts("2007-03-02 10:00:00"), "<b2/>", 2),
        "2007/05/06/c.xml": (dt.date(2007, 5, 6), ts("2007-05-06 08:00:00"), "<c/>", 1),
    }


def test_a_replay_leaves_the_current_archive_s_files_alone(spark, scratch_dir):
    rows = [("2007/01/02/1.xml", "<a/>", dt.datetime(2008, 1, 1)), ("inbox/2.xml", "<b/>", dt.datetime(2008, 1, 1))]
    schema, table = "file_path string, xml string, arrived_at timestamp", f"{scratch_dir}/current"
    files = lambda day="": {f for _, _, names in os.walk(f"{table}/files/{day}") for f in names if f.endswith(".parquet")}
    first = sorted(map(tuple, upsert_archive(spark.createDataFrame(rows, schema), table).collect()))
    before, dated = files(), files("pub_date=2007-01-02")
    assert sorted(map(tuple, upsert_archive(spark.createDataFrame(rows, schema), table).collect())) == first and files() == before
    newer = [*rows, ("inbox/2.xml", "<c/>", dt.datetime(2008, 1, 2))]
    assert {r["xml"]: r["deliveries"] for r in upsert_archive(spark.createDataFrame(newer, schema), table).collect()} == {"<a/>": 1, "<c/>": 2}
    assert files("pub_date=2007-01-02") == dated and files() != before


def test_merged_files_lie_by_day_for_writing(spark, scratch_dir):
    rows = [(f"2007/01/{day:02d}/{i}.xml", "<a/>", dt.datetime(2007, 2, 1)) for day in range(1, 9) for i in range(20)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        merged = merge_deliveries(spark.createDataFrame(rows, "file_path string, xml string, arrived_at timestamp"), f"{scratch_dir}/current")
        places = merged.select("pub_date", "xml", F.spark_partition_id().alias("task"))
        tasks = places.groupBy("pub_date").agg(F.count_distinct("task").alias("tasks"), F.count("xml").alias("n")).collect()
    finally:
        spark.conf.unset(setting)
    assert [(r["tasks"], r["n"]) for r in tasks] == [(1, 20)] * 8
