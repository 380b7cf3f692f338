"""Structured Streaming over archive deliveries.

Deliveries arrive as Parquet files of archive rows in a landing folder; the
stream reads them in arrival order in micro-batches.  Each micro-batch is
applied with ``foreachBatch``:

1. merged into the keyed current-archive table (latest arrival per path
   wins; replays and older deliveries change nothing);
2. the days the batch touches are re-derived from that table and replaced
   in the article table (with its quarantine), and, when asked, in the
   daily sector topic results.

Every step is idempotent, so a micro-batch that is replayed after a failure
leaves the same tables, and the stream's checkpoint makes a restart resume
after the last committed batch.  However late a file arrives, it lands
under the day its folders name.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.plans import daily
from topicflow.plans.articles import (
    ARTICLE_SCHEMA,
    _article_rows,
    merge_deliveries,
    parse_with_headline,
    read_article_table,
)
from topicflow.plans.inputs import NewsTables
from topicflow.plans.store import read_days, replace_days
from topicflow.session import checkpointed
from topicflow.sources.archive import ARCHIVE_SCHEMA, path_date, quarantine

RESULT_SCHEMA = daily.MIX_SCHEMA


def archive_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivery rows from Parquet files dropped into ``landing``.

    Files count however old their file time is.  The stream therefore
    remembers every landed file, so land few and large ones.
    """
    return (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def apply_deliveries(
    batch: DataFrame, store: str, tables: NewsTables | None = None, sector: str = daily.DEFAULT_SECTOR,
    year: int = daily.DEFAULT_YEAR,
) -> None:
    """Apply one batch of deliveries to the tables under ``store``.

    With ``tables`` (the keyword, stop-word, vocabulary and matrix inputs),
    the daily sector topics of the touched days are recomputed too.
    """
    days = checkpointed(batch.select(path_date("file_path").alias("pub_date")).distinct())
    if days.isEmpty():
        return
    # The merge returns the touched days' current files, already materialized and placed by day.
    files = merge_deliveries(batch, f"{store}/current", days).select("file_path", "pub_date", "arrived_at", "xml")
    if tables is None:
        # Parsed once for both tables; the touched days are a bounded slice.
        parsed = parse_with_headline(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replace_days(
                _article_rows(parsed).select(*[f.name for f in ARTICLE_SCHEMA.fields]),
                days, f"{store}/articles", ["pub_date"], "file_path", placed=True,
            )
            replace_days(
                quarantine(parsed, "pub_date"),
                days, f"{store}/quarantine", ["pub_date"], "file_path", placed=True,
            )
        finally:
            parsed.unpersist()
    else:
        in_year = files.where(F.year("pub_date") == year)
        mix = daily.daily_sector_topics(tables, year, sector, files=in_year, totals=True)
        rows = mix.select(*[f.name for f in RESULT_SCHEMA.fields if f.name != "run_date"])
        replace_days(rows, days, f"{store}/daily_topics", ["pub_date"], "file_path")


def run_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    tables: NewsTables | None = None,
    files_per_batch: int = 1,
) -> None:
    """Process every delivery now in ``landing`` and stop (restartable).

    The checkpoint lives in ``<store>/_checkpoint``; running again picks up
    only files that arrived since.
    """
    query = (
        archive_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _id: apply_deliveries(batch, store, tables))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"archive stream failed: {query.exception()}")


def article_table(spark: SparkSession, store: str) -> DataFrame:
    """The streamed article table."""
    return read_article_table(spark, store)


def streamed_daily_topics(spark: SparkSession, store: str) -> DataFrame:
    """The streamed daily sector topic results."""
    schema = RESULT_SCHEMA.__class__([f for f in RESULT_SCHEMA.fields if f.name != "run_date"])
    return read_days(spark, f"{store}/daily_topics", schema, "file_path").select(*daily.MIX_COLUMNS)
