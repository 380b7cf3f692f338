"""The article table: the archive's current state, one row per article.

``build_article_table`` turns delivery rows into a table partitioned by
publication day and keeps it current incrementally: a manifest of
``(file_path, arrived_at)`` per day tells which days received new, changed or
removed files, and only those days are re-parsed and replaced.  Malformed
files go to a quarantine table partitioned the same way.

``upsert_archive`` maintains the raw current archive keyed by file path: the
latest arrival wins, replays and older deliveries change nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.plans.store import read_days, replace_days
from topicflow.session import checkpointed
from topicflow.sources.archive import (
    ARCHIVE_COLUMNS,
    _contents,
    compact_parsed,
    current_files,
    first_headline,
    first_paragraph,
    full_text,
    parse_files,
    path_date,
    quarantine,
)

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("headline", T.StringType()),
        T.StructField("first_paragraph", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("n_blocks", T.IntegerType()),
        T.StructField("pub_date", T.DateType()),
    ]
)
ARTICLE_COLUMNS = [
    "file_path", "ordinal", "pub_date", "arrived_at", "headline", "first_paragraph", "full_text", "n_blocks",
]
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("byte_length", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("pub_date", T.DateType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("pub_date", T.DateType()),
    ]
)


def parse_with_headline(files: DataFrame) -> DataFrame:
    """Parsed files with their first ``headline``, without the raw XML of well-formed ones."""
    return compact_parsed(parse_files(files), first_headline().alias("headline"))


def _article_rows(parsed: DataFrame) -> DataFrame:
    contents = _contents(parsed, "file_path", "pub_date", "arrived_at", "headline")
    block = F.col("content")["block"]
    return contents.select(
        "file_path",
        "ordinal",
        "pub_date",
        "arrived_at",
        "headline",
        first_paragraph(block).alias("first_paragraph"),
        full_text(block).alias("full_text"),
        F.coalesce(F.size(block), F.lit(0)).cast("int").alias("n_blocks"),
    )


def articles_of_files(files: DataFrame) -> DataFrame:
    """Article-table rows of current files (``file_path, pub_date, arrived_at, xml``)."""
    return _article_rows(parse_with_headline(files)).select(*ARTICLE_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    try:
        return read_days(spark, path, schema, key)
    except Exception as err:  # the table has not been written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def build_article_table(archive: DataFrame, store: str) -> DataFrame:
    """Bring ``<store>/articles`` up to date with the archive; return the table.

    Only days whose manifest differs (a file new, corrected or gone) are
    parsed and replaced, together with their quarantine and manifest rows.
    """
    spark = archive.sparkSession
    latest = (
        archive.select("file_path", "arrived_at").groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
        .withColumn("pub_date", path_date("file_path"))
    )
    manifest = _read_or_empty(spark, f"{store}/files", MANIFEST_SCHEMA, "file_path")
    diff = latest.alias("n").join(manifest.alias("o"), "file_path", "full_outer").where(
        ~F.col("n.arrived_at").eqNullSafe(F.col("o.arrived_at"))
    )
    days = (
        diff.select(F.coalesce(F.col("n.pub_date"), F.col("o.pub_date")).alias("pub_date"))
        .distinct()
    )
    days = checkpointed(days)
    if days.isEmpty():
        return read_article_table(spark, store)
    changed = _of_days(current_files(archive), days)
    parsed = parse_with_headline(changed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_days(
            _article_rows(parsed).select(*[f.name for f in ARTICLE_SCHEMA.fields]),
            days, f"{store}/articles", ["pub_date"], "file_path",
        )
        replace_days(
            quarantine(parsed, "pub_date"),
            days, f"{store}/quarantine", ["pub_date"], "file_path",
        )
        replace_days(
            parsed.select("file_path", "arrived_at", "pub_date"), days, f"{store}/files", ["pub_date"], "file_path"
        )
    finally:
        parsed.unpersist()
    return read_article_table(spark, store)


def read_article_table(spark: SparkSession, store: str) -> DataFrame:
    return _read_or_empty(spark, f"{store}/articles", ARTICLE_SCHEMA, "file_path").select(*ARTICLE_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read_or_empty(spark, f"{store}/quarantine", QUARANTINE_SCHEMA, "file_path")


CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("xml", T.StringType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("pub_date", T.DateType()),
    ]
)
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("pub_date", T.DateType()),
    ]
)


#: Deliveries of a day that one task merges and writes: some hundred megabytes of documents.
DELIVERIES_PER_PART = 50_000


def _of_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows of ``days`` (NULL-safe, so paths without a day are merged too)."""
    # Days are calendar dates, a few hundred per year of archive.
    d = F.broadcast(days.select(F.col("pub_date").alias("_day")))
    return stored.join(d, stored["pub_date"].eqNullSafe(d["_day"]), "left_semi")


def merge_deliveries(deliveries: DataFrame, table_path: str, days: DataFrame | None = None) -> DataFrame:
    """Merge deliveries into the current-archive table at ``table_path``; return the merged rows.

    The table is two day-partitioned folders: ``files`` holds per path the
    latest delivery's xml and arrival and the number of distinct arrivals,
    ``arrivals`` the distinct ``(file_path, arrived_at)`` pairs behind that
    count.  Only the days the batch touches are read, merged and replaced.
    The latest arrival wins through one aggregate per path, so an older
    delivery never replaces a newer one; arrivals are a set, so replaying a
    batch changes nothing.  Documents are shuffled once, by day, a large day
    in several parts: where a part lies, its paths are merged and its rows
    written.  The merged rows are checkpointed before
    they replace their partitions, so the write never reads what it
    overwrites.  ``days`` may pass the batch's days when the caller has
    already materialized them.  Returns the merged ``files`` rows of the
    touched days, placed by day: ``file_path, arrived_at, xml, deliveries, pub_date``.
    """
    spark = deliveries.sparkSession
    incoming = deliveries.select(*ARCHIVE_COLUMNS).withColumn("pub_date", path_date("file_path"))
    if days is None:
        days = checkpointed(incoming.select("pub_date").distinct())
    else:
        # Deliveries outside the caller's days would overwrite days not merged.
        incoming = _of_days(incoming, days)
    stored_pairs = _of_days(_read_or_empty(spark, f"{table_path}/arrivals", ARRIVALS_SCHEMA, "file_path"), days)
    pairs = checkpointed(
        incoming.select(*[f.name for f in ARRIVALS_SCHEMA.fields])
        .unionByName(stored_pairs.select(*[f.name for f in ARRIVALS_SCHEMA.fields]))
        .dropDuplicates(["file_path", "arrived_at"])
    )
    stored = _of_days(_read_or_empty(spark, f"{table_path}/files", CURRENT_SCHEMA, "file_path"), days)
    columns = ["file_path", "pub_date", "arrived_at", "xml"]
    contents = incoming.select(*columns).unionByName(stored.select(*columns)).withColumn("seen", F.lit(0))
    # Arrivals join the documents as rows without a time, which count but never win.
    arrivals = pairs.select("file_path", "pub_date", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("string").alias("xml"), F.lit(1).alias("seen"))
    sizes = pairs.groupBy("pub_date").agg(F.count(F.lit(1)).alias("n"))  # a row per day
    parts = F.broadcast(sizes.select(F.col("pub_date").alias("_day"), (1 + F.floor(F.col("n") / DELIVERIES_PER_PART)).alias("_parts")))
    rows = contents.unionByName(arrivals).where("file_path is not null")
    rows = rows.join(parts, F.col("pub_date").eqNullSafe(F.col("_day"))).withColumn("_part", F.pmod(F.xxhash64("file_path"), "_parts"))
    latest = rows.repartition("pub_date", "_part").groupBy("pub_date", "_part", "file_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.max_by("xml", "arrived_at").alias("xml"), F.sum("seen").alias("deliveries")
    )
    merged = checkpointed(latest.select(*[f.name for f in CURRENT_SCHEMA.fields]))
    replace_days(merged, days, f"{table_path}/files", ["pub_date"], "file_path", placed=True)
    # Last, since a delivery listed here counts as merged.
    replace_days(pairs, days, f"{table_path}/arrivals", ["pub_date"], "file_path")
    return merged


def upsert_archive(deliveries: DataFrame, table_path: str, days: DataFrame | None = None) -> DataFrame:
    """Merge deliveries into the current-archive table at ``table_path``; return the whole table.

    Without ``days``, only days with a delivery that the table hasn't seen are
    merged and written, so a replay costs no more than comparing arrivals.
    """
    spark = deliveries.sparkSession
    if days is None:
        seen = _read_or_empty(spark, f"{table_path}/arrivals", ARRIVALS_SCHEMA, "file_path").select("file_path", "arrived_at")
        new = deliveries.select("file_path", "arrived_at").join(seen, ["file_path", "arrived_at"], "left_anti")
        days = checkpointed(new.select(path_date("file_path").alias("pub_date")).distinct())
    if not days.isEmpty():
        merge_deliveries(deliveries, table_path, days)
    return read_current_archive(spark, table_path)


def read_current_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted archive: ``file_path, pub_date, arrived_at, xml, deliveries``."""
    return _read_or_empty(spark, f"{table_path}/files", CURRENT_SCHEMA, "file_path").select(
        "file_path", "pub_date", "arrived_at", "xml", "deliveries"
    )
