"""Selecting each day's sector articles and storing their text.

``store_sector_selection`` writes a year's selection partitioned by day,
outside the input archive.  ``incremental_selection`` does the same
restartably: days finished under the same settings (per a day log) are
neither read nor rewritten, each processed day's folder is replaced, and a
``done`` record per processed day (empty days too) is appended only after
the selection is written, so a stopped run redoes only unfinished days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.plans.daily import DEFAULT_SECTOR, DEFAULT_YEAR, select_sector
from topicflow.plans.inputs import NewsTables
from topicflow.plans.store import append_day_log, finished_days, read_days, replace_days
from topicflow.session import checkpointed
from topicflow.sources.archive import current_files, texts_of_files

SELECTION_COLUMNS = ["pub_date", "file_path", "ordinal", "text"]
SELECTION_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("pub_date", T.DateType()),
    ]
)
DEFAULT_SETTINGS = "sector=technology;text=first_paragraph;rev=3"


def sector_selection(
    tables: NewsTables, year: int = DEFAULT_YEAR, sector: str = DEFAULT_SECTOR, files: DataFrame | None = None
) -> DataFrame:
    """``pub_date, file_path, ordinal, text`` of the sector's articles of a year."""
    files = files if files is not None else current_files(tables.archive(), year)
    texts = texts_of_files(files)
    return select_sector(texts, tables.keywords(sector)).select(*SELECTION_COLUMNS)


def store_sector_selection(
    tables: NewsTables, out: str, year: int = DEFAULT_YEAR, sector: str = DEFAULT_SECTOR
) -> DataFrame:
    """Write the year's selection to ``out`` partitioned by day; return it read back."""
    files = current_files(tables.archive(), year)
    days = files.select("pub_date").distinct()
    rows = sector_selection(tables, year, sector, files).select(*[f.name for f in SELECTION_SCHEMA.fields])
    replace_days(rows, days, out, ["pub_date"], "file_path")
    return read_days(tables.spark, out, SELECTION_SCHEMA, "file_path").select(*SELECTION_COLUMNS)


def incremental_selection(
    tables: NewsTables,
    store: str,
    log: DataFrame,
    settings: str = DEFAULT_SETTINGS,
    sector: str = DEFAULT_SECTOR,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Select only days not yet finished under ``settings``; return this run's rows.

    ``log`` holds earlier run records (pub_date, settings, status); this
    run's records are appended to ``<store>/day_log``.
    """
    spark = tables.spark
    done = finished_days(log.select("pub_date", "settings", "status"), settings)
    try:
        done = done.unionByName(finished_days(spark.read.parquet(f"{store}/day_log"), settings)).distinct()
    except Exception as err:  # first run: no log of our own yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    # Finished days are calendar dates; their number is bounded by the calendar.
    todo = current_files(tables.archive(), year).join(F.broadcast(done), "pub_date", "left_anti")
    # Fixed before any write: the log read above changes once this run appends.
    days = checkpointed(todo.select("pub_date").distinct())
    rows = sector_selection(tables, year, sector, todo).select(*[f.name for f in SELECTION_SCHEMA.fields])
    replace_days(rows, days, f"{store}/selection", ["pub_date"], "file_path")
    append_day_log(days, f"{store}/day_log", settings)
    return (
        read_days(spark, f"{store}/selection", SELECTION_SCHEMA, "file_path")
        .join(F.broadcast(days), "pub_date", "left_semi")
        .select(*SELECTION_COLUMNS)
    )


def write_text_corpus(texts: DataFrame, out: str, text_col: str = "text") -> None:
    """One article per line: carriage returns and line feeds become spaces."""
    texts.select(F.regexp_replace(F.col(text_col), "[\r\n]", " ").alias("value")).write.mode("overwrite").text(out)


def read_text_corpus(spark, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
