"""Dense count files: one document per line, as space-separated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dense_counts(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, counts``: every line of the text files at ``path``, numbered from 0.

    Line numbers follow file order, then the byte offset of each split, then
    the row order inside the split, all taken at the scan.  Lines are counted
    within their split; a narrow pass over the files tells how many come
    before it.  That is one row a split, which is broadcast, so no line is shuffled.
    """
    lines = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = lines.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = splits.select("_file", "_start", (before - F.col("_first")).alias("_shift"))
    numbered = lines.join(F.broadcast(places), ["_file", "_start"]).withColumn("line_id", F.col("_row") + F.col("_shift"))
    counts = F.transform(
        F.filter(F.split(F.trim(F.col("value")), " ", -1), lambda x: x != F.lit("")),
        lambda x: x.cast("double"),
    )
    return numbered.select("line_id", counts.alias("counts"))
