"""Exact search for the vectors with the largest inner products, by distances to pivots.

With one more component each, all vectors get the same length, and the largest
inner product with a query is then the smallest distance to it.  Every vector
is kept under its nearest pivot, in annuli of rising distance.  A query looks
into its most promising annuli first.  The triangle inequality tells how near
any vector of another annulus can be, so all those that can't beat what has
been found are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.tables import named, small
from topicflow.session import checkpointed

#: Vectors of one cell (an annulus, or a part of one) at least; in large tables more, so that there are about _CELLS cells.
_CELL, _CELLS = 1024, 20_000
#: Queries that meet a cell in one task.
_QUERIES = 4096
#: Steps of distance by which annuli are cut.
_STEPS = 512


def search_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, pivots: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` best partners: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Components become ``floor(scale * x)`` and scores are exact integers.
    Queries are the rows where ``is_query`` (of the id) holds; every other row
    is a candidate for them.  Ties go to the smaller id.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do those of another length than most.  ``pivots`` are a hash sample of
    the vectors; which they are changes the time, not the result.  An empty
    table gives an empty result; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(named(id_col).cast("bigint").alias("vec_id"), named(vector_col).alias("x")).where(
        "vec_id is not null and x is not null and size(x) > 0 and forall(x, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    )
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = rows.where(F.size("x") == (length["n"] if length else 0)).select("vec_id", F.transform("x", lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("x"))
    whole = checkpointed(whole.withColumn("square", F.aggregate("x", F.lit(0.0), lambda s, c: s + c * c)))
    count, most = whole.agg(F.count(F.lit(1)), F.coalesce(F.max("square"), F.lit(0.0))).first()
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    centres = np.array([[*r["x"], np.sqrt(most - r["square"])] for r in sample])
    room = max(_CELL, count // _CELLS)

    def matrix(column) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy().reshape(len(column), -1)

    def distances(x: np.ndarray, last: np.ndarray) -> np.ndarray:
        x = np.column_stack([x, last])
        square = (x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T
        return np.sqrt(np.maximum(square, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = distances(matrix(batch.column(1)), np.sqrt(np.maximum(most - batch.column(2).to_numpy(), 0)))
                pivot = far.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(pivot.astype(np.int32)), pa.array(far[np.arange(len(pivot)), pivot])], ["vec_id", "x", "pivot", "far"]
                )

    step = 2 * np.sqrt(most) / _STEPS + 1e-9
    placed = checkpointed(
        whole.mapInArrow(place, "vec_id bigint, x array<double>, pivot int, far double").withColumn("step", F.floor(F.col("far") / step).cast("int"))
    )
    # Steps join into annuli of about ``room`` vectors; a step with more is dealt out over several cells.
    steps = placed.groupBy("pivot", "step").agg(F.count(F.lit(1)).alias("n"), F.min("far").alias("low"), F.max("far").alias("high"))
    before = F.sum("n").over(Window.partitionBy("pivot").orderBy("step")) - F.col("n")
    steps = checkpointed(steps.withColumn("annulus", F.floor(before / room).cast("int")).withColumn("parts", F.ceil(F.col("n") / room).cast("int")))
    cells = (
        steps.groupBy("pivot", "annulus").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("parts").alias("parts"), F.sum("n").alias("n"))
        .orderBy("pivot", "annulus").toPandas()  # about _CELLS rows at most
    )
    indexed = placed.join(F.broadcast(steps.select("pivot", "step", "annulus", "parts")), ["pivot", "step"]).select(
        "vec_id", "x", "pivot", "annulus", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")
    )
    pivot, low, high, size = (cells[c].to_numpy() for c in ("pivot", "low", "high", "n"))
    annulus, parts = cells["annulus"].to_numpy(), cells["parts"].to_numpy()

    def choose(first: bool):
        """Which annuli a query visits: first the nearest, then all others that its bound does not rule out."""

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    x = matrix(part.column(1))
                    far = distances(x, np.zeros(len(x)))[:, pivot]
                    nearest = np.maximum(0, np.maximum(far - high, low - far))
                    order = np.argsort(nearest + 1e-6 * far, axis=1, kind="stable")
                    held = np.cumsum(size[order], axis=1)
                    tried = np.zeros(nearest.shape, bool)
                    np.put_along_axis(tried, order, held - size[order] <= k, axis=1)  # enough for k partners besides itself
                    if not first:
                        bound = part.column(2).to_numpy(zero_copy_only=False).astype(float)
                        reach = np.sqrt(np.maximum(0, (x * x).sum(1) + most - 2 * np.nan_to_num(bound, nan=-np.inf)))
                        tried = ~tried & (nearest <= reach[:, None] * (1 + 1e-9) + 1e-6)
                    query, cell = np.nonzero(tried)
                    times = parts[cell]
                    query, cell = np.repeat(query, times), np.repeat(cell, times)
                    number = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(query)), part.column(1).take(pa.array(query)),
                            *(pa.array(c.astype(np.int32)) for c in (pivot[cell], annulus[cell], number)),
                        ],
                        ["query_id", "q", "pivot", "annulus", "part"],
                    )

        return visits

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids = candidates.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], matrix(candidates.column("x"))[order]
        asked, q = queries.column("query_id").to_numpy(), matrix(queries.column("q"))
        out = []
        for at in range(0, len(asked), 256):
            scores = q[at : at + 256] @ x.T
            scores[asked[at : at + 256, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, 1)
            real = np.isfinite(score)
            out.append((np.repeat(asked[at : at + 256], real.sum(1)), ids[best][real], score[real].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    n_blocks = max(1, -(-whole.where(is_query).count() // _QUERIES))
    block = F.pmod(F.xxhash64(F.lit("block"), "query_id"), F.lit(n_blocks)).cast("int")
    cell = ["pivot", "annulus", "part", "block"]

    def search(queries: DataFrame, first: bool) -> DataFrame:
        visits = queries.mapInArrow(choose(first), "query_id bigint, q array<double>, pivot int, annulus int, part int").withColumn("block", block)
        met = checkpointed(visits.select(*cell).distinct())  # vectors go only to blocks with a query that visits their cell
        return checkpointed(
            indexed.join(small(met), cell[:3]).groupBy(*cell).cogroup(visits.groupBy(*cell)).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = whole.where(is_query).select("vec_id", "x").distinct()
    found = search(queries, True)
    bounds = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    rest = search(queries.join(bounds, "vec_id", "left").select("vec_id", "x", "bound"), False)
    return (
        found.union(rest)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
