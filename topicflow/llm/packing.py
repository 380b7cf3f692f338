"""Packing tokenized documents into sequences of one length with little padding.

Documents are cut into windows of full length; what is left of each is a
shorter piece.  Only the *histogram* of piece lengths, a few hundred numbers,
reaches the driver.  There, all shallow combinations of length classes that
fill a window exactly are enumerated, non-negative least squares finds how
often to use each, and the counts are rounded down.  A greedy pass over the
remaining histogram packs the rest.  The outcome is a small table that tells
the n-th piece of a length class its sequence, so the pieces themselves are
placed by a join, wherever they lie.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.hashing import chunks
from topicflow.llm.tables import named
from topicflow.llm.tokens import encode
from topicflow.session import checkpointed

def _nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimizes ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-8 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (fit <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - fit[low], 1e-300))
            x += step * (fit - x)
            active &= x > 1e-10
            x[~active] = 0
        x = fit
    return x


def plan_sequences(histogram: np.ndarray, depth: int) -> list[tuple[dict[int, int], int]]:
    """Templates that use up ``histogram`` (pieces by length class; the last class fills a sequence alone).

    Each template maps length classes to the number of pieces, with the number of sequences made by it.
    """
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [({full: 1}, int(left[full]))]
    left[full] = 0
    have = np.flatnonzero(left).tolist()
    fills = [
        (*c, full - sum(c))
        for n in range(1, depth)
        for c in combinations_with_replacement(have, n)
        if full - sum(c) >= c[-1] and left[full - sum(c)]
    ]
    if fills:
        uses = np.zeros((full, len(fills)))
        for i, c in enumerate(fills):
            np.add.at(uses[:, i], list(c), 1)
        for i, n in enumerate(_nonnegative_least_squares(uses, left[:full].astype(float))):
            need = np.flatnonzero(uses[:, i])
            n = min(int(n), int((left[need] // uses[need, i]).min()))
            if n:
                plan.append(({int(c): int(uses[c, i]) for c in need}, n))
                left[need] -= (n * uses[need, i]).astype(np.int64)
    while left.any():
        room, template = full, {}
        while (fit := np.flatnonzero(left[: room + 1] > [template.get(c, 0) for c in range(room + 1)])).size:
            template[int(fit[-1])] = template.get(int(fit[-1]), 0) + 1
            room -= int(fit[-1])
        n = min(int(left[c]) // k for c, k in template.items())
        plan.append((template, n))
        for c, k in template.items():
            left[c] -= n * k
    return [(t, n) for t, n in plan if n]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 4096,
    end_id: int = 2,
    classes: int = 128,
    depth: int = 3,
) -> DataFrame:
    """Where each piece of each document goes.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the piece's ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (ids of the document, with the closing
    ``end_id``), ``sequence_id`` and ``offset`` (place in the sequence).

    ``tokenizer`` is the path of a tokenizer file; without one it is
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.  Lengths are
    planned in ``classes`` steps, by combinations of up to ``depth`` pieces.

    Null and empty texts have the closing id alone.  Repeated ids are packed
    as separate documents.  An empty table gives an empty result; other
    columns are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    step = -(-length // classes)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(classes + 1, np.int64)
        for batch in batches:
            for first, _, offsets in chunks(batch.column(1)):
                part = batch.slice(first, len(offsets) - 1)
                source, rows = [], []
                for i, ids in enumerate(encode([x or "" for x in part.column(1).to_pylist()], path)):
                    ids = ids.tobytes() + end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start : start + 4 * length]
                        kind = -(-len(piece) // (4 * step))
                        source.append(i)
                        rows.append((start // 4, len(piece) // 4, crc32(piece), len(ids) // 4, kind, seen[kind]))
                        seen[kind] += 1
                columns = np.array(rows, np.int64).reshape(-1, 6).T
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(source)), *map(pa.array, columns)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind", "nth"]
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    pieces = checkpointed(
        rows.mapInArrow(cut, f"doc_id {id_type}, " + ", ".join(f"{x} bigint" for x in names[1:])).withColumn("task", F.spark_partition_id())
    )
    # A piece's rank in its class: those of earlier tasks come first.
    tasks = pieces.groupBy("kind", "task").agg(F.count(F.lit(1)).alias("n"))
    before = tasks.withColumn("before", F.sum("n").over(Window.partitionBy("kind").orderBy("task")) - F.col("n")).drop("n")
    histogram = np.zeros(classes + 1, np.int64)
    for kind, n in tasks.groupBy("kind").agg(F.sum("n")).collect():  # at most one row a class
        histogram[kind] = n
    places, sequence, used = [], 0, np.zeros(classes + 1, np.int64)
    for template, n in plan_sequences(histogram, depth):
        slot = 0
        for kind, k in template.items():
            places.append((kind, int(used[kind]), int(used[kind]) + n * k, k, sequence, slot))
            used[kind] += n * k
            slot += k
        sequence += n
    places = docs.sparkSession.createDataFrame(places, "kind bigint, first bigint, past bigint, each bigint, sequence bigint, slot bigint")
    rank = F.col("nth") + F.col("before")
    turn = F.col("rank") - F.col("first")
    return (
        pieces.join(before, ["kind", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(places).withColumnRenamed("kind", "of"), F.expr("kind = of and rank >= first and rank < past"))
        .select(
            *names[:5],
            (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("slot") + turn % F.col("each")).alias("slot"),
        )
        .withColumn("offset", F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot")) - F.col("length"))
        .drop("slot")
    )


def token_sequences(
    docs: DataFrame, pieces: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2
) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from ``pack_documents``'s pieces of the same documents.

    Ids of documents must be unique here.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            encoded = encode([x or "" for x in batch.column(0).to_pylist()], path)
            for ids, start, length in zip(encoded, *(batch.column(i).to_pylist() for i in (1, 2))):
                ids = ids.tolist() + [end_id]
                out.append(ids[start : start + length])
            yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(4), pa.array(out, pa.list_(pa.int32()))], ["sequence_id", "offset", "ids"])

    return (
        docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
        .join(pieces, "doc_id")
        .select("text", "start", "length", "sequence_id", "offset")
        .mapInArrow(cut, "sequence_id bigint, offset bigint, ids array<int>")
        .groupBy("sequence_id")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids"))
    )
