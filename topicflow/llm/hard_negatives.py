"""Hard negatives for contrastive training: near rows of another label, but not too near.

Every vector is turned by one random rotation and kept as the signs of its
components, one bit each, with its alignment: the length of its projection on
the sign vector.  Counting common bits gives the same projection of an anchor,
and so an estimate of the inner product.  What both projections leave out is
bounded by the Cauchy-Schwarz inequality, so the estimate comes with an interval
that always holds the true product.  Only rows whose interval reaches what is
looked for are multiplied out, in whole numbers; no partner is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.vectors import matrix, stored, whole_vectors

#: Most rows of a cell and most anchors of a block; each task compares one of each.
_CELL, _BLOCK = 32_768, 32_768
#: Least rows of a cell, so that small tables still keep several tasks busy.
_LEAST = 1_024
#: Bits to which an anchor's rotated components are rounded.
_PLANES = 8


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def sign_codes(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes of the rows of ``x``, and each row's alignment with its code's unit vector."""
    turned = x @ turn
    return _packed(turned > 0), np.abs(turned).sum(1) / np.sqrt(x.shape[1])


def product_bounds(codes: np.ndarray, alignment: np.ndarray, square: np.ndarray, anchor: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, an estimate of its inner product with ``anchor`` and how far the true one can be from it.

    ``square`` holds the rows' squared lengths.
    """
    q = anchor @ turn
    low, step = q.min(), (np.ptp(q) or 1.0) / (2**_PLANES - 1)
    levels = np.rint((q - low) / step).astype(np.int64)
    rounded = low + step * levels
    planes = _packed((levels >> np.arange(_PLANES)[:, None] & 1).astype(bool))
    common = sum((np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << j) for j, plane in enumerate(planes))
    along = (2 * (low * np.bitwise_count(codes).sum(1, dtype=np.int64) + step * common) - rounded.sum()) / np.sqrt(len(q))
    length = np.sqrt(rounded @ rounded)
    missing = np.sqrt(np.maximum(square - alignment**2, 0) * np.maximum(length**2 - along**2, 0)) + np.sqrt(square) * np.linalg.norm(q - rounded)
    return alignment * along, missing + 1e-9 * (1 + np.sqrt(square) * length)  # the last term covers rounding of doubles


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a band of scores.

    A score is the inner product with the anchor after components c became
    ``floor(scale * c)``.  Positives are the rows of the anchor's label with the
    highest scores.  Negatives have another label and score between
    ``band[0]`` and ``band[1]`` percent of the positive, so that they are hard
    but unlikely to be unmarked positives.  Ties go to the smaller id; an anchor
    with fewer partners gets those it has.  ``is_anchor`` is a condition on
    ``id``.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows without an id or label, and vectors that are null, hold null or
    non-finite components or have another length than most take no part.  Rows
    that share an anchor's id are no partners of it, and of rows that share id
    and label only one counts.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, vector_col, id=("bigint", id_col), label=("string", label_col)).where("id is not null and label is not null")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(2)).astype(float)
                codes, alignment = sign_codes(x, rotation(x.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([c.tobytes() for c in codes]), pa.array(alignment)], ["id", "label", "x", "code", "alignment"]
                )

    coded = stored(rows.mapInArrow(encode, "id bigint, label string, x array<bigint>, code binary, alignment double"), "sign_codes")
    anchors = coded.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "x")).alias("a")).select("id", "a.label", "a.x")
    count, asked = coded.count(), anchors.count()
    # Each row goes to every block of anchors.  A copy is then compared with _BLOCK anchors, which outweighs by far what it costs to send.
    cells = max(1, -(-count // _CELL), min(spark.sparkContext.defaultParallelism, count // _LEAST))
    blocks = max(1, -(-asked // _BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64(F.lit(own), "id"), F.lit(n)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("cell", "block")

    def compared(asking: DataFrame, choose, schema: str) -> DataFrame:
        """``choose`` called in one task for each cell of rows and block of anchors."""

        def meet(cell: pa.Table, block: pa.Table) -> pa.Table:
            found = []
            if len(cell) and len(block):
                cell = cell.sort_by([("id", "ascending"), ("alignment", "ascending")])
                ids, label = cell["id"].to_numpy(), cell["label"].to_numpy()
                keep = np.r_[True, (ids[1:] != ids[:-1]) | (label[1:] != label[:-1])]
                ids, label, x = ids[keep], label[keep], matrix(cell["x"])[keep]
                codes = np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint64).reshape(len(keep), -1)[keep]
                alignment, square = cell["alignment"].to_numpy()[keep], (x.astype(float) ** 2).sum(1)
                turn, q = rotation(x.shape[1]), matrix(block["x"])
                for anchor, vector in zip(block.drop_columns(["x", "cell", "block"]).to_pylist(), q):
                    same = (label == anchor["label"]) & (ids != anchor["id"])
                    estimate, spread = product_bounds(codes, alignment, square, vector.astype(float), turn)
                    found += choose(anchor, ids, same, (label != anchor["label"]) & (ids != anchor["id"]), estimate, spread, lambda at: x[at] @ vector)
            names = [column.split()[0] for column in schema.split(", ")]
            return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(names)})

        return dealt(coded, "cell", cells, "block", blocks).cogroup(dealt(asking, "block", blocks, "cell", cells)).applyInArrow(meet, schema)

    def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((ids, -scores))[:k]

    def nearest(anchor: dict, ids, same, other, estimate, spread, score) -> list[tuple]:
        at = np.flatnonzero(same)
        if len(at) > positives:
            # The k-th best of some promising rows is a score that any better partner has to reach.
            tried = at[np.argsort(-estimate[at], kind="stable")[: 4 * positives]]
            at = at[estimate[at] + spread[at] >= np.sort(score(tried))[-positives]]
        scores = score(at)
        return [(anchor["id"], int(ids[at[i]]), int(scores[i])) for i in best(ids[at], scores, positives)]

    def hard(anchor: dict, ids, same, other, estimate, spread, score) -> list[tuple]:
        wanted = [(p["id"], p["score"], -(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in anchor["positives"]]
        wanted = [w for w in wanted if w[2] <= w[3]]
        if not wanted:
            return []
        top = max(high for *_, high in wanted)
        at = np.flatnonzero(other & (estimate - spread <= top))
        tried = at[estimate[at] <= top]
        seen = score(tried[np.argsort(-estimate[tried], kind="stable")[: 16 * negatives]])
        reach = []
        for *_, low, high in wanted:
            inside = np.sort(seen[(seen >= low) & (seen <= high)])
            reach.append(inside[-negatives] if len(inside) >= negatives else low)
        at = at[estimate[at] + spread[at] >= min(reach)]
        scores, found = score(at), []
        for positive, value, low, high in wanted:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            found += [(anchor["id"], positive, value, int(ids[at[i]]), int(scores[i])) for i in inside[best(ids[at[inside]], scores[inside], negatives)]]
        return found

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    partners = compared(anchors, nearest, "anchor_id bigint, id bigint, score bigint")
    partners = partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    lists = partners.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))
    asking = stored(anchors.join(lists, anchors["id"] == lists["anchor_id"]).select("id", "label", "x", "positives"), "anchors")
    found = compared(asking, hard, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
