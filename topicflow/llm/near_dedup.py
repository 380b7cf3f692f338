"""Near-duplicate documents by Order MinHash and banded alignment.

Every text becomes a list of sketches.  One sketch takes the few labelled
shingles with the smallest hashes and keeps them in text order, so that two
texts share it the likelier the closer they are in edits, not just in
vocabulary.  Texts that share a sketch are candidates, and an alignment of
their shingles decides.

Candidates are found without listing all pairs of a large bucket:

1. every text is aligned with one hub of each bucket it falls into, and the
   hits are joined into classes;
2. texts that still lie in another class than the hub of their bucket are
   compared with every text of the bucket that lies in another class than
   theirs.

No bucket is capped.  Pairs left out are those whose texts are already in one
class, so that a link between them would change nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components
from topicflow.llm.hashing import chunks, labelled_shingles, mix
from topicflow.llm.tables import named, small
from topicflow.session import checkpointed

#: A text's smallest shingle hashes, kept to thin out the candidates of step 2.  Up to this size they are all of them.
_SAMPLE = 512
#: Standard deviations by which a sample may fall short of the threshold.
_SLACK = 4
#: Texts of up to this many shingles get _MORE further sketches of two minima: with few shingles, one change spoils many sketches.
_SHORT, _MORE = 16, 8
#: Bins of a coarser and cheaper estimate, four bits each, in four longs.
_BINS = 64

#: When entry a of a bucket, which is outside its hub's class, has to be aligned with entry b.
_CLOSE = (
    "a.band = b.band and a.key = b.key and a.class <> b.class"
    # Two outsiders meet once; the hub's class meets each outsider.
    " and (b.settled or a.node < b.node)"
    " and least(a.n, b.n) >= {threshold} * greatest(a.n, b.n)"
    " and " + " + ".join(
        f"bit_count((x{i} | shiftrightunsigned(x{i}, 1) | shiftrightunsigned(x{i}, 2) | shiftrightunsigned(x{i}, 3)) & 1229782938247303441)".replace(
            f"x{i}", f"(a.s{i} ^ b.s{i})"
        )
        for i in range(4)
    ) + f" <= {_BINS} - {{agreeing}}"
    # They meet in the first bucket that they share, not in each.
    " and array_position(zip_with(a.keys, b.keys, (x, y) -> x = y), true) = a.band + 1"
    # The shingles that a linked pair has in common at least, as far as the samples show them; whole texts show all.
    " and size(array_intersect(a.sample, b.sample)) >= {fraction} * (a.n + b.n) / 2 - 0.001"
    f" + if(greatest(a.n, b.n) <= {_SAMPLE}, 0, {{fraction}} * (a.n + b.n) / 2 * ({_SAMPLE} / greatest(a.n, b.n) - 1)"
    f" - {_SLACK} * sqrt({_SAMPLE} * {{fraction}} * (1 - {{fraction}}) * (1 - {_SAMPLE} / greatest(a.n, b.n))))"
)


def bins_agreeing(threshold: float) -> int:
    """In how many bins two texts of this similarity agree at least; they agree in fewer about once in 100,000 times."""
    alike = threshold + (1 - threshold) / 16  # four bits are also equal by chance
    return max(0, round(_BINS * alike - 4.5 * np.sqrt(_BINS * alike * (1 - alike))))


def order_sketches(shingles: np.ndarray, at: np.ndarray, sketches: int, minima: int) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have any shingle, and those texts' sketches.  The arguments are as ``labelled_shingles`` returns them."""
    has = np.diff(at) > 0
    keys = np.zeros((int(has.sum()), sketches), np.uint64)
    if not has.any():
        return has, keys
    starts, sizes = at[:-1][has], np.diff(at)[has]
    index = np.arange(len(shingles))
    most = np.uint64(2**64 - 1)
    for i in range(sketches):
        left = mix(shingles ^ np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        places = np.full((len(starts), minima), len(shingles))
        for j in range(minima):
            least = np.minimum.reduceat(left, starts)
            hit = left == np.repeat(least, sizes)
            place = np.minimum.reduceat(np.where(hit, index, len(shingles)), starts)
            places[:, j] = np.where(least == most, len(shingles), place)  # fewer shingles than minima
            left[place] = most
        places.sort(axis=1)
        chosen = np.append(shingles, np.uint64(0))[places]
        key = np.full(len(starts), i + 1, np.uint64)
        for j in range(minima):
            key = mix(key + np.uint64(j + 1)) + chosen[:, j]
        keys[:, i] = mix(key)
    return has, keys


def all_sketches(shingles: np.ndarray, at: np.ndarray, sketches: int, minima: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's sketches one after the other, and where each text's begin; short texts have more of them."""
    has, keys = order_sketches(shingles, at, sketches, minima)
    sizes = np.diff(at)
    short = has & (sizes <= _SHORT)
    more = order_sketches(shingles[np.repeat(short, sizes)], np.concatenate([[0], np.cumsum(sizes[short])]), _MORE, min(2, minima))[1]
    starts = np.concatenate([[0], np.cumsum(has * sketches + short * _MORE)])
    out = np.zeros(starts[-1], np.uint64)
    out[starts[:-1][has][:, None] + np.arange(sketches)] = keys
    out[starts[:-1][short][:, None] + sketches + np.arange(_MORE)] = more
    return out, starts


def _marks(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One text's coarse bins, packed into four longs, and its sample of hashes.

    One permutation is split into bins, of which each keeps four bits of its smallest hash.
    """
    hashes = np.sort(mix(shingles))
    least = np.zeros(_BINS, np.uint64)
    places, first = np.unique((hashes & np.uint64(_BINS - 1)).astype(np.int64), return_index=True)
    least[places] = hashes[first] >> np.uint64(6) & np.uint64(15)
    packed = np.bitwise_or.reduce(least.reshape(4, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=1)
    return packed.view(np.int64), (hashes[:_SAMPLE] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _increasing(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if np.all(places[1:] > places[:-1]):
        return len(places)
    tails: list[int] = []
    for x in places.tolist():
        i = bisect_left(tails, x)
        tails[i : i + 1] = [x]
    return len(tails)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shared labelled shingles in the same order, as a part of all shingles of either text.

    ``a`` and ``b`` are ``labelled_shingles`` of one text each.  Their hashes
    are unique, so the best alignment is the longest increasing run of matched
    places.  Matches off the diagonal by more than a pair at ``threshold`` can
    be are outside the band.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int(np.ceil((1 - threshold) * (len(a) + len(b)))) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    shared = _increasing(j[np.argsort(i)]) if len(i) else 0
    return shared / max(1, len(a) + len(b) - shared)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    words: int = 5,
    sketches: int = 12,
    minima: int = 3,
) -> DataFrame:
    """One row per document with its class of near copies.

    Columns: ``doc_id``, ``class_id`` (the smallest id of the class),
    ``class_size``, ``n_links`` (verified links of its text; 0 if it has
    none), ``kept`` (true for the document that stands for the class) and
    ``text_sha256``, which tells rows apart that repeat an id.

    Two texts are linked if their shingles of ``words`` words, aligned in
    order, are alike to ``threshold``; classes join linked texts.  Letters'
    case and punctuation do not count.  At a similarity of exactly 0.8 a pair
    shares no sketch about once in 5,000 times, and one of texts under 20 words
    once in a million; closer pairs are missed less often still, and a third
    text often links those that are.

    Equal texts are in one class always, empty and null texts (equal to each
    other) too.  Rows with a null id are left out: nothing could name them.
    An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(named(id_col).alias("doc_id"), F.coalesce(named(text_col), F.lit("")).alias("text")).where(
        "doc_id is not null"
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(2)):
                keys, starts = all_sketches(*labelled_shingles(data, offsets, words), sketches, minima)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(lists)) for i in (0, 1)), lists],
                    ["doc_id", "digest", "keys"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = checkpointed(
        rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.lower("text").alias("text")).mapInArrow(
            sketch, f"doc_id {id_type}, digest binary, keys array<bigint>"
        )
    )
    # One node per distinct text; copies come back at the end.
    nodes = checkpointed(
        sketched.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    )
    buckets = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    hubs = (
        buckets.groupBy("band", "key")
        .agg(F.min_by("node", F.xxhash64("node", "band")).alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    held = checkpointed(buckets.join(hubs, ["band", "key"]).select("band", "key", "node", "hub"))

    # Texts that share any sketch: their shingles are worked out once and kept.
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                hashes, at = labelled_shingles(data, offsets, words)
                each = [hashes[x:y] for x, y in zip(at[:-1], at[1:])]
                bins, samples = zip(*map(_marks, each))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(each)),
                        pa.array([x.astype(np.uint32).tobytes() for x in each], pa.binary()),  # half of a hash will do between two texts
                        pa.array([len(x) for x in each], pa.int32()),
                        *(pa.array([x[i] for x in bins], pa.int64()) for i in range(4)),
                        pa.array(samples, pa.list_(pa.int32())),
                    ],
                    ["node", "shingles", "n", "s0", "s1", "s2", "s3", "sample"],
                )

    shared = checkpointed(held.select("node").distinct())
    shingled = checkpointed(
        rows.select(F.col("doc_id").alias("node"), F.lower("text").alias("text"))
        .join(small(shared), "node", "left_semi")
        .mapInArrow(shingle, f"node {id_type}, shingles binary, n int, s0 bigint, s1 bigint, s2 bigint, s3 bigint, sample array<int>")
    )

    first = _verified(
        held.where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), shingled, threshold
    )
    classes = connected_components(first)
    known = lambda col: classes.select(F.col("node").alias(col), F.col("component").alias(f"{col}_class"))
    placed = checkpointed(
        held.join(known("node"), "node", "left")
        .join(known("hub"), "hub", "left")
        .select(
            "band", "key", "node", F.coalesce("node_class", "node").alias("class"),
            (F.coalesce("node_class", "node") == F.coalesce("hub_class", "hub")).alias("settled"),
        )
    )
    outside = placed.where("not settled")
    marks = shingled.drop("shingles").join(nodes.select("node", "keys"), "node")
    a = outside.join(marks, "node").alias("a")
    b = placed.join(outside.select("band", "key").distinct(), ["band", "key"], "left_semi").join(marks, "node").alias("b")
    second = a.join(b, F.expr(_CLOSE.format(threshold=threshold, fraction=2 * threshold / (1 + threshold), agreeing=bins_agreeing(threshold)))).select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")
    )
    second = _verified(second, shingled, threshold)

    links = first.union(second).distinct()
    classes = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    named_nodes = nodes.select("digest", "node", "copies").join(classes, "node", "left").join(degree, "node", "left").select(
        "digest", "copies", F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )
    sizes = named_nodes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    return (
        sketched.select("doc_id", "digest")
        .join(named_nodes.join(sizes, "class_id"), "digest")
        .select("doc_id", "class_id", "class_size", "n_links", (F.col("doc_id") == F.col("class_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    )


def _verified(pairs: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingles are alike to ``threshold``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(i)] for i in (2, 3)]
            alike = [aligned_similarity(x, y, threshold) >= threshold for x, y in zip(*sides)]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    id_type = pairs.schema["a"].dataType.simpleString()
    side = lambda name: shingled.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    return checkpointed(
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(align, f"a {id_type}, b {id_type}")
    )
