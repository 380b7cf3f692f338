"""A reproducible shuffle of a table into shards, without sorting by a random key."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import named
from topicflow.operators.ordinals import assign_dense_ids

#: Steps after which a walk through the cycle must have come back.  Numbers outside the range are fewer than the square
#: root of its size, so that even the unluckiest table of under 4,096 rows needs fewer; in larger ones each further step
#: is less likely than 1 in 64.
_STEPS = 64


def feistel(number: Column, rows: int, seed: int, rounds: int = 6) -> Column:
    """Where ``number`` (0 to ``rows`` - 1) goes in a permutation of that range.

    The number is written as two digits, (left, right), of mixed base a x b >=
    ``rows``.  Each round adds a hash of one digit to the other, which can be
    undone, so the rounds permute 0 to a x b - 1.  A result outside the range
    is permuted again until it falls inside (cycle walking).
    """
    a = isqrt(max(rows, 1) - 1) + 1
    b = -(-max(rows, 1) // a)

    def turn(i: int, to: str, by: str, size: int):
        """Round i: add a hash of digit ``by`` to digit ``to``."""

        def one(pair: Column) -> Column:
            moved = F.pmod(pair[to] + F.pmod(F.xxhash64(pair[by], F.lit(seed), F.lit(i)), F.lit(size)), F.lit(size))
            return F.struct(*((moved if x == to else pair[x]).alias(x) for x in ("left", "right")))

        return one

    def step(x: Column) -> Column:
        # Lambdas over one-element arrays name a value that is used twice, so that the expression stays short.
        pairs = F.array(F.struct(F.floor(x / b).alias("left"), (x % b).alias("right")))
        for i in range(rounds):
            pairs = F.transform(pairs, turn(i, "left", "right", a) if i % 2 == 0 else turn(i, "right", "left", b))
        return F.transform(pairs, lambda pair: pair["left"] * b + pair["right"])[0].cast("bigint")

    return F.aggregate(F.sequence(F.lit(2), F.lit(_STEPS)), step(number.cast("bigint")), lambda x, _: F.when(x < rows, x).otherwise(step(x)))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shuffle documents into ``shards`` of equal row counts.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0 without
    gaps).  Shards differ by one row at most.

    The row with number i, in the order of ids, goes to place p(i) of a seeded
    permutation; shard and slot are p mod ``shards`` and p div ``shards``.
    Anyone who knows a row's number can compute its place, and the same table,
    shards and seed always give the same shuffle, however it is partitioned.

    Null texts count as empty.  Null ids come first.  Rows that repeat an id
    are numbered by size and checksum; rows alike in these are interchangeable.
    An empty table gives an empty result; other columns are not read.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    rows = docs.select(
        named(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    numbered = assign_dense_ids(rows, ["doc_id", "size", "text_crc32"], "number")
    place = feistel(F.col("number"), docs.count(), seed)
    return numbered.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )
