"""Counting quotient filters over 64-bit fingerprints, built per partition and merged without loss.

A filter holds fingerprints that share their first bits, its shard.  The bits
after them, about as many as the filter has entries in powers of two, are an
entry's quotient; only the rest, the remainder, is stored.  Entries lie sorted,
and one bit for each entry and each quotient tells which remainders belong to
which quotient.  Counts are stored only for entries that came more than once.
An entry so takes some six bytes, count included.

Filters of one shard merge by sorting their remainders together and adding the
counts, so the merged filter holds exactly the counts of all rows.  Equal
fingerprints leave a task as one entry, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Expected entries of one merged filter; the number of shards grows with the rows.
ENTRIES_PER_SHARD = 1 << 15
#: Entries after which a full filter leaves its task and another begins.
_FULL = 1 << 21


def shard_bits(rows: int) -> int:
    return max(4, (rows // ENTRIES_PER_SHARD).bit_length())


def _layout(entries: int, bits: int) -> tuple[int, int, int]:
    """Bits of the quotients and remainders of a filter, and bytes of a remainder."""
    quotient = entries.bit_length()
    remainder = 64 - bits - quotient
    return quotient, remainder, -(-remainder // 8)


def packed(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes]:
    """A filter of sorted, different fingerprints with the same first ``bits`` bits: its quotients, remainders and counts."""
    quotient, _, width = _layout(len(fingerprints), bits)
    slots = np.zeros(len(fingerprints) + (1 << quotient), bool)
    slots[((fingerprints << np.uint64(bits)) >> np.uint64(64 - quotient)).astype(np.int64) + np.arange(len(fingerprints))] = True
    remainders = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    several = counts > 1
    return np.packbits(slots).tobytes(), remainders.tobytes(), np.packbits(several).tobytes() + counts[several].tobytes()


def unpacked(shard: int, entries: int, quotients: bytes, remainders: bytes, counts: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of a filter."""
    _, remainder, width = _layout(entries, bits)
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8))) - np.arange(entries)
    low = np.zeros((entries, 8), np.uint8)
    low[:, :width] = np.frombuffer(remainders, np.uint8).reshape(entries, width)
    low = low.view("<u8").ravel() & np.uint64((1 << remainder) - 1)
    flags = -(-entries // 8)
    total = np.ones(entries, np.int64)
    total[np.unpackbits(np.frombuffer(counts[:flags], np.uint8), count=entries).astype(bool)] = np.frombuffer(counts[flags:], np.int64)
    return np.uint64(shard << (64 - bits)) | quotient.astype(np.uint64) << np.uint64(remainder) | low, total


def _counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])) if len(order) else order
    return fingerprints[first], np.add.reduceat(counts, first) if len(order) else counts


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of the one 64-bit column that occur more than once, as column ``fingerprint``.

    ``rows`` is the (approximate) number of rows; it sets only into how many
    shards the filter is split, never what is counted.  Nulls are left out.
    """
    bits = shard_bits(rows)
    (column,) = fingerprints.columns

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def filters():
            shards = (held >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(shards, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(held))):
                parts = [int(shards[a]), int(b - a), *packed(held[a:b], counts[a:b], bits)]
                yield pa.RecordBatch.from_pydict(dict(zip(("shard", "entries", "quotients", "remainders", "counts"), [[p] for p in parts])), schema=layout)

        layout = pa.schema([("shard", pa.int64()), ("entries", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])
        for batch in batches:
            new = batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            held, counts = _counted(np.concatenate([held, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
            if len(held) > _FULL:
                yield from filters()
                held, counts = held[:0], counts[:0]
        yield from filters()

    def merge(table: pa.Table) -> pa.Table:
        filters = [unpacked(**row, bits=bits) for row in table.to_pylist()]
        values, total = _counted(*map(np.concatenate, zip(*filters)))
        return pa.table({"fingerprint": values[total > 1].view(np.int64)})

    return (
        fingerprints.select(column)
        .mapInArrow(build, "shard bigint, entries int, quotients binary, remainders binary, counts binary")
        .groupBy("shard")
        .applyInArrow(merge, "fingerprint bigint")
    )
