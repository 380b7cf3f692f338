"""Removing passages that repeat across documents.

A suffix array of the whole corpus would show every repeated passage as a run
of neighbours with a long common prefix, but its tuples take over ten times
the text's own size.  Here a sample of strings stands for all of them, and
hashes stand for their bytes:

1. *Sample.*  All strings of ``width`` bytes whose smallest gram is the same,
   side by side in the text, make one block.  Every repeated string has the
   same smallest gram in each of its places, so blocks are a sample that never
   misses a repeat.
2. *Sort.*  Block tuples (gram, hash of the whole block, document) go through
   Spark's shuffle, which spills to disk, and are sorted range by range.
   Neighbours with equal grams and blocks repeat as a whole.
3. *Induce.*  Blocks that share the gram alone reach past the end of a common
   passage.  Only their strings are sorted one by one, dealt out by their own
   hashes.

Each task first settles what its own texts show.  Of a gram or string that is
common everywhere it passes on one tuple, so no range has to hold all places
of a common phrase.

The result is the same as if all strings of the corpus had been compared, as
long as no two different ones have the same 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.hashing import chunks, mix, prefix_hash, slice_hash, window_hash
from topicflow.llm.tables import named
from topicflow.session import checkpointed

#: Bytes of text whose tuples one sort range takes: some 200,000 blocks.
_TEXT_PER_RANGE = 3 << 20
#: Strings that one range of the induction takes, about.
_STRINGS_PER_RANGE = 1 << 17
#: Bytes of text whose findings are put together at once.
_TEXT_PER_BUCKET = 8 << 20
#: Tuples that a task gathers before it settles and passes them on.
_HELD = 1 << 19
#: Bytes of text that are looked at together; each takes some hundred bytes of working memory.
_TOGETHER = 1 << 18
_GRAM = 20
#: Stands for a block's number in tuples that only tell that their gram is shared.
_NOTICE = (1 << 32) - 1


def _slide(x: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = choose(x[: len(x) - step], x[step:])
        done += step
    return x


def _blocks(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Blocks of all texts: text, number in the text, first and last string's start, gram and hash."""
    gram = min(_GRAM, width)
    if len(data) < width:
        return (*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    prefix = prefix_hash(data)
    least = _slide(window_hash(prefix, gram), width - gram + 1, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(least)] == text[width - 1 :]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(least)) - 1
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    text = text[starts]
    number = np.arange(len(starts)) - np.searchsorted(text, text)
    return text, number, starts - offsets[text], ends - offsets[text], least[starts], slice_hash(prefix, starts, ends + width)


def _short(x: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of all values: first the lowest of each, then the next, as such runs compress well."""
    return x.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _long(parts: list[bytes], size: int) -> np.ndarray:
    out = np.zeros((sum(map(len, parts)) // size, 8), np.uint8)
    at = 0
    for part in parts:
        n = len(part) // size
        out[at : at + n, :size] = np.frombuffer(part, np.uint8).reshape(size, n).T
        at += n
    return out.view(np.uint64).ravel()


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _repeats(ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which of the tuples, sorted by ``keys`` and id, have keys that a smaller id has too."""
    new = np.flatnonzero(_starts(*keys))
    return ids > np.repeat(ids[new], np.diff(np.append(new, len(ids))))


def _shared(ids: np.ndarray, grams: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """Which of the sorted tuples have a gram that stands in different blocks and documents."""
    if not len(ids):
        return np.zeros(0, bool)
    new = np.flatnonzero(_starts(grams))
    several = np.add.reduceat(_starts(grams, wholes), new, dtype=np.int64) > 1
    return np.repeat(several & (np.minimum.reduceat(ids, new) < np.maximum.reduceat(ids, new)), np.diff(np.append(new, len(ids))))


def _packed(ranges: np.ndarray, ids: np.ndarray, marks: np.ndarray, places: np.ndarray, *keys: tuple[np.ndarray, int]) -> list[tuple]:
    """One row a range: its number, then the low bytes of all columns, by id and place.  Keys are given with their size."""
    order = np.lexsort((places, ids, ranges))
    ranges = ranges[order]
    at = np.flatnonzero(_starts(ranges))
    columns = [(v[order], size) for v, size in ((ids, 8), (marks, 2), (places, 4), *keys)]
    return [(int(ranges[a]), *(_short(v[a:b], size) for v, size in columns)) for a, b in zip(at, np.append(at[1:], len(ranges)))]


def _own_range(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A range below zero, for tuples that are settled already and only need to reach their documents.

    It follows from the places themselves, as tasks that share a passage would meet in a range chosen by its hash.
    """
    return np.full(len(ids), -1 - int(mix(ids.astype(np.uint64) ^ (places.astype(np.uint64) << np.uint64(32))).sum(dtype=np.uint64) >> np.uint64(34)))


def _by_document(ids: np.ndarray, marks: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """Id, mark and values of each document."""
    order = np.lexsort((marks, ids))
    ids, marks = ids[order], marks[order]
    at = np.flatnonzero(_starts(ids, marks))
    for a, b in zip(at, np.append(at[1:], len(ids))):
        yield (int(ids[a]), int(marks[a]), *(v[order[a:b]] for v in values))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """What is left of every document without the passages that a document of smaller id has too.

    A byte goes if any string of ``width`` bytes that covers it also starts in
    a document with a smaller id.  Strings are judged on the input as it
    stands, overlaps count, and no string runs from one document into the next.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (the removed stretches, as
    ``start`` and ``end`` in UTF-8 bytes, ``end`` not included) and ``kept``
    (the rest, as bytes: a cut may fall inside a character).

    Ids are whole numbers.  Null texts count as empty.  Rows without an id
    stay whole and take nothing from others.  Rows that repeat an id don't
    count as smaller than each other.  An empty table gives an empty result;
    other columns are not read.
    """
    texts = docs.select(named(id_col).cast("bigint").alias("doc_id"), F.coalesce(named(text_col), F.lit("")).alias("text"))
    # Rows that repeat an id are told apart by a mark.  Mostly there are none, and no tuple has to carry one.
    repeated = not texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    texts = texts.withColumn("mark", F.xxhash64("text").bitwiseAND(65535).cast("int") if repeated else F.lit(0))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(size / _TEXT_PER_RANGE + 1))))
    shift = np.uint64(64 - bits)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def ranges() -> pa.RecordBatch:
            ids, marks, numbers, grams, wholes = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((ids, wholes, grams))
            ids, marks, numbers, grams, wholes = (x[order] for x in (ids, marks, numbers, grams, wholes))
            # Of blocks that are alike in this task, only the smallest document's is open.  If its gram is seen to be shared, that is settled too.
            whole = _repeats(ids, grams, wholes)
            partly = np.zeros(len(ids), bool)
            partly[~whole] = _shared(ids[~whole], grams[~whole], wholes[~whole])
            n = np.flatnonzero(whole | partly)
            rows = _packed(_own_range(ids[n], numbers[n]), ids[n], marks[n], numbers[n], (grams[n], 0), (whole[n], 1))
            # The other tasks still have to know of a shared gram: one of its blocks tells them.
            shared = np.flatnonzero(partly)
            notices = shared[_starts(grams[shared])]
            numbers[notices] = _NOTICE
            n = np.sort(np.concatenate([np.flatnonzero(~whole & ~partly), notices]))
            rows += _packed((grams[n] >> shift).astype(np.int64), ids[n], marks[n], numbers[n], (grams[n], 4), (wholes[n], 6))
            return _batch(rows, ["range", "ids", "marks", "numbers", "grams", "wholes"])

        for batch in batches:
            ids, marks = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for first, data, offsets in chunks(batch.column(2), _TOGETHER):
                text, number, _, _, grams, wholes = _blocks(data, offsets, width)
                held.append((ids[first + text], marks[first + text], number, grams, wholes))
                if sum(len(x[0]) for x in held) > _HELD:
                    yield ranges()
        if sum(len(x[0]) for x in held):
            yield ranges()

    def sort(table: pa.Table) -> pa.Table:
        ids, marks, numbers = (_long(table.column(c).to_pylist(), size) for c, size in (("ids", 8), ("marks", 2), ("numbers", 4)))
        ids = ids.view(np.int64)
        if table.column("range")[0].as_py() < 0:
            whole = _long(table.column("wholes").to_pylist(), 1) > 0
            partly = ~whole
        else:
            grams, wholes = _long(table.column("grams").to_pylist(), 4), _long(table.column("wholes").to_pylist(), 6)
            order = np.lexsort((ids, wholes, grams))
            ids, marks, numbers, grams, wholes = (x[order] for x in (ids, marks, numbers, grams, wholes))
            notice = numbers == _NOTICE
            new = np.flatnonzero(_starts(grams))
            told = np.repeat(np.logical_or.reduceat(notice, new), np.diff(np.append(new, len(ids))))
            whole = _repeats(ids, grams, wholes) & ~notice
            partly = (told | _shared(ids, grams, wholes)) & ~whole & ~notice
        hit = whole | partly
        return _table(_packed(bucket(ids[hit]), ids[hit], marks[hit], numbers[hit], (whole[hit], 1)), findings)

    # Findings travel to their documents as they came, many in a row: a row for each range and document would be far more.
    findings = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("ids", "marks", "places", "whole"))])
    found_type = "bucket int, ids binary, marks binary, places binary, whole binary"
    bucket_shift = np.uint64(64 - max(1, int(np.ceil(np.log2(size / _TEXT_PER_BUCKET + 1)))))

    def bucket(ids: np.ndarray) -> np.ndarray:
        return (mix(ids.astype(np.uint64)) >> bucket_shift).astype(np.int64)

    def gather(table: pa.Table) -> pa.Table:
        ids, marks, places, whole = (_long(table.column(c).to_pylist(), n) for c, n in (("ids", 8), ("marks", 2), ("places", 4), ("whole", 1)))
        documents = _by_document(ids.view(np.int64), marks, places.astype(np.uint32), whole > 0)
        return _table([(i, m, p[w].tobytes(), p[~w].tobytes()) for i, m, p, w in documents], per_document)

    per_document = pa.schema([("doc_id", pa.int64()), ("mark", pa.int32()), ("whole", pa.binary()), ("partly", pa.binary())])
    hits = checkpointed(
        texts.where("doc_id is not null")
        .select("doc_id", "mark", "text")
        .mapInArrow(sample, "range int, ids binary, marks binary, numbers binary, grams binary, wholes binary")
        .groupBy("range")
        .applyInArrow(sort, found_type)
        .groupBy("bucket")
        .applyInArrow(gather, "doc_id bigint, mark int, whole binary, partly binary")
    )
    blocks = hits.agg(F.sum(F.octet_length("partly").cast("bigint")) / 4).first()[0] or 0
    string_shift = np.uint64(64 - max(1, int(np.ceil(np.log2(blocks * (width - min(_GRAM, width) + 2) / 2 / _STRINGS_PER_RANGE + 1)))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            packed = [zstandard.compress(x.encode()) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "mark", "packed"])

    def unpacked(column: pa.Array) -> pa.Array:
        return pa.array([zstandard.decompress(x) if x else b"" for x in column.to_pylist()], pa.large_binary())

    # Texts meet their hits through a shuffle, as the largest thing that this writes; packed, they take half the room.
    found = texts.select("doc_id", "mark", "text").mapInArrow(pack, "doc_id bigint, mark int, packed binary")
    found = found.join(hits, ["doc_id", "mark"], "left").select("doc_id", "mark", "packed", "whole", "partly")

    def numbers_of(column: pa.Array, i: int) -> np.ndarray:
        return np.frombuffer(column[i].as_py() or b"", np.uint32)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def ranges() -> pa.RecordBatch:
            ids, marks, places, hashes = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((ids, hashes))
            ids, marks, places, hashes = (x[order] for x in (ids, marks, places, hashes))
            gone = _repeats(ids, hashes)
            rows = _packed(_own_range(ids[gone], places[gone]), ids[gone], marks[gone], places[gone], (hashes[gone], 0))
            ids, marks, places, hashes = (x[~gone] for x in (ids, marks, places, hashes))
            rows += _packed((hashes >> string_shift).astype(np.int64), ids, marks, places, (hashes, 7))
            return _batch(rows, ["range", "ids", "marks", "places", "hashes"])

        for batch in _parts(batches):
            ids, marks = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for first, data, offsets in chunks(unpacked(batch.column(2)), _TOGETHER):
                listed = [numbers_of(batch.column(4), first + i) for i in range(len(offsets) - 1)]
                if not any(map(len, listed)):
                    continue
                text, _, starts, ends, _, _ = _blocks(data, offsets, width)
                begins = np.searchsorted(text, np.arange(len(listed)))
                n = np.concatenate([x + begins[i] for i, x in enumerate(listed)]).astype(np.int64)
                sizes = ends[n] - starts[n] + 1
                places = np.repeat(starts[n] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                text = np.repeat(text[n], sizes)
                at = places + offsets[text]
                held.append((ids[first + text], marks[first + text], places, slice_hash(prefix_hash(data), at, at + width)))
                if sum(len(x[0]) for x in held) > _HELD:
                    yield ranges()
        if held:
            yield ranges()

    def induce(table: pa.Table) -> pa.Table:
        ids, marks, places = (_long(table.column(c).to_pylist(), size) for c, size in (("ids", 8), ("marks", 2), ("places", 4)))
        ids = ids.view(np.int64)
        if table.column("range")[0].as_py() >= 0:
            hashes = _long(table.column("hashes").to_pylist(), 7)  # the range holds the rest
            order = np.lexsort((ids, hashes))
            gone = order[_repeats(ids[order], hashes[order])]
            ids, marks, places = ids[gone], marks[gone], places[gone]
        return _table(_packed(bucket(ids), ids, marks, places, (np.ones(len(ids)), 1)), findings)

    singly = (
        found.mapInArrow(strings, "range int, ids binary, marks binary, places binary, hashes binary")
        .groupBy("range")
        .applyInArrow(induce, found_type)
        .groupBy("bucket")
        .applyInArrow(gather, "doc_id bigint, mark int, whole binary, partly binary")
        .select("doc_id", "mark", F.col("whole").alias("singly"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            for first, data, offsets in chunks(unpacked(batch.column(1)), _TOGETHER):
                n = len(offsets) - 1
                whole = [numbers_of(batch.column(2), first + i) for i in range(n)]
                change = np.zeros(len(data) + 1, np.int32)
                if any(map(len, whole)):
                    text, _, starts, ends, _, _ = _blocks(data, offsets, width)
                    begins = np.searchsorted(text, np.arange(n))
                    hit = np.concatenate([x + begins[i] for i, x in enumerate(whole)]).astype(np.int64)
                    np.add.at(change, starts[hit] + offsets[text[hit]], 1)
                    np.add.at(change, ends[hit] + offsets[text[hit]] + width, -1)
                for i in range(n):
                    places = numbers_of(batch.column(3), first + i).astype(np.int64) + offsets[i]
                    np.add.at(change, places, 1)
                    np.add.at(change, places + width, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans, kept = [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
                    spans.append([{"start": int(x), "end": int(y)} for x, y in edge])
                    kept.append(data[a:b][~gone[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(offsets)), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "spans", "kept"],
                )

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return (
        found.join(singly, ["doc_id", "mark"], "left")
        .select("doc_id", "packed", "whole", "singly")
        .mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
    )


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that few texts are unpacked at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Packed rows as Arrow columns."""
    ranges, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names)
