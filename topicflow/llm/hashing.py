"""Hashes of many byte strings at once, for the operators that compare texts piece by piece.

Texts arrive in Arrow batches.  They are handled in chunks of about a
megabyte, so that the working arrays stay small however large a batch is; one
text longer than that makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, one after another, and where each text starts and ends.  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: index of the first, the bytes, the offsets."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix; ``slice_hash`` takes the hash of any slice from it."""
    if len(_powers["up"]) <= len(data):
        n = max(len(data), CHUNK_BYTES) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers["up"][: len(data)], out=out[1:])
    return out


def slice_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``starts[i]:ends[i]``; equal bytes have equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * _powers["down"][starts])


def window_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """``slice_hash`` of every window of ``width`` bytes."""
    n = max(0, len(prefix) - width)
    return mix((prefix[width : width + n] - prefix[:n]) * _powers["down"][:n])


_letters = np.ones(256, bool)
_letters[:128] = [chr(c).isalnum() for c in range(128)]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's offsets among them.  Words are runs of letters, digits and non-ASCII bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]  # a word never runs on into the next text
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    prefix = prefix_hash(data)
    return slice_hash(prefix, starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


def labelled_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, in text order, and each text's offsets among them.

    A repeated run is labelled with its occurrence number, so the hashes of
    one text are all different.  A text of fewer words has one shingle, that
    of all its words; a text without words has none.
    """
    hashes, at = word_hashes(data, offsets)
    counts = np.diff(at)
    text = np.repeat(np.arange(len(counts)), counts)
    index = np.arange(len(hashes))
    end = at[1:][text] if len(text) else index
    whole = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for j in range(words):
        whole = mix(whole + np.uint64(j + 1)) + np.where(index + j < end, padded[j : j + len(hashes)], np.uint64(0))
    keep = (index + words <= end) | ((index == at[:-1][text]) & (counts[text] < words)) if len(text) else np.zeros(0, bool)
    shingles, text = mix(whole[keep]), text[keep]
    key = shingles ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    run = np.flatnonzero(new)
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = np.arange(len(ranked)) - np.repeat(run, np.diff(np.append(run, len(ranked))))
    shingles = np.where(occurrence > 0, mix(shingles + occurrence * np.uint64(0xA24BAED4963EE407)), shingles)
    return shingles, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))]).astype(np.int64)
