"""Token ids of many texts at once.

Most of a text is words seen before.  Texts are split into words with array
operations, each distinct word of a chunk is looked up once, and only new
words go to the tokenizer.

This holds for tokenizers that lower-case, drop spaces, take runs of letters,
single digits and runs of other characters apart, and mark the ends of words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from topicflow.llm.hashing import prefix_hash, slice_hash

#: Words that a worker remembers before it starts anew: some 50 megabytes.
_REMEMBERED = 250_000

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_kinds = np.full(256, _LETTER, np.uint8)
_kinds[:128] = [_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _SPACE if chr(c) in " \n" else _OTHER for c in range(128)]
#: Bytes around which a text isn't split: contractions and marker tokens, control characters, characters of over two bytes.
_odd = np.array([c < 32 and c != 10 or c in b"'|\x7f" or c >= 0xE0 for c in range(256)])
#: Two-byte characters that are letters, by code point.
_letters = np.array([chr(c).isalpha() for c in range(0x800)])


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer, which of its ids end a word, and the ids of the words seen so far."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends, {}


def _learn(words: list[bytes], plain: list[bool], path: str) -> None:
    """Encode new words.  Plain ones are sent many at a time and told apart by their last ids."""
    tokenizer, ends, known = _tokenizer(path)
    alone = [w for w, p in zip(words, plain) if not p]
    together = [w for w, p in zip(words, plain) if p]
    groups = [together[i : i + 1000] for i in range(0, len(together), 1000)]
    for group, found in zip(groups, tokenizer.encode_batch([b" ".join(g).decode() for g in groups], add_special_tokens=False)):
        ids = np.array(found.ids, "<u4")
        at = [0, *(np.flatnonzero(ends[ids]) + 1).tolist()]
        if len(at) == len(group) + 1:
            data = ids.tobytes()
            known.update(zip(group, (data[4 * a : 4 * b] for a, b in zip(at, at[1:]))))
        else:
            alone.extend(group)
    for word, found in zip(alone, tokenizer.encode_batch([w.decode() for w in alone], add_special_tokens=False)):
        known[word] = np.array(found.ids, "<u4").tobytes()


def encode(texts: list[str], path: str) -> list[np.ndarray]:
    """Token ids of each text, without special tokens, as unsigned 32-bit little-endian integers."""
    known = _tokenizer(path)[2]
    encoded = [x.encode() for x in texts]
    offsets = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)

    kinds, odd = _kinds[data], _odd[data]
    lead = np.flatnonzero((data >= 0xC0) & (data < 0xE0))
    odd[lead] |= ~_letters[(data[lead] & 31).astype(np.int64) << 6 | data[lead + 1] & 63]
    filled = kinds != _SPACE
    before = np.concatenate([[False], filled[:-1]])
    starts = filled & ((kinds != np.concatenate([kinds[:1], kinds[:-1]])) | ~before | (kinds == _DIGIT))
    heads = np.flatnonzero(filled & ~before)  # of parts between spaces
    if not len(heads):
        return [np.zeros(0, "<u4") for _ in texts]
    plain = np.ones(len(data), bool)
    for i in np.unique(np.searchsorted(heads, np.flatnonzero(odd), "right") - 1).tolist():
        end = heads[i] + int(np.argmin(filled[heads[i] :]))
        starts[heads[i] + 1 : end] = False
        plain[heads[i]] = False
    starts = np.flatnonzero(starts)
    spaces = np.flatnonzero(~filled)
    ends = np.minimum(np.append(starts[1:], len(data)), spaces[np.searchsorted(spaces, starts)])

    _, first, which = np.unique(slice_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    if len(known) > _REMEMBERED:
        known.clear()
    new = [i for i, w in enumerate(words) if w not in known]
    if new:
        _learn([words[i] for i in new], plain[starts[first[new]]].tolist(), path)
    ids = [known[w] for w in words]
    sizes = np.array([len(x) for x in ids]) // 4
    flat = np.frombuffer(b"".join(ids), "<u4")
    begin = (np.cumsum(sizes) - sizes)[which]
    size = sizes[which]
    past = np.cumsum(size)
    out = flat[np.arange(past[-1]) + np.repeat(begin - past + size, size)]
    at = np.concatenate([[0], past])[np.searchsorted(starts, offsets)]
    return [out[a:b] for a, b in zip(at[:-1], at[1:])]
