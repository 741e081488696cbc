"""Hashes of words and shingles for whole record batches, computed with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters and digits; every character beyond ASCII counts as a letter.
_LETTER = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry for the end)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def cuts(texts: pa.Array, most_bytes: int) -> list[tuple[int, int]]:
    """Where to cut the array into slices of about ``most_bytes`` of text, however unequal the texts are."""
    if not len(texts):
        return []
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return list(zip(edges, edges[1:]))


def chunks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, so that the arrays made from them stay small."""
    for batch in batches:
        for a, b in cuts(batch.column(column), most_bytes):
            yield batch.slice(a, b - a)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 12), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """First and last byte of each lower-cased word, running sums for their hashes, and where each text's words start."""
    data, at = text_bytes(pc.utf8_lower(texts))
    letter = _LETTER[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = at[:-1][at[:-1] < len(data)]
    first[edges] = letter[edges]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = letter[ends]
    start = np.flatnonzero(first)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return start, np.flatnonzero(last), sums, np.searchsorted(start, at)


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``start`` to before ``end``, wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(pow(_BASE, -1, 1 << 64), len(sums))[start])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, in order, and where each text's words start."""
    start, last, sums, at = _words(texts)
    return _hash(sums, start, last + 1), at


def term_hashes(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first bytes, in these numbers, each with the number of its text."""
    start, last, sums, at = _words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    hashes, owners = [_hash(sums, start, last + 1)], [owner]
    for n in beginnings:
        longer = last - start >= n
        hashes.append(_hash(sums, start[longer], start[longer] + n))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def all_shingles(texts: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of ``length`` words with the number of the text that each is from, repeated ones included.

    A text of fewer words has one shingle of all of them; a text without words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    sums = np.zeros(max(0, len(words) - length + 1), np.uint64)
    weight = powers(_STEP, length)
    for i in range(length):
        sums += words[i:i + len(sums)] * weight[i]
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(sums)) + length <= at[1:][owner[:len(sums)]]
    hashes, owners = sums[inside], owner[:len(sums)][inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        tails = [np.sum(words[at[i]:at[i + 1]] * weight[:counts[i]], dtype=np.uint64) for i in short]
        hashes, owners = np.append(hashes, np.array(tails, np.uint64)), np.append(owners, short)
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
    return mixed(hashes), owners


def shingle_sets(texts: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's shingles start."""
    hashes, owners = all_shingles(texts, length)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(len(texts) + 1))
