"""Word and shingle hashes of Arrow text columns, computed batch-wise.

Python tasks that look at every word of a corpus cannot afford a Python
object per word. These helpers walk the UTF-8 bytes of an Arrow column with
numpy, about a megabyte at a time, so memory stays flat whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
CHUNK_BYTES = 1 << 20


def splitmix(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers (the splitmix64 sequence)."""
    with np.errstate(over="ignore"):
        x = (np.arange(1, n + 1, dtype=U64) + U64(seed)) * U64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return (x ^ (x >> U64(31))) | U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


#: Multipliers by position within a word (repeating after 256 bytes; the
#: length of the word is hashed too) and within a shingle.
_IN_WORD = splitmix(256, 1)
_IN_SHINGLE = splitmix(64, 2)

#: ASCII letters and digits, and every byte of a non-ASCII character, belong
#: to words; the rest separates them.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


#: By first two UTF-8 bytes, characters beyond ASCII that part words (1) or are
#: words themselves, as in scripts without spaces (2).
_APART = np.zeros(1 << 16, np.uint8)
for _kind, _ranges in {
    # Latin-1 signs; general punctuation to arrows and symbols; CJK punctuation.
    1: [(0xC280, 0xC2BF), (0xE280, 0xE2AF), (0xE380, 0xE380)],
    # Thai and Lao; Burmese; Khmer; kana; Chinese characters.
    2: [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)],
}.items():
    for _first, _last in _ranges:
        _APART[_first : _last + 1] = _kind
_APART[[0xC2AA, 0xC2B5, 0xC2BA]] = 0
_APART_LEAD = _APART.reshape(256, 256).any(axis=1)
_APART_LEAD[0xEF] = True


def _told_apart(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Take punctuation out of ``inside``; returns where characters that are
    words themselves begin and end."""
    at = np.flatnonzero(_APART_LEAD[data])
    lead, second = data[at].astype(np.int64), data[at + 1]
    size = np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4))
    kind = _APART[lead << 8 | second]
    # Full-width signs, among full-width letters.
    wide = np.flatnonzero((lead == 0xEF) & ((second == 0xBC) | (second == 0xBD)))
    third = data[at[wide] + 2].astype(np.int64) + 64 * (second[wide] == 0xBD)
    kind[wide] = (third < 0x90) | ((third >= 0x9A) & (third <= 0xA0)) | ((third >= 0xBB) & (third <= 0xBF)) | ((third >= 0xDB) & (third <= 0xE5))
    for k in range(3):
        inside[at[(kind == 1) & (size > k)] + k] = False
    own = kind == 2
    return np.concatenate([at[own], at[own] + size[own]])


class Words(NamedTuple):
    """Words of consecutive rows: their row, hash, and the first word of each row."""

    first_row: int
    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a column without nulls."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` of runs of whole rows of about
    ``size`` bytes; null rows count as empty."""
    at, data = byte_view(pc.fill_null(texts, ""))
    row, n = 0, len(texts)
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        end = min(end, n)
        yield row, at[row : end + 1] - at[row], data[at[row] : at[end]]
        row = end


def words(texts: pa.Array, apart: bool = False, most_bytes: int | None = None) -> Iterator[Words]:
    """Hashes of the lower-cased words of each row, in order; with
    ``most_bytes`` words that begin with the same so many bytes are equal.

    Characters beyond ASCII all belong to words, unless they are told
    ``apart``: then punctuation of any script parts words, and each character
    of a script without spaces is a word.
    """
    for first_row, at, data in chunks(pc.utf8_lower(texts)):
        inside = _WORD_BYTE[data]
        heads = at[:-1][at[:-1] < len(data)]
        if apart:
            heads = np.concatenate([heads, _told_apart(data, inside)])
            heads = heads[heads < len(data)]
        begin, stop = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        begin[heads] = inside[heads]
        stop[:-1] &= ~inside[1:]
        tails = heads[heads > 0] - 1
        stop[tails] = inside[tails]
        starts = np.flatnonzero(begin)
        length = np.flatnonzero(stop) + 1 - starts
        if len(starts) == 0:
            empty = np.zeros(0, np.int64)
            yield Words(first_row, empty, empty.astype(U64), np.zeros(len(at), np.int64))
            continue
        first = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(first, length)
        hashed = data[inside].astype(U64) * _IN_WORD[place & 255]
        if most_bytes is not None:
            hashed[place >= most_bytes] = 0
            length = np.minimum(length, most_bytes)
        summed = np.add.reduceat(hashed, first)
        row = np.searchsorted(at, starts, "right") - 1
        yield Words(
            first_row, row, mix(summed + length.astype(U64)), np.searchsorted(starts, at, "left")
        )


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, U64)
    for k in range(size):
        out += word_hashes[k : k + n] * _IN_SHINGLE[k]
    return mix(out)


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty rows sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[at])
