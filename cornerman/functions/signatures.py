"""Signatures by which strings a few edits apart find each other, in numpy.

For one edit, the signatures are 64-bit polynomial hashes of a string and of
every string left by deleting one character. For two edits that would take all
pairs of characters, hundreds of signatures, so strings are cut instead, into a
piece at each end and one between (``_thirds``). Two edits leave one of them
whole: an end in place, or the middle, moved by a character at most. Pieces are
common where many strings share a part; such strings are then told apart by what
the shared piece leaves of them, which is cut into pieces again (``crowd_hashes``).

Smaller pieces in pairs (``piece_hashes``) are shared by fewer strings, but a
string has more of them: two at each end, with a character between pieces. Of two
edits, either both leave the two pieces of one end whole and in place, or each
leaves a piece of its own end, moved by a character at most.

Two strings within Levenshtein or OSA distance 2 always share a signature.
Hash collisions only add candidates, which are checked exactly later.

Strings of one length are hashed together as a 2-D array of code points, a
block of signatures at a time, so memory stays flat for strings of any length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, product

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x100000001B3)
#: Odd factors that spread hashes over all bits.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Signatures hashed at a time.
BLOCK = 1 << 20
#: By how much a string up to two edits away may be longer.
LONGER = (-2, -1, 0, 1, 2)
#: Where strings of a length are cut, as ``_piece_pairs`` has it.
Piece = tuple[int, int, int, int, bool, Sequence[int]]
Cut = Callable[[int, Sequence[int]], Iterable[Piece]]


def _powers(n: int) -> np.ndarray:
    p = np.full(n + 1, _BASE)
    p[0] = 1
    return np.multiply.accumulate(p)


def _codes(strings: list[str], length: int) -> np.ndarray:
    if not length:
        return np.zeros((len(strings), 0), np.uint64)
    buf = "".join(strings).encode("utf-32-le", "surrogatepass")
    arr = np.frombuffer(buf, dtype=np.uint32).astype(np.uint64)
    # +1 keeps code point 0 distinct from an absent character.
    return arr.reshape(len(strings), length) + np.uint64(1)


def _deleted_pairs(length: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All position pairs ``i < j``, about ``most`` at a time."""
    step = max(1, most // max(1, length))
    for low in range(0, length - 1, step):
        i = np.arange(low, min(low + step, length - 1))
        n = length - 1 - i
        first = np.repeat(i, n)
        yield first, np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n) + first + 1


def _prefixes(c: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... characters of each row of codes."""
    P = np.zeros((len(c), c.shape[1] + 1), dtype=np.uint64)
    for k in range(c.shape[1]):
        P[:, k + 1] = P[:, k] * _BASE + c[:, k]
    return P


def variant_hashes(strings: list[str], length: int, depth: int) -> Iterator[np.ndarray]:
    """Signatures of ``strings`` of one ``length``, a row for each string, in
    blocks of columns."""
    return _variants(_codes(strings, length), depth)


def _variants(c: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Hashes of each row of codes with up to ``depth`` of them deleted."""
    n, L = c.shape
    power = _powers(L + 1)
    P = _prefixes(c)

    def sub(a, b):
        # hash of s[a:b] for index arrays a, b (same shape)
        return P[:, b] - P[:, a] * power[b - a]

    yield P[:, L:]
    if depth >= 1 and L >= 1:
        i = np.arange(L)
        yield P[:, i] * power[L - 1 - i] + sub(i + 1, np.full_like(i, L))
    if depth >= 2 and L >= 2:
        for i, j in _deleted_pairs(L, BLOCK // n):
            yield (
                P[:, i] * power[L - 2 - i]
                + sub(i + 1, j) * power[L - 1 - j]
                + sub(j + 1, np.full_like(j, L))
            )


def piece_size(length: int) -> int:
    """Characters in each of a string's four pieces; 0 if it is too short."""
    return max(0, (length - 3) // 4)


def _piece_pairs(length: int, longer: Sequence[int] = LONGER) -> Iterator[Piece]:
    """``(size, pair, first, second, own, longer)`` of each pair of pieces that a
    string has, or that it may share with one up to two edits away: where both begin,
    and by how much the other string may be longer."""
    L, near, still = length, (-1, 0, 1), (0,)
    # Pairs of pieces, how far an edit may have moved each, and how many edits
    # that may lie elsewhere.
    pairs = [(0, 1, still, still, 2), (2, 3, still, still, 2), (0, 3, still, still, 2)]
    pairs += [(0, 2, still, near, 1), (1, 3, near, still, 1)]
    lengths = [L + d for d in longer if L + d >= 0]
    for q in sorted({piece_size(m) for m in lengths}):
        grown = [L - m for m in lengths if piece_size(m) == q]
        others_by = [-g for g in grown]

        def start(k: int, move: int) -> int:
            return (0, q + 1 + move, L - 2 * q - 1 - move, L - q)[k]

        for i, j, moves, others, free in pairs:
            for a, b in product(moves, others):
                if min(abs(g - a - b) for g in grown) <= free:
                    yield q, (q * 4 + i) * 4 + j, start(i, a), start(j, b), a == b == 0 and q == piece_size(L), others_by
        # Edits at both ends leave the middle whole, so its half after the second
        # piece is where that has moved to.
        for a in near:
            if any(abs(g - a) <= 1 for g in grown):
                yield q, (q * 4 + 1) * 4 + 2, start(1, a), start(1, a) + q, a == 0 and q == piece_size(L), others_by


def _thirds(length: int, longer: Sequence[int] = LONGER) -> Iterator[Piece]:
    """As ``_piece_pairs``, for three pieces that are each paired with themselves.

    If an edit lies in or beside the first piece and another in or beside the
    last, the middle is whole, as a character parts it from both."""

    def size(m: int) -> int:
        return max(0, (m - 2) // 3)

    L = length
    by_size: dict[int, list[int]] = defaultdict(list)
    for d in longer:
        if L + d >= 0:
            by_size[size(L + d)].append(d)
    for q, by in by_size.items():
        as_is = q == size(L)
        yield q, q * 4, 0, 0, as_is, by
        yield q, q * 4 + 1, L - q, L - q, as_is, by
        for a in (-1, 0, 1):
            if near := [d for d in by if abs(d + a) <= 1]:
                yield q, q * 4 + 2, q + 1 + a, q + 1 + a, a == 0 and as_is, near


def piece_hashes(strings: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of pairs of pieces of ``strings`` of one ``length``, a row for
    each string, and which columns are its pieces as they stand. The others
    are where the pieces of a string up to two edits away may be."""
    return _pieces(_codes(strings, length))


def _pieces(
    c: np.ndarray, cut: Cut = _piece_pairs, longer: Sequence[int] = LONGER
) -> tuple[np.ndarray, np.ndarray]:
    P = _prefixes(c)
    power = _powers(c.shape[1] + 1)
    out, own = [], []
    for q, pair, first, second, as_is, _ in cut(c.shape[1], longer):
        a, b = (P[:, at + q] - P[:, at] * power[q] if q else P[:, 0] for at in (first, second))
        mixed = (a * _MIX[0] + b) * _MIX[1] + _MIX[2:] * np.uint64(pair)
        out.append(mixed ^ (mixed >> np.uint64(31)))
        own.append(as_is)
    return np.stack(out, axis=1), np.array(own)


def _without_pieces(c: np.ndarray, q: int, first: int, second: int) -> np.ndarray:
    cut = [i for at in (first, second) for i in range(at, at + q) if 0 <= i < c.shape[1]]
    return np.delete(c, cut, axis=1)


def rest_hashes(
    strings: list[str], length: int, shared: list[np.ndarray], own: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pair of pieces whose hash is among a string's ``shared`` ones,
    hashes of that pair with the rest of the string, up to two characters of
    the rest deleted: (places in ``strings``, a row of hashes for each).

    Edits that leave both pieces whole lie in the rest, so strings within two
    edits that share the pair also share one of these. ``own`` leaves out
    pieces that are not the string's as they stand."""
    c = _codes(strings, length)
    hashes, as_is = _pieces(c)
    wanted = np.stack([np.isin(h, s) for h, s in zip(hashes.view(np.int64), shared)])
    for k, (q, _, first, second, *_) in enumerate(_piece_pairs(length)):
        rows = np.flatnonzero(wanted[:, k])
        if len(rows) and (as_is[k] or not own):
            for h in _variants(_without_pieces(c[rows], q, first, second), 2):
                yield rows, (h * _MIX[0]) ^ hashes[rows, k][:, None]


#: How often a string and what crowded pieces leave of it are cut into pieces.
CUTS = 3


def folded(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash. Chance meetings stay few beside real ones."""
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32).view(np.int32)


def crowd_hashes(
    c: np.ndarray,
    crowded: np.ndarray,
    own: bool,
    base: np.ndarray | None = None,
    cuts: int = CUTS,
    cut: Cut = _piece_pairs,
    longer: Sequence[int] = LONGER,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Signatures by which rows of codes meet when too many share a pair of
    pieces: (rows, a signature for each, whether of the whole string).

    A signature among the ``crowded`` ones gives way to those of its pieces
    with the rest of the string, which is cut into pieces as the whole was, or
    has up to two characters deleted once it has been cut ``cuts`` times."""
    every = np.arange(len(c))
    if not cuts:
        for block in _variants(c, 2):
            for h in block.T:
                yield every, folded((h * _MIX[0]) ^ base), False
        return
    hashes, as_is = _pieces(c, cut, longer)
    if base is not None:
        hashes = (hashes * _MIX[0]) ^ base[:, None]
    sigs = folded(hashes)
    full = np.isin(sigs, crowded)
    for k, (q, _, first, second, _, by) in enumerate(cut(c.shape[1], longer)):
        if own and not as_is[k]:
            continue
        few, many = np.flatnonzero(~full[:, k]), np.flatnonzero(full[:, k])
        if len(few):
            yield few, sigs[few, k], base is None
        if len(many):
            rest = _without_pieces(c[many], q, first, second)
            for rows, h, _ in crowd_hashes(rest, crowded, own, hashes[many, k], cuts - 1, cut, by):
                yield many[rows], h, False


def letter_bits(strings: list[str], length: int) -> np.ndarray:
    """How often each of 32 sorts of characters occurs, modulo 4, in two bits.
    Neighbouring counts differ in one bit, so an edit changes two bits at most."""
    sort = (_codes(strings, length) - np.uint64(1)).astype(np.int64) % 32
    counts = np.zeros((len(strings), 32), np.uint64)
    every = np.arange(len(strings))
    for at in range(length):
        counts[every, sort[:, at]] += np.uint64(1)
    counts %= np.uint64(4)
    gray = counts ^ (counts >> np.uint64(1))
    return np.bitwise_or.reduce(gray << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def _by_length(strings: list[str | None]) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = defaultdict(list)
    for idx, s in enumerate(strings):
        if s is not None:
            groups[len(s)].append(idx)
    return groups


def signature_batches(
    batches: Iterator[pa.RecordBatch], depth: int, own: bool, crowded: np.ndarray, rest_only: bool = False
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (kid bigint, s string) to (kid bigint, sig int,
    letters bigint), by ``crowd_hashes`` for two edits and by
    ``variant_hashes`` for fewer. ``own`` leaves out pieces that are not the
    string's as they stand, ``rest_only`` all but what stands for crowded pieces."""
    for batch in batches:
        kids = batch.column("kid").to_numpy()
        strs = batch.column("s").to_pylist()
        for length, idxs in _by_length(strs).items():
            together = max(1, BLOCK // (64 + length * (4 if depth == 2 else length)))
            for at in range(0, len(idxs), together):
                part = idxs[at : at + together]
                texts = [strs[i] for i in part]
                k, letters = kids[part], letter_bits(texts, length).view(np.int64)
                if depth == 2:
                    found = crowd_hashes(_codes(texts, length), crowded, own, cut=_thirds)
                    found = ((rows, h) for rows, h, whole in found if not (whole and rest_only))
                else:
                    every = np.arange(len(part))
                    found = ((every, folded(h)) for block in variant_hashes(texts, length, depth) for h in block.T)
                yield from _signature_rows(k, letters, found)


def _signature_rows(kids, letters, found) -> Iterator[pa.RecordBatch]:
    """``found`` as batches of about ``BLOCK`` rows at most."""
    rows, sigs, size = [], [], 0
    for r, h in chain(found, [(None, None)]):
        if rows and (r is None or size + len(r) > BLOCK):
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kids[at]), pa.array(np.concatenate(sigs)), pa.array(letters[at])],
                names=["kid", "sig", "letters"],
            )
            rows, sigs, size = [], [], 0
        if r is not None:
            rows.append(r)
            sigs.append(h)
            size += len(r)
