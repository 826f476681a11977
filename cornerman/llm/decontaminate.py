"""Finding passages of benchmark items in a corpus.

A window as long as an item slides over each document. A window's SimHash is
looked up among the items of its length through a multi-index: the 64 bits
are cut into four blocks, and a fingerprint within ``RADIUS`` bits of an item
must come within ``BLOCK_RADIUS`` bits of it in one block, so the index holds
every block value that near to an item's. What is found is verified by the
exact weighted similarity of the five-word shingles, where a shingle's weight
is how often it occurs. A document shorter than an item is compared whole, and
an item of fewer than five words is found where all its words stand in a row.

Words are parted by punctuation of any script; characters of scripts without
spaces count as words.

Similar windows share most shingles, so windows with too few shingles of any
item are left out first; that rule loses no window that would be verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.llm.text import U64, Words, shingles, words
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
BLOCK_RADIUS = 3
#: The greatest distance that the four-block index is sure to find.
RADIUS = 4 * BLOCK_RADIUS + 3
#: Items that one pass over the corpus looks for: their index takes about
#: 70 MB in each Python worker. More items take more passes.
ITEMS_PER_PASS = 2000

FOUND = "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"

#: The filter over item shingles has a cell for each value of their top bits.
_FILTER_BITS = 20


def simhashes(signs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles from each of ``starts``;
    ``signs`` holds running sums of the shingles' bits."""
    set_bits = signs[starts + size] - signs[starts]
    return np.packbits(set_bits * 2 > size, axis=1).view(">u8").ravel().astype(U64)


def running_bits(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / (len(a) + len(b) - common)


class ItemIndex:
    """The items of one pass, by length, with their multi-index."""

    def __init__(self, items: list[tuple[int, np.ndarray]], similarity: float) -> None:
        self.items, self.similarity = items, similarity
        self.vocabulary = np.unique(np.concatenate([h for _, h in items]))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.vocabulary >> U64(64 - _FILTER_BITS)] = True
        self.prints = np.array([simhashes(running_bits(h), np.array([0]), len(h))[0] for _, h in items])
        # Two sets of n shingles with this similarity share at least so many.
        self.needed = {n: ceil(2 * n * similarity / (1 + similarity) - 1e-9) for n in {len(h) for _, h in items}}
        #: Fewest shingles that a document similar to any item has of the items'.
        self.least = min(ceil(n * similarity - 1e-9) for n in self.needed)
        flips = [0]
        for k in range(1, BLOCK_RADIUS + 1):
            flips += [sum(1 << b for b in c) for c in combinations(range(16), k)]
        near = np.array(flips, np.int64)
        keys, who = [], []
        for i, (_, h) in enumerate(items):
            for block in range(4):
                keys.append(self._key(len(h), block, self._block(self.prints[i : i + 1], block)) ^ near)
                who.append(np.full(len(near), i, np.int32))
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        self.keys, self.who = keys[order], np.concatenate(who)[order]

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> U64(16 * block)) & U64(0xFFFF)).astype(np.int64)

    @staticmethod
    def _key(size: int, block: int, value: np.ndarray) -> np.ndarray:
        return (size << 18) | (block << 16) | value

    def near(self, size: int, prints: np.ndarray) -> set[tuple[int, int]]:
        """``(window, item)`` pairs within the radius, for windows of ``size``."""
        found = set()
        for block in range(4):
            keys = self._key(size, block, self._block(prints, block))
            low = np.searchsorted(self.keys, keys, "left")
            high = np.searchsorted(self.keys, keys, "right")
            for w in np.flatnonzero(high > low):
                found.update((int(w), int(i)) for i in self.who[low[w] : high[w]])
        return {(w, i) for w, i in found if np.bitwise_count(prints[w] ^ self.prints[i]) <= RADIUS}

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        hit = self.filter[hashes >> U64(64 - _FILTER_BITS)]
        at = np.flatnonzero(hit)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        hit[at] = self.vocabulary[place] == hashes[at]
        return hit

    def search(self, hashes: np.ndarray, hit: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best window for each item found among a document's shingles."""
        best: dict[int, tuple[float, int, int]] = {}
        longest = max(self.needed)
        hits = np.flatnonzero(hit)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            first = max(0, int(part[0]) - longest)
            own = hashes[first : int(part[-1]) + longest + 1]
            share = np.r_[0, np.cumsum(hit[first : first + len(own)])]
            bits = None
            for size, needed in self.needed.items():
                starts = np.flatnonzero(share[size:] - share[:-size] >= needed)
                if len(starts) == 0:
                    continue
                bits = running_bits(own) if bits is None else bits
                for w, i in sorted(self.near(size, simhashes(bits, starts, size))):
                    a, (item, h) = int(starts[w]), self.items[i]
                    alike = weighted_similarity(own[a : a + size], h)
                    if alike >= self.similarity and alike > best.get(item, (0.0,))[0]:
                        best[item] = (alike, first + a, size + SHINGLE - 1)
        # Longer items are compared with the whole document. No similarity
        # exceeds the hits over the item's length.
        sizes = {m for m in self.needed if m > len(hashes) and len(hits) >= m * self.similarity - 1e-9}
        for item, h in self.items if sizes else ():
            if len(h) in sizes:
                alike = weighted_similarity(hashes, h)
                if alike >= self.similarity and alike > best.get(item, (0.0,))[0]:
                    best[item] = (alike, 0, len(hashes) + SHINGLE - 1)
        return best


def _documents_with_hits(index: ItemIndex, w: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, shingles, hits)`` of the rows that share enough with the items."""
    hashes = shingles(w.hash, SHINGLE)
    hit = index.known(hashes)
    # A shingle that starts in one row and ends in the next is none.
    hit &= w.row[: len(hashes)] == w.row[SHINGLE - 1 :][: len(hashes)]
    rows, n = np.unique(w.row[: len(hashes)][hit], return_counts=True)
    for row in rows[n >= index.least]:
        a, b = w.bounds[row], w.bounds[row + 1] - SHINGLE + 1
        yield w.first_row + int(row), hashes[a:b], hit[a:b]


class ShortItems:
    """Items of fewer than ``SHINGLE`` words, by their hash as one shingle."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.by_size: dict[int, dict[int, list[int]]] = {}
        for item, hashes in items:
            whole = int(shingles(hashes, len(hashes))[0])
            self.by_size.setdefault(len(hashes), {}).setdefault(whole, []).append(item)

    def search(self, w: Words) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item, first word, words)``, the first place in each row."""
        for size, items in self.by_size.items():
            hashes = shingles(w.hash, size)
            at = np.flatnonzero(np.isin(hashes, np.array(list(items), U64)))
            at = at[w.row[at] == w.row[at + size - 1]]
            seen = set()
            for k in at:
                row, whole = int(w.row[k]), int(hashes[k])
                if (row, whole) not in seen:
                    seen.add((row, whole))
                    for item in items[whole]:
                        yield w.first_row + row, item, int(k - w.bounds[row]), size


def passages(text: Column | str, items: list[tuple[int, str]], similarity: float = SIMILARITY) -> Column:
    """Items found in a text column, as an array of ``(item_id, similarity,
    first_word, n_words)`` ordered by item; null and empty texts hold none.

    ``items`` are at most ``ITEMS_PER_PASS``; those without any word are never found.
    """
    ids = [i for i, t in items if t]
    prepared, short = [], []
    for w in words(pa.array([t for _, t in items if t], pa.string()), apart=True):
        for row in range(len(w.bounds) - 1):
            own = w.hash[w.bounds[row] : w.bounds[row + 1]]
            if len(own) >= SHINGLE:
                prepared.append((ids[w.first_row + row], shingles(own, SHINGLE)))
            elif len(own):
                short.append((ids[w.first_row + row], own))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, whole = ItemIndex(prepared, similarity) if prepared else None, ShortItems(short)
        kind = pa.list_(
            pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int32(), "n_words": pa.int32()})
        )
        for texts in batches:
            found: list[dict] = [{} for _ in range(len(texts))]
            for w in words(texts, apart=True):
                for row, item, first, size in whole.search(w):
                    found[row][item] = (1.0, first, size)
                for row, hashes, hit in _documents_with_hits(index, w) if index else ():
                    found[row] |= index.search(hashes, hit)
            yield pa.array(
                [
                    [{"item_id": i, "similarity": s, "first_word": a, "n_words": n} for i, (s, a, n) in sorted(x.items())]
                    for x in found
                ],
                kind,
            )

    return find(text)


def with_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "passages") -> DataFrame:
    """Add the benchmark passages of each row as array column ``name``.

    ``benchmark`` has ``item_id`` and ``text``; null and repeated items do no
    harm. Its items reach the Spark driver ``ITEMS_PER_PASS`` at a time. Each
    block has its own pass over the texts, whose findings are stored before the
    next block is fetched.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select("item_id", F.col("text").alias("item")).filter("item_id is not null and item is not null")
    blocks = batched(items.distinct().orderBy("item_id", "item").toLocalIterator(), ITEMS_PER_PASS)
    first = next(blocks, ())
    second = next(blocks, None)
    if second is None:
        return docs.withColumn(name, passages(F.col(text), first))
    # Findings are few; they are kept by text, since a row has no key of its own.
    key = F.sha2(text, 256).alias("_text_key")
    found = [
        materialize(docs.select(key, passages(F.col(text), block).alias("_found")).filter("size(_found) > 0").distinct(), "passages")
        for block in chain([first, second], blocks)
    ]
    found = reduce(DataFrame.unionByName, found).groupBy("_text_key")
    found = found.agg(F.sort_array(F.flatten(F.collect_list("_found"))).alias("_found"))
    joined = docs.withColumn("_text_key", key).join(found, "_text_key", "left")
    return joined.withColumn(name, F.coalesce("_found", F.array().cast(FOUND))).drop("_text_key", "_found")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return (
        with_passages(docs.select("doc_id", "text"), benchmark)
        .select("doc_id", F.inline("passages"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    return contaminated(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    )
