"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each bit
tells the languages on either side apart from byte trigrams: its weight for a
trigram is the log-odds of seeing it on the +1 side. A text's margins on all
bits are compared with every codeword; a bit's loss counts by how reliably
its classifier puts that language on the right side, and the codeword with
the least loss wins, even if some bits are wrong. A text whose two best
codewords lie close together is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import in_fold, read_corpus
from cornerman.llm.text import chunks
from cornerman.session import ship_package

#: Trigrams are hashed into so many buckets.
BUCKETS = 1 << 13
#: About how many texts of each language the classifiers learn from.
TEXTS_PER_LANGUAGE = 20_000
#: Trigrams summed at a time.
SLICE = 1 << 20
#: A relative gap between the two best codewords below this is ambiguous.
CLEAR_GAP = 0.2

#: ASCII bytes that are no letters all count as a space.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32


class Model(NamedTuple):
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray


def trigram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, buckets)``: a bucket for each byte of a text but
    its last two."""
    for row, at, data in chunks(pc.utf8_lower(texts)):
        b = _LETTER[data]
        code = np.zeros(len(b), np.uint32)
        code[:-2] = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(19)
        keep = np.ones(len(b), bool)
        for k in (1, 2):
            keep[np.maximum(at[1:] - k, at[:-1])[at[1:] > at[:-1]]] = False
        yield row, np.concatenate([[0], np.cumsum(keep)])[at], code[keep]


def codebook(n: int) -> np.ndarray:
    """Codewords of ``n`` languages as rows: all ways to part them if they
    are few, else random ones far apart."""
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= 7:
        parts = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(parts, np.int8).T
    rng, best = np.random.default_rng(n), None
    for _ in range(100):
        book = rng.choice(np.array([1, -1], np.int8), (n, int(np.ceil(10 * np.log2(n)))))
        alike = book.astype(int) @ book.T
        apart = -alike[~np.eye(n, dtype=bool)].max()
        if np.abs(book.sum(0)).max() < n and (best is None or apart > best[0]):
            best = apart, book
    return best[1]


def _margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean weight of each text's trigrams for every bit."""
    out = np.zeros((len(texts), weights.shape[1]))
    for row, at, code in trigram_buckets(texts):
        for a in range(0, len(code), SLICE):
            inside = np.clip(at - a, 0, min(SLICE, len(code) - a))
            filled = np.flatnonzero(np.diff(inside))
            out[row + filled] += np.add.reduceat(weights[code[a : a + SLICE]], inside[filled], axis=0)
        out[row : row + len(at) - 1] /= np.maximum(np.diff(at), 1)[:, None]
    return out


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs by language, over a whole task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), language)).column("text")
            total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            for _, _, code in trigram_buckets(own):
                total += np.bincount(code, minlength=BUCKETS)
    for language, total in counts.items():
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(bucket), pa.string()), pa.array(bucket), pa.array(total[bucket])],
            names=["lang", "bucket", "n"],
        )


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from ``docs(doc_id, text, lang)``; rows with a null are skipped.

    Of a language with more texts than ``per_language``, a fixed share chosen
    by hash is used. Only counts by language and bucket reach the Spark driver.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    book = codebook(len(languages))
    if len(languages) < 2:
        return Model(languages, book, np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.ones(book.shape))
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, per_language / sizes[l]))])
    sample = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counted = (
        sample.select("lang", "text")
        .mapInArrow(_bucket_counts, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    n = np.full((len(languages), BUCKETS), 0.5)
    place = {l: i for i, l in enumerate(languages)}
    rows = [place[l] for l in counted["lang"].to_pylist()]
    n[rows, counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    share_of = n / n.sum(axis=1, keepdims=True)
    side = lambda s: (book == s).T @ share_of / (book == s).sum(0)[:, None]
    weights = np.log(side(1) / side(-1)).T.astype(np.float32)

    @F.arrow_udf("array<double>")
    def margins(texts: pa.Array) -> pa.Array:
        return pa.array(list(_margins(weights, texts)), pa.list_(pa.float64()))

    bits = range(book.shape[1])
    found = (
        sample.select("lang", margins("text").alias("m"))
        .groupBy("lang")
        .agg(
            F.array(*[F.avg((F.col("m")[j] > 0).cast("double")) for j in bits]).alias("positive"),
            F.array(*[F.avg(F.abs(F.col("m")[j])) for j in bits]).alias("size"),
        )
        .collect()
    )
    trust, scale = np.full(book.shape, 0.5), np.full(book.shape, 1e-9)
    for r in found:
        i = place[r.lang]
        trust[i] = np.where(book[i] > 0, r.positive, 1 - np.array(r.positive))
        scale[i] = np.maximum(r.size, 1e-9)
    trust = np.maximum(trust, 1e-3)
    return Model(languages, book, weights, scale.mean(0), trust / trust.sum(1, keepdims=True))


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language of each row of margins, its score, and whether the
    choice is ambiguous."""
    if len(model.languages) < 2:
        one = np.ones(len(margins))
        return np.zeros(len(margins), int), one, one == 0
    bounded = np.clip(margins / model.scale, -4, 4)
    loss = np.exp(-bounded[:, None, :] * model.codewords[None]) * model.trust[None]
    loss = loss.sum(axis=2)
    order = np.argsort(loss, axis=1, kind="stable")
    first, second = (np.take_along_axis(loss, order[:, k : k + 1], 1)[:, 0] for k in (0, 1))
    likely = np.exp(4 * (first[:, None] - loss))
    return order[:, 0], 1 / likely.sum(axis=1), (second - first) < CLEAR_GAP * second


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter, and any text if no language was
    learned, is ``und`` with score 0 and ambiguous.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, score, unsure = decode(model, _margins(model.weights, texts))
            names = pa.array(model.languages, pa.string()).take(pa.array(best, pa.int64()))
            yield pa.StructArray.from_arrays(
                [names, pa.array(score), pa.array(unsure)], names=["lang", "score", "ambiguous"]
            )

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    out = docs.withColumn("_found", predict(F.col(text)) if model.languages else F.lit(None).cast("struct<lang: string, score: double, ambiguous: boolean>"))
    return out.withColumns(
        {
            "lang_pred": F.when(known, F.col("_found.lang")).otherwise("und"),
            "score": F.when(known, F.col("_found.score")).otherwise(0.0),
            "ambiguous": F.when(known, F.col("_found.ambiguous")).otherwise(True),
        }
    ).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from three of
    four folds; ``held_out`` marks the fourth."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(docs.filter(~held_out))
    found = with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
