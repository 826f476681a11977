"""Toxic passages as maximum-scoring segments of token log-odds.

A word's score is the log-odds of meeting it in toxic rather than clean
labelled documents. A Dirichlet prior, which adds the same few occurrences to
every word in the proportion of toxic to clean documents, keeps rare words near
zero. The beginnings of long words are counted like words of their own, and a
word scores as high as the best of them, so that a rare inflection or compound
is known by its stem. Words that do not speak for toxicity cost a little
each, and one linear scan finds every stretch of words whose score no shorter
or longer stretch beats. Several such passages tell more than one: the best
counts in full, the second half, the third a third, so that the sum grows with
the length of a clean text no faster than its best passage does. How high clean
texts of a given length reach follows an extreme-value distribution, fitted on
documents that the word scores were not learned from; a text's score compares
its own sum with that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.labels import labelled_sample
from cornerman.llm.tables import in_fold, read_corpus
from cornerman.llm.text import Words, words
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

#: The most labelled documents to learn from.
LABELLED = 40_000
#: Bytes of the beginnings that count besides the whole word.
BEGINNINGS = (7, 8)
#: Occurrences that the prior counts for each word.
PRIOR = 5.0
#: Log-odds that a word must exceed to speak for toxicity, and the cost of
#: each other word within a passage.
CLEAR, GAP = 2.0, 0.1
#: A text scores one half where clean documents with as good passages come to
#: this share of the toxic ones.
FALSE_SHARE = 0.05
#: The narrowest spread assumed for the passages of clean texts.
NARROW = 0.1

PASSAGES = "array<struct<first_word: int, n_words: int, score: double>>"


class Model(NamedTuple):
    """Hashes of words and beginnings in order with their scores, and the
    distribution of clean texts' passages: its place for a text of one word,
    its spread, and how many clean documents there are for each toxic one."""

    words: np.ndarray
    scores: np.ndarray
    place: float = 0.0
    spread: float = 1.0
    odds: float = 1.0


def segments(at: np.ndarray, scores: np.ndarray, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text whose
    words at positions ``at`` have positive ``scores`` and all others cost
    ``gap``. Each stretch joins an earlier one if together they score more
    than either, and is looked at once when it does."""
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    link: list[int] = []  # for each, the nearest earlier one that starts from a lower sum
    total, last = 0.0, -1
    for p, s in zip(at.tolist(), scores.tolist()):
        total -= gap * (p - last - 1)
        first, before, total, last = p, total, total + s, p
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = link[k]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:], link[k:]
        found.append((first, p, before, total))
        link.append(k)
    return [(a, b, end - start) for a, b, start, end in found]


def _words(texts: pa.Array) -> Iterator[tuple[Words, ...]]:
    """The words of consecutive rows: whole, and cut to each beginning."""
    return zip(*(words(texts, most_bytes=n) for n in (None, *BEGINNINGS)))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of a batch hold each word or beginning."""
    for batch in batches:
        parts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        toxic = pc.greater(batch.column("label"), 0.5)
        for k, rows in enumerate((toxic, pc.invert(toxic))):
            for forms in _words(batch.filter(rows).column("text")):
                h, r = np.concatenate([w.hash for w in forms]), np.concatenate([w.row for w in forms])
                order = np.lexsort((h, r))
                h, r = h[order], r[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                parts[k].append(h[new])
        own, n = zip(*(np.unique(np.concatenate(p), return_counts=True) for p in parts))
        both = np.concatenate(own).view(np.int64)
        zeros = [np.zeros(len(x), np.int64) for x in n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(both), pa.array(np.r_[n[0], zeros[1]]), pa.array(np.r_[zeros[0], n[1]])],
            names=["word", "toxic", "clean"],
        )


def _passages(model: Model, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
    """``(row, words, segments)`` of the rows with words."""
    for forms in _words(texts):
        w = forms[0]
        highest = np.zeros(len(w.hash))
        for form in forms if len(model.words) else ():
            at = np.minimum(np.searchsorted(model.words, form.hash), len(model.words) - 1)
            highest = np.maximum(highest, np.where(model.words[at] == form.hash, model.scores[at], 0.0))
        hits = np.flatnonzero(highest)
        scores, edges = highest[hits], np.searchsorted(hits, w.bounds)
        for row in np.flatnonzero(np.diff(w.bounds)):
            own = slice(edges[row], edges[row + 1])
            found = segments(hits[own] - w.bounds[row], scores[own]) if own.stop > own.start else []
            yield w.first_row + int(row), int(w.bounds[row + 1] - w.bounds[row]), found


def _together(found: list[tuple[int, int, float]]) -> float:
    """Scores of all segments of a text, each divided by its rank."""
    scores = np.sort([s for _, _, s in found])[::-1]
    return float((scores / np.arange(1, len(scores) + 1)).sum())


def _reach(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of all segments, less what their text's length explains."""
    out = np.full(len(texts), -np.inf)
    for row, n, found in _passages(model, texts):
        out[row] = _together(found) - model.spread * np.log(n)
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = LABELLED) -> Model:
    """Learn from at most ``most`` labelled documents: word scores from three
    quarters, the distribution of clean texts from the rest.

    Without toxic labels no word has a score and every text scores low.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, most)
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    sample = materialize(sample.withColumn("calibrating", calibrating), "toxicity-sample")
    learning = sample.filter("not calibrating")
    n, toxic = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    own_n, own_toxic = learning.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    odds = (n - toxic + 1) / (toxic + 1)
    if own_toxic in (0, own_n):
        return Model(np.zeros(0, np.uint64), np.zeros(0), odds=odds)
    share = own_toxic / own_n
    rate = lambda count, prior, size: (F.col(count) + PRIOR * prior) / size
    log_odds = F.log(rate("toxic", share, own_toxic) / rate("clean", 1 - share, own_n - own_toxic))
    lexicon = (
        learning.select("label", "text")
        .mapInArrow(_document_counts, "word long, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("word", (log_odds - CLEAR).alias("score"))
        .filter("score > 0")
        .toArrow()
    )
    hashes = lexicon["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], lexicon["score"].to_numpy()[order], spread=NARROW, odds=odds)

    @F.arrow_udf("double")
    def reach(texts: pa.Array) -> pa.Array:
        return pa.array(_reach(model, texts))

    clean = sample.filter("calibrating and label < 0.5").select(reach("text").alias("reach"))
    deviation, high = (
        clean.filter(F.col("reach") > float("-inf"))
        .agg(F.stddev("reach"), F.percentile_approx("reach", 0.99, 10_000))
        .first()
    )
    if high is None:
        return model
    # The deviation gives an extreme-value distribution its spread, and the
    # 99th percentile its place, as the tail is what passages are judged by.
    spread = max(NARROW, (deviation or 0.0) * np.sqrt(6) / np.pi)
    return model._replace(spread=spread, place=high + spread * np.log(-np.log(0.99)))


def with_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``passages``: where a
    text scores one half or more, all stretches that speak for it. Texts that are null or have no word score 0 and hold none."""
    ship_package(docs.sparkSession)

    def likely(score: float, n: int) -> float:
        """Falls from 1 as more clean documents have as good passages."""
        reach = (score - model.spread * np.log(n) - model.place) / model.spread
        clean = model.odds * -np.expm1(-np.exp(-max(reach, -50.0)))
        return 0.5 ** (clean / FALSE_SHARE)

    @F.arrow_udf(f"struct<score: double, passages: {PASSAGES}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"first_word": pa.int32(), "n_words": pa.int32(), "score": pa.float64()}))
        for texts in batches:
            scores, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            for row, n, found in _passages(model, texts):
                if found:
                    scores[row] = likely(_together(found), n)
                if scores[row] >= 0.5:
                    passages[row] = [{"first_word": a, "n_words": b - a + 1, "score": s} for a, b, s in found]
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(passages, kind)], names=["score", "passages"])

    return (
        docs.withColumn("_found", find(F.col(text)))
        .withColumns({"score": F.col("_found.score"), "passages": F.col("_found.passages")})
        .drop("_found")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from four of five folds of
    the labels; ``held_out`` marks the fifth."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    model = fit(docs, read_corpus(spark, tables_dir, "labels").filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
