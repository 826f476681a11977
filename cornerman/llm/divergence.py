"""How the sources of each language differ in their choice of words.

Every source of a language gets a smoothed share of each common term, in
billionths. Two sources are as far apart as these shares differ in total, and
a source's own terms are those that it uses more than its language does.

Most terms are absent from most sources, so distances start from what two
sources would have if both lacked every term, and are corrected for the terms
that they hold. Corrections for terms that both hold come from a
frequent-pattern tree: a term is a path of its sources and their shares, in one
order of sources, and terms with the same beginning share its nodes. A node
meets each of its ancestors once, weighted by the terms below it. Paths are
sorted across the cluster, so that a task holds a stretch of the tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.llm.text import chunks
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package, shuffle_partitions

#: Bytes of text whose terms are counted together before they go to Spark.
COUNT_BYTES = 1 << 23
#: Cells of the path table that a task looks at together.
CELLS = 1 << 18
#: Added to every count, and what the shares of a source add up to, about.
PRIOR, WHOLE = 5, 1_000_000_000

#: Letters in lower case and all bytes of other characters; the rest is space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)

COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by ``(lang, source)``, in parts
    that are still to be added up. Every group also has the empty term."""
    for batch in batches:
        lang, source = (batch.column(k).dictionary_encode() for k in ("lang", "source"))
        groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for first, at, data in chunks(batch.column("text"), COUNT_BYTES):
            folded = pa.StringArray.from_buffers(
                len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(_FOLD[data])
            )
            lists = pc.split_pattern(folded, " ")
            term = lists.flatten().dictionary_encode()
            # One entry for each term of a document, then for each of a group.
            size = len(term.dictionary)
            pair, n = np.unique(
                pc.list_parent_indices(lists).to_numpy() * size + term.indices.to_numpy(), return_counts=True
            )
            key, place = np.unique(groups[first + pair // size] * size + pair % size, return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, place, n)
            group = key // size
            found = [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                term.dictionary.take(pa.array(key % size)),
                pa.array(total),
                pa.array(np.bincount(place, minlength=len(key)).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(found, names=["lang", "source", "term", "n", "docs"])
            lone = np.unique(groups[first : first + len(at) - 1])
            none = pa.array(np.zeros(len(lone), np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(lone // len(source.dictionary))),
                    source.dictionary.take(pa.array(lone % len(source.dictionary))),
                    pa.array([""] * len(lone)), none, none,
                ],
                names=["lang", "source", "term", "n", "docs"],
            )


def common_terms(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, source, term, n, total, lead)`` for terms in ``least``
    documents of their language: occurrences in the source and the language,
    and whether this row stands for the term in its language. Each group also
    has a row with the empty term."""
    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has a row for each source, so these groups stay small; the empty
    # term has no more.
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns(
        {
            "n": F.when(F.col("term") == "", 0).otherwise(F.col("n")),
            "spread": F.sum("docs").over(term),
            "total": F.sum("n").over(term),
            "lead": F.min("source").over(term) == F.col("source"),
        }
    )
    return counts.filter((F.col("spread") >= least) | (F.col("term") == "")).drop("spread", "docs")


def share(n: Column | str | int, whole: Column | str, terms: Column | str) -> Column:
    """The smoothed share of ``n`` in ``whole``, in billionths, from 1 up."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else F.lit(c)).cast("decimal(19,0)")
    top = (exact(n) + PRIOR) * F.lit(WHOLE).cast("decimal(10,0)")
    bottom = exact(whole) + exact(terms) * PRIOR
    return F.call_function("div", top, F.nullif(bottom, F.lit(0))) + 1


def path_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, a, b, value)``: what the sources ``a`` and ``b``, by rank,
    differ less or more where both hold a term. Paths come in order, with the
    number of terms that have them."""
    for whole in batches:
        width = max(1, int(pc.max(pc.list_value_length(whole.column("path"))).as_py() or 0))
        step = max(1, CELLS // width**2)
        for start in range(0, len(whole), step):
            yield _corrections(whole.slice(start, step))


def _corrections(batch: pa.RecordBatch) -> pa.RecordBatch:
    lang = batch.column("lang").dictionary_encode()
    langs, terms = lang.indices.to_numpy(), batch.column("terms").to_numpy()
    path = batch.column("path")
    length = pc.list_value_length(path).to_numpy()
    row = np.repeat(np.arange(len(length)), length)
    level = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    cells = {k: np.full((len(length), length.max(initial=1)), -1, np.int64) for k in ("rank", "share", "lacking")}
    for k, cell in cells.items():
        cell[row, level] = path.flatten().field(k).to_numpy()
    rank, held, lacking = cells.values()
    # A node begins wherever the path up to its level changes.
    changed = np.ones(rank.shape, bool)
    changed[1:] = (rank[1:] != rank[:-1]) | (held[1:] != held[:-1]) | (langs[1:] != langs[:-1])[:, None]
    changed = np.logical_or.accumulate(changed, axis=1)
    keys, values = [np.zeros((3, 0), np.int64)], [np.zeros(0, np.int64)]
    for k in range(1, rank.shape[1]):
        node = np.flatnonzero(changed[:, k])
        weight = np.add.reduceat(terms, node)
        real = rank[node, k] >= 0
        node, weight = node[real], weight[real, None]
        p, p0, q, q0 = held[node, k, None], lacking[node, k, None], held[node, :k], lacking[node, :k]
        value = weight * (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0))
        own = np.broadcast_to(rank[node, k, None], q.shape)
        where = np.broadcast_to(langs[node, None], q.shape)
        keys.append(np.stack([where.ravel(), rank[node, :k].ravel(), own.ravel()]))
        values.append(value.ravel())
    key, place = np.unique(np.hstack(keys), axis=1, return_inverse=True)
    total = np.zeros(key.shape[1], np.int64)
    np.add.at(total, place.ravel(), np.hstack(values))
    found = [lang.dictionary.take(pa.array(key[0])), pa.array(key[1]), pa.array(key[2]), pa.array(total)]
    return pa.RecordBatch.from_arrays(found, names=["lang", "a", "b", "value"])


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, a, b, value)`` for each two sources of a language, by rank:
    the differences of their shares, summed over all common terms."""
    spark = terms.sparkSession
    held = terms.join(groups, ["lang", "source"]).withColumn("share", share("n", "whole", "terms"))
    paths = (
        held.groupBy("lang", "term")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "share", "lacking"))).alias("path"))
        .groupBy("lang", "path")
        .agg(F.count(F.lit(1)).alias("terms"))
        .repartitionByRange(shuffle_partitions(spark), "lang", "path")
        .sortWithinPartitions("lang", "path")
    )
    both = paths.mapInArrow(path_corrections, "lang string, a long, b long, value long")

    other = groups.select("lang", F.col("rank").alias("to"), F.col("lacking").alias("to_lacking"))
    in_order = [F.least("rank", "to").alias("a"), F.greatest("rank", "to").alias("b")]
    gap = F.abs(F.col("lacking") - F.col("to_lacking"))
    neither = groups.join(other, "lang").filter(F.col("rank") < F.col("to"))
    neither = neither.select("lang", *in_order, F.coalesce(F.col("terms") * gap, F.lit(0)).alias("value"))
    # Terms with the same share in a source are corrected together.
    alike = held.groupBy("lang", "rank", "share", "lacking").agg(F.count(F.lit(1)).alias("held"))
    one = alike.join(other, "lang").filter(F.col("rank") != F.col("to"))
    one = one.select(
        "lang", *in_order, (F.col("held") * (F.abs(F.col("share") - F.col("to_lacking")) - gap)).alias("value")
    )
    parts = neither.unionByName(one).unionByName(both)
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = 30, own_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(text, lang, source)``.

    Part ``pair`` gives each source its distance to every other source of the
    language, furthest first; part ``term`` gives the ``own_terms`` terms that
    it uses most beyond the language's share. Terms are runs of letters, in
    lower case as far as A to Z go, and count if ``least`` documents of the
    language have them. Nulls count as empty, which is a language and a source
    like any other; a source without terms takes part with no occurrences.
    Repeated rows count each time.
    """
    rows = materialize(common_terms(docs, least), "terms")
    terms = rows.filter("term != ''")
    langs = rows.groupBy("lang").agg(
        F.sum("n").alias("lang_whole"), F.count_if((F.col("term") != "") & F.col("lead")).alias("terms")
    )
    groups = rows.groupBy("lang", "source").agg(F.sum("n").alias("whole"), F.count(F.lit(1)).alias("held"))
    # Sources with most terms come first, so that more terms share a beginning.
    groups = groups.join(langs, "lang").withColumns(
        {
            "rank": F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("held"), "source")).cast("long"),
            "lacking": share(0, "whole", "terms"),
        }
    )
    groups = materialize(groups.drop("held"), "sources")

    distances = source_distances(terms.select("lang", "source", "term", "n"), groups)
    name = lambda k, c: groups.select("lang", F.col("rank").alias(k), F.col("source").alias(c))
    named = distances.join(name("a", "one"), ["lang", "a"]).join(name("b", "two"), ["lang", "b"])
    sides = F.inline(
        F.array(
            F.struct(F.col("one").alias("source"), F.col("two").alias("item")),
            F.struct(F.col("two").alias("source"), F.col("one").alias("item")),
        )
    )
    pairs = named.select("lang", sides, F.lit("pair").alias("part"), "value")

    excess = share("n", "whole", "terms") - share("total", "lang_whole", "terms")
    own = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), excess.alias("value")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(by_value))
    own = ranked(own.filter("value > 0")).filter(F.col("rank") <= own_terms)
    return ranked(pairs).unionByName(own).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the stored documents differ, by language."""
    return source_divergence(read_corpus(spark, tables_dir, "documents"))
