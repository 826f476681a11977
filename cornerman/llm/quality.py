"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node is a rule, a conjunction of thresholds; a lasso logistic
regression over all rules keeps the few that matter. What is left is compiled
into one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.labels import labelled_sample
from cornerman.llm.tables import in_fold, read_corpus
from cornerman.llm.text import chunks, row_sums, words
from cornerman.operators.ordinal import materialize
from cornerman.session import ship_package

#: The most labelled documents that rules are learned from.
LABELLED = 20_000

#: Shares of a text's bytes, by kind of character.
_KINDS = {
    "upper": [b for b in range(128) if chr(b).isupper()],
    "digit": [b for b in range(128) if chr(b).isdigit()],
    "stop": list(b".,;:'\"-()?"),
    "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"-()?"],
    "newline": [10],
}
STATISTICS = ("n_words", "word_length", *_KINDS, "repeated", "distinct")

#: ``(statistic, is_above, threshold)``, all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


class Model(NamedTuple):
    rules: dict[Rule, float]
    intercept: float


def text_statistics(text: Column | str) -> Column:
    """Statistics of a text column as a struct; null texts count as empty."""
    table = np.zeros((len(_KINDS), 256), np.uint8)
    for k, members in enumerate(_KINDS.values()):
        table[k, members] = 1

    @F.arrow_udf("struct<" + ", ".join(f"{s}: double" for s in STATISTICS) + ">")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.zeros((len(STATISTICS), len(texts)))
            size = np.zeros(len(texts))
            for row, at, data in chunks(texts):
                own = slice(row, row + len(at) - 1)
                size[own] = np.diff(at)
                for k in range(len(_KINDS)):
                    out[2 + k, own] = row_sums(table[k][data], at)
            for w in words(texts):
                own = slice(w.first_row, w.first_row + len(w.bounds) - 1)
                out[0, own] = np.diff(w.bounds)
                again = np.zeros(len(w.hash), bool)
                again[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
                out[-2, own] = row_sums(again, w.bounds)
                order = np.lexsort((w.hash, w.row))
                h, r = w.hash[order], w.row[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                out[-1, own] = np.bincount(r[new], minlength=len(w.bounds) - 1)
            n = np.maximum(out[0], 1)
            out[1] = size / n
            out[2 : 2 + len(_KINDS)] /= np.maximum(size, 1)
            out[-2:] /= n
            yield pa.StructArray.from_arrays([pa.array(x) for x in out], names=list(STATISTICS))

    return statistics(text)


def tree_paths(description: str) -> set[Rule]:
    """Rules of the trees in a fitted forest's description: the conditions
    met on the way to every node below a root."""
    rules, path = set(), []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if m := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line):
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (STATISTICS[int(m[1])], m[2] == ">", float(m[3]))))
            rules.add(tuple(sorted(set(c for _, c in path))))
        elif "Tree" in line:
            path = []
    return rules


def rule_column(rule: Rule, statistics: str) -> Column:
    """1 where every condition of the rule holds, else 0."""
    met = [F.col(f"{statistics}.{s}") > t if above else F.col(f"{statistics}.{s}") <= t for s, above, t in rule]
    return reduce(Column.__and__, met).cast("double")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED) -> Model:
    """Learn rules from at most ``most`` labelled documents.

    With no label, or one class alone, there are no rules and the score is
    the smoothed share of positive labels.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, most)
    sample = materialize(sample.select("label", text_statistics("text").alias("s")), "quality-sample")
    n, good = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return Model({}, float(np.log((good + 1) / (n - good + 1))))
    flat = sample.select("label", "s", *[F.col(f"s.{s}").alias(s) for s in STATISTICS])
    together = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", numTrees=20, maxDepth=3, maxBins=64, featureSubsetStrategy="onethird", seed=1
    ).fit(together.transform(flat))
    rules = sorted(tree_paths(forest.toDebugString))
    if not rules:
        return Model({}, float(np.log((good + 1) / (n - good + 1))))
    marked = sample.select("label", *[rule_column(r, "s").alias(f"r{k}") for k, r in enumerate(rules)])
    together = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features")
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=0.002, maxIter=60)
    fitted = lasso.fit(together.transform(marked).select("label", "features"))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients) if w}
    return Model(weights, float(fitted.intercept))


def score_column(model: Model, statistics: str) -> Column:
    """The model as an expression over a column of ``text_statistics``."""
    total = F.lit(model.intercept)
    for rule, weight in model.rules.items():
        total = total + rule_column(rule, statistics) * weight
    return 1 / (1 + F.exp(-total))


def with_quality(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name`` (0 to 1, higher is better); null and empty texts are
    scored by the statistics of an empty text."""
    ship_package(docs.sparkSession)
    # Kept apart from the rules, which would each run the Python function again.
    own = "_text_statistics"
    return docs.withColumn(own, text_statistics(F.col(text))).withColumn(name, score_column(model, own)).drop(own)


def learned_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of two of three folds of the labels."""
    return fit(docs, labels.filter(~in_fold("doc_id", 3, 1)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every stored document; ``held_out`` marks the fold whose
    labels were not used."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = learned_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id",
        in_fold("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
