"""Finding secrets in a corpus through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must hold. One pass over the corpus posts which of those
trigrams each text has; the postings are intersected by text, and a rule then
runs only on the texts its query leaves. A rule without mandatory trigrams
runs on all of them. Everything is DataFrame functions.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.operators.ordinal import materialize


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern``, from the left and without
    overlap, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

#: Strings that a part of an expression may spell out before it is cut there.
_SPELLED = 64


def _grams(strings: set[str]) -> set[frozenset[str]]:
    return {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}


def _spell(parts) -> set[str] | None:
    """All strings that match, if they are few."""
    out = {""}
    for kind, arg in parts:
        if kind is op.LITERAL:
            more = {chr(arg).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            more = {chr(c).lower() for _, c in arg}
        elif kind is op.SUBPATTERN:
            more = _spell(arg[-1])
        elif kind is op.BRANCH:
            spelled = [_spell(p) for p in arg[1]]
            more = None if None in spelled else set().union(*spelled)
        elif kind is op.MAX_REPEAT and arg[1] == 1:
            more = _spell(arg[2])
            more = more and (more if arg[0] else more | {""})
        else:
            more = None
        if more is None or len(out) * len(more) > _SPELLED:
            return None
        out = {a + b for a in out for b in more}
    return out


def _query(parts) -> set[frozenset[str]]:
    parts, all_of = list(parts), {frozenset()}

    def require(options: set[frozenset[str]]) -> None:
        nonlocal all_of
        both = {a | b for a in all_of for b in options}
        all_of = {a for a in both if not any(b < a for b in both)}

    while parts:
        n = next((n for n in range(len(parts), 0, -1) if _spell(parts[:n]) is not None), 0)
        if n:
            require(_grams(_spell(parts[:n])))
        else:
            n, (kind, arg) = 1, parts[0]
            if kind is op.SUBPATTERN:
                require(_query(arg[-1]))
            elif kind is op.BRANCH:
                require(set().union(*map(_query, arg[1])))
            elif kind is op.MAX_REPEAT and arg[0]:
                require(_query(arg[2]))
        parts = parts[n:]
    return all_of


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams that a match must hold: all of any one list.
    Empty if some match needs no trigram."""
    found = _query(_parser.parse(pattern))
    return [] if frozenset() in found else sorted(map(sorted, found))


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, text_key)`` for ``texts(text_key, text)``."""
    present = lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(low, g))
    # The inner array binds the lower-case text once for all trigrams.
    found = F.transform(F.array(F.lower("text")), present)[0]
    return texts.select(F.explode(found).alias("trigram"), "text_key")


def candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """``(text_key, kinds)`` with the kinds whose query a text's postings meet."""
    has = lambda grams: F.size(F.array_except(F.array(*map(F.lit, grams)), "trigrams")) == 0
    kinds = []
    for kind, options in queries.items():
        any_of = has(options[0])
        for grams in options[1:]:
            any_of = any_of | has(grams)
        kinds.append(F.when(any_of, F.lit(kind)))
    return (
        postings.groupBy("text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("text_key", F.array_compact(F.array(*kinds)).alias("kinds"))
        .filter(F.size("kinds") > 0)
    )


def _running_starts(gaps: Column, sizes: Column) -> Column:
    """Where each match starts: all gaps up to it and all matches before it.
    Sums run over blocks, so many matches in one text stay affordable."""
    block = 256
    steps = F.zip_with(gaps, sizes, lambda g, s: F.struct(g.alias("gap"), F.coalesce(s, F.lit(0)).alias("size")))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x.gap + x.size)

    def starts(xs: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / block).cast("int")),
            lambda b: total(F.slice(xs, b * block + 1, block)),
        )
        before = F.aggregate(
            blocks, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))
        )
        return F.transform(
            F.array(before),
            lambda sums: F.transform(
                xs,
                lambda x, i: F.get(sums, F.floor(i / block).cast("int"))
                + total(F.slice(xs, F.floor(i / block).cast("int") * block + 1, i % block))
                + x.gap,
            ),
        )[0]

    return F.transform(F.array(steps), starts)[0]


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Matches of a rule as ``(start, rule, end)``, counted in characters."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start: int, rule: int, end: int>>")

    def located(found: Column) -> Column:
        sizes = F.transform(found, F.length)
        starts = _running_starts(F.transform(F.split(text, rule.pattern, -1), F.length), sizes)
        checked = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
        spans = F.zip_with(
            F.arrays_zip(F.slice(starts, 1, F.size(found)).alias("start"), sizes.alias("size")),
            checked,
            lambda s, c: F.when(
                F.length(c) >= rule.least,
                F.struct(s["start"].alias("start"), F.lit(number).alias("rule"), (s["start"] + s["size"]).alias("end")),
            ),
        )
        return F.when(F.size(found) > 0, F.array_compact(spans)).otherwise(none)

    return F.transform(F.array(F.regexp_extract_all(text, pattern, F.lit(0))), located)[0]


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of ``(start, rule, end)`` ordered by start,
    then rule; ``rule`` is the position in ``rules``, offsets count
    characters, ends are exclusive. Null and empty texts hold none.

    Texts are keyed by hash in the index, so copies share one posting; a
    clash of hashes only adds a text to verify.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    docs = docs.drop("secrets").withColumn("_key", F.xxhash64(text))
    if queries:
        trigrams = sorted({g for q in queries.values() for option in q for g in option})
        texts = docs.select(F.col("_key").alias("text_key"), F.col(text).alias("text"))
        # Stored, so that its size decides between a broadcast and a shuffle.
        found = materialize(candidates(trigram_postings(texts, trigrams), queries), "secret-candidates")
        found = found.withColumnsRenamed({"text_key": "_key", "kinds": "_kinds"})
        docs = docs.join(found, "_key", "left")
    else:
        docs = docs.withColumn("_kinds", F.array().cast("array<string>"))
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = [
        F.when(F.array_contains("_kinds", r.kind), _spans(whole, n, r)) if r.kind in queries else _spans(whole, n, r)
        for n, r in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start: int, rule: int, end: int>>")
    joined = F.concat(*[F.coalesce(s, none) for s in spans])
    return docs.withColumn("secrets", F.array_sort(joined)).drop("_key", "_kinds")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the stored documents: counts by kind, and their places."""
    docs = with_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    written = F.transform("secrets", lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"]))
    found = F.transform("secrets", lambda s: s["rule"])
    counts = [
        (F.size(found) - F.size(F.array_remove(found, n))).cast("long").alias(f"n_{r.kind}")
        for n, r in enumerate(RULES)
    ]
    return docs.withColumn("spans", F.array_join(written, ",")).select(
        "doc_id", *counts, F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
