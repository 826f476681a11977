"""Deleting passages that an earlier document, or the same one, already has.

Passages are found by winnowing. A fingerprint covers ``PASSAGE_WORDS`` words in
a row, and starts at the smallest word hash of every ``WINDOW`` starts in a row.
Two texts that share ``PASSAGE_WORDS + WINDOW - 1`` words in a row, 45, thus
choose a common start among them, whatever surrounds them; where such a run
begins with one word over and over, it is its rest that counts. The earliest
place of a fingerprint is its original. Everywhere else its words are deleted,
and so are the words around them for as long as the original goes on alike.

Everything is DataFrame functions; only hashes and positions move until the
final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.llm.tables import read_corpus
from cornerman.operators.ordinal import materialize

#: Words in a row that a fingerprint covers, and starts of which one is chosen.
PASSAGE_WORDS, WINDOW = 30, 16
#: Bits for the position of a word, below those of its hash.
PLACE_BITS = 26

#: White space of any kind. Letters leave such a class after few comparisons.
_SPACE = (
    r"[ \t\n\x0b\f\r\u0085\u00a0"
    r"[\u1680-\u3000&&[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]]]"
)
#: Characters after which a word ends in scripts without spaces, where about a
#: syllable counts as a word: Chinese characters and kana, and the vowels and
#: signs of Thai, Lao, Burmese and Khmer that join no consonants.
_SYLLABLE = (
    r"[\u0e30-\x{3ffff}&&[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
    r"\u0e30-\u0e3a\u0e47-\u0e4e\u0eb0-\u0ebc\u0ec8-\u0ece\u102b-\u1038\u103a-\u103e\u17b6-\u17d1]]"
)
#: Between a syllable and the next word; marks stay with their letter.
_AFTER_SYLLABLE = rf"(?<={_SYLLABLE})(?!{_SPACE}|\p{{M}}|\z)"
_BLANK = " \t\r\n\u00a0\u3000"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _split(text: Column | str, gap: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_SYLLABLE), F.split(text, f"{gap}|{_AFTER_SYLLABLE}", -1)).otherwise(F.split(text, gap, -1))


def bare_words(text: Column | str) -> Column:
    """The words of a text without white space."""
    return _split(text, f"{_SPACE}+")


def cut(text: Column | str) -> Column:
    """The same words, in the same places, with the white space that follows them."""
    return _split(text, rf"(?<={_SPACE})(?!{_SPACE}|\z)")


def _ends_clause(word: Column) -> Column:
    return word.rlike(r"[.,;:!?]\s|\n")


def _window_minima(keys: Column) -> Column:
    """The smallest of each ``WINDOW`` (4 times 4) keys in a row."""

    def of_four(step: int):
        return lambda x: F.transform(x, lambda k, i: F.least(k, *[F.get(x, i + n * step) for n in (1, 2, 3)]))

    return _let(_let(keys, of_four(1)), of_four(4))


def fingerprints(text: Column | str) -> Column:
    """Fingerprints of a text, as ``(print, first)`` with the position of the first word."""

    def chosen(hashes: Column) -> Column:
        starts = F.size(hashes) - PASSAGE_WORDS + 1
        keys = F.transform(F.slice(hashes, F.lit(1), starts), lambda h, i: F.shiftleft(h, PLACE_BITS) + i)
        # A text with few starts has one window; windows beyond the last start don't count.
        minima = F.slice(_window_minima(keys), F.lit(1), F.greatest(starts - WINDOW + 1, F.lit(1)))
        places = F.transform(F.array_distinct(minima), lambda k: k.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))
        # Of one word over and over, every start is smallest once.
        fresh = lambda i: (i % WINDOW == 0) | ~F.get(hashes, i).eqNullSafe(F.get(hashes, i - 1))
        return F.transform(
            F.filter(places, fresh),
            lambda i: F.struct(F.xxhash64(F.slice(hashes, i + 1, PASSAGE_WORDS)).alias("print"), i.alias("first")),
        )

    long_enough = lambda hashes: F.when(F.size(hashes) >= PASSAGE_WORDS, chosen(hashes))
    return _let(F.transform(bare_words(text), lambda w: F.xxhash64(w)), long_enough)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc, runs)`` for ``docs(doc, text)`` with something to delete: runs
    of words, as first and last position, and where the originals of their
    ends begin (``left``) and end (``right``).

    ``doc`` is any orderable key; of two equal passages, the one with the
    smaller key, or further up in the same text, is the original.
    """
    places = docs.select("doc", F.inline(fingerprints("text"))).select("print", F.struct("doc", "first").alias("place"))
    places = materialize(places, "fingerprints")
    sources = places.groupBy("print").agg(F.min("place").alias("source"), F.count(F.lit(1)).alias("n"))
    # Stored, so that the join has two plain shuffles and can split a common fingerprint.
    sources = materialize(sources.filter("n > 1").drop("n"), "originals")
    found = places.join(sources.hint("merge"), "print").filter("place > source")
    found = found.groupBy("place.doc").agg(F.sort_array(F.collect_set(F.struct("place.first", "source"))).alias("all"))

    def runs(x: Column) -> Column:
        begins = F.filter(x, lambda m, k: (k == 0) | (m["first"] > F.get(x, k - 1)["first"] + PASSAGE_WORDS))
        ends = F.filter(x, lambda m, k: (k == F.size(x) - 1) | (F.get(x, k + 1)["first"] > m["first"] + PASSAGE_WORDS))
        after = lambda source: F.struct(source["doc"].alias("doc"), (source["first"] + PASSAGE_WORDS).alias("first"))
        return F.zip_with(
            begins, ends,
            lambda a, b: F.struct(
                a["first"].alias("first"), (b["first"] + PASSAGE_WORDS - 1).alias("last"),
                a["source"].alias("left"), after(b["source"]).alias("right"),
            ),
        )

    return found.select("doc", runs(F.col("all")).alias("runs"))


def _around(words: Column, at: Column, back: Column, bare=lambda w: w) -> Column:
    """Hashes of the words before ``at``, nearest first (``back``), or from there on."""
    before = F.reverse(F.slice(words, F.greatest(at - WINDOW + 2, F.lit(1)), F.least(at, F.lit(WINDOW - 1))))
    return F.transform(F.when(back, before).otherwise(F.slice(words, at + 1, WINDOW - 1)), lambda w: F.xxhash64(bare(w)))


def surroundings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``(doc, ends)``: for each end of a run, what its original has there."""
    run = found.select("doc", F.explode("runs").alias("r"))
    ends = run.select(
        "doc",
        F.inline(
            F.array(
                F.struct(F.col("r.first").alias("at"), F.lit(True).alias("back"), F.col("r.left").alias("source")),
                F.struct((F.col("r.last") + 1).alias("at"), F.lit(False).alias("back"), F.col("r.right").alias("source")),
            )
        ),
    )
    wanted = ends.groupBy("source.doc").agg(F.collect_set(F.struct("source.first", "back")).alias("places"))
    around = docs.join(wanted.hint("merge"), "doc").select(
        F.col("doc").alias("source_doc"),
        F.inline(
            _let(
                bare_words("text"),
                lambda words: F.transform(
                    "places", lambda p: F.struct(p["first"].alias("first"), p["back"].alias("back"), _around(words, p["first"], p["back"]).alias("words"))
                ),
            )
        ),
    ).distinct()
    ends = ends.select("doc", "at", "back", F.col("source.doc").alias("source_doc"), F.col("source.first").alias("first"))
    joined = ends.join(around, ["source_doc", "first", "back"])
    return joined.groupBy("doc").agg(F.collect_list(F.struct("at", "back", "words")).alias("ends"))


def _extended(words: Column) -> Column:
    """Runs of deleted words, in order, with the words that go on like the original."""
    bare = lambda w: F.regexp_replace(w, rf"{_SPACE}+\z", "")

    def more(end: Column) -> Column:
        own = _around(words, end["at"], end["back"], bare)
        alike = F.zip_with(own, end["words"], lambda a, b: a.eqNullSafe(b))
        stop = F.array_position(alike, F.lit(False)).cast("int")
        n = F.when(stop > 0, stop - 1).otherwise(F.size(alike))
        return F.struct(
            F.when(end["back"], end["at"] - n).otherwise(end["at"]).alias("first"),
            F.when(end["back"], end["at"] - 1).otherwise(end["at"] + n - 1).alias("last"),
        )

    own = F.transform("_runs", lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last")))
    return F.sort_array(F.concat(own, F.transform(F.coalesce("_ends", F.array()), more)))


def _rest(words: Column) -> Column:
    """The text without its runs, and how many lines these touched."""
    nothing = F.struct(
        F.lit(0).alias("next"), F.lit(0).alias("gone"), F.array().cast("array<struct<first:int,n:int>>").alias("kept")
    )

    def step(state: Column, run: Column) -> Column:
        gap = run["first"] > state["next"]
        first = F.greatest(run["first"], state["next"])
        lines = F.size(F.filter(F.slice(words, first + 1, F.greatest(run["last"] - first, F.lit(0))), _ends_clause))
        piece = F.struct(state["next"].alias("first"), (run["first"] - state["next"]).alias("n"))
        return F.struct(
            F.greatest(state["next"], run["last"] + 1).alias("next"),
            (state["gone"] + lines + gap.cast("int")).alias("gone"),
            F.when(gap, F.concat(state["kept"], F.array(piece))).otherwise(state["kept"]).alias("kept"),
        )

    def joined(state: Column) -> Column:
        size = F.size(words)
        pieces = F.transform(state["kept"], lambda p: F.array_join(F.slice(words, p["first"] + 1, p["n"]), ""))
        start = F.array_join(pieces, "")
        end = F.array_join(F.slice(words, state["next"] + 1, size), "")
        # White space before a deleted end goes too.
        text = F.when(state["next"] >= size, F.rtrim(start, F.lit(_BLANK))).otherwise(F.concat(start, end))
        return F.struct(text.alias("text"), F.greatest(state["gone"], F.lit(1)).alias("gone"))

    return F.aggregate(_extended(words), nothing, step, joined)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of passages deleted from ``text``, and
    ``deleted_lines`` counting the lines, also cut at punctuation, that lost
    words. A passage is a run of ``PASSAGE_WORDS`` words or more.

    Every row stays, a full copy of an earlier one with an empty text. A null
    text stays null. Documents are ordered by ``doc_id``, null first; rows
    that share both id and text count as one document and are treated alike.
    """
    docs = docs.drop("deleted_lines").withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    texts = docs.select(F.col("_doc").alias("doc"), "text")
    found = materialize(repeated_passages(texts), "repeated")
    found = found.join(surroundings(texts, found), "doc", "left").withColumnsRenamed(
        {"doc": "_doc", "runs": "_runs", "ends": "_ends"}
    )
    # The runs grow with the corpus, so they are shuffled at every size.
    joined = docs.join(found.hint("merge"), "_doc", "left")
    joined = joined.withColumn("_rest", F.when(F.col("_runs").isNotNull(), _let(cut("text"), _rest)))
    return joined.withColumns(
        {
            "deleted_lines": F.coalesce("_rest.gone", F.lit(0)),
            "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.col("_rest.text")),
        }
    ).drop("_doc", "_runs", "_ends", "_rest")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents without passages that repeat an earlier one."""
    return without_repeated_passages(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
