"""Column expressions used across the jobs.

Everything here is a native Spark ``Column`` expression, so it runs inside
whole-stage code generation with no Python on executors. The ``try_*``
functions keep the expressions safe under ANSI mode: malformed text becomes
null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"(?U)\s"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (``trim`` only
    removes spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def clean_text(c: str | Column, squish: bool = False) -> Column:
    """Remove newlines, then trim; ``squish`` also collapses inner white space."""
    out = F.regexp_replace(col_(c), "\n", "")
    if squish:
        out = F.regexp_replace(out, r"(?U)\s+", " ")
    return strip_ws(out)


def squish(c: str | Column) -> Column:
    """Collapse each white-space run to one space and trim the ends."""
    return strip_ws(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def replace_first(c: str | Column, pattern: str, repl: str) -> Column:
    """Replace the first match of ``pattern`` (a regex without groups)."""
    return F.regexp_replace(col_(c), f"^(?s)(.*?){pattern}", f"$1{repl}")


def whole_number(c: str | Column) -> Column:
    """Integer text to int; anything else (including overflow) to null."""
    c = col_(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def landed_attempts(c: str | Column) -> tuple[Column, Column]:
    """'12 of 30' to (12, 30); other text to (null, null)."""
    c = col_(c)
    ok = c.rlike(r"^[0-9]+ of [0-9]+$")
    parts = F.split(c, " of ", 2)
    return (
        F.when(ok, F.get(parts, 0).try_cast("int")),
        F.when(ok, F.get(parts, 1).try_cast("int")),
    )


def percent_fraction(c: str | Column) -> Column:
    """'40%' to 0.01 * 40 as a double; other text to null."""
    c = col_(c)
    num = F.regexp_extract(c, r"^(-?[0-9]+(?:\.[0-9]+)?)%$", 1)
    return F.when(num != "", F.lit(0.01) * num.try_cast("double"))


def long_date(c: str | Column) -> Column:
    """'April 08, 2023' (full or three-letter month) to a date; else null."""
    c = col_(c)
    return F.coalesce(
        F.try_to_date(c, "MMMM d, yyyy"), F.try_to_date(c, "MMM d, yyyy")
    )


def ordinal_date(c: str | Column, all_suffixes: bool = False) -> Column:
    """'Nov 12th 2022' to a date.

    By default only the first 'th' is removed, so days written with 'st',
    'nd' or 'rd' give null; ``all_suffixes`` strips any ordinal suffix after
    the day number.
    """
    c = col_(c)
    if all_suffixes:
        text = F.regexp_replace(c, r"(?<=[0-9])(st|nd|rd|th)(?=\s|$)", "")
        text = replace_first(text, "th", "")
    else:
        text = replace_first(c, "th", "")
    return F.try_to_date(text, "MMM d yyyy")


def american_odds(c: str | Column) -> Column:
    """'+150' to 150, '-200' to -200; 'n/a', empty or text to null."""
    return whole_number(squish(replace_first(col_(c), r"\+", "")))


def accuracy(landed: str | Column, attempts: str | Column) -> Column:
    """landed / attempts; 0/0 is 0.0, a null input or a zero divisor null."""
    l, a = col_(landed), col_(attempts)
    return F.when((l == 0) & (a == 0), F.lit(0.0)).otherwise(F.try_divide(l, a))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null for a null input or a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def opposite_result(c: str | Column) -> Column:
    """Side 2's result from side 1's: 'L' to 'W', 'W' to 'L', all else 'D'."""
    c = col_(c)
    return F.when(c == "L", "W").when(c == "W", "L").otherwise("D")


def method_family(c: str | Column) -> Column:
    """'Decision - Split' to 'Decision': text before the first '-', trimmed."""
    return strip_ws(F.substring_index(col_(c), "-", 1))


def scheduled_rounds(time_format: str | Column, finished: str | Column) -> Column:
    """First digit of the time format ('3 Rnd (5-5-5)' gives 3), else the
    finishing round."""
    digit = F.regexp_substr(col_(time_format), F.lit(r"[0-9]"))
    return F.coalesce(digit.try_cast("int"), col_(finished).cast("int"))


def weight_class(c: str | Column, keep_qualifier: bool = False) -> Column:
    """Normalised weight class: 'Women' or 'Men', '_', then the first word
    ending in 'weight' (else 'Catchweight').

    By default one word is kept, so 'Light Heavyweight Bout' gives
    'Men_Heavyweight'; ``keep_qualifier`` keeps a 'Light' or 'Super' prefix.
    """
    c = col_(c)
    gender = F.coalesce(F.regexp_substr(c, F.lit("Women")), F.lit("Men"))
    if keep_qualifier:
        word = F.regexp_substr(c, F.lit(r"(?:(?:Light|Super) )?\w+weight"))
        word = F.regexp_replace(word, " ", "_")
    else:
        word = F.regexp_substr(c, F.lit(r"\w+weight"))
    return F.concat_ws("_", gender, F.coalesce(word, F.lit("Catchweight")))


def win_label(c: str | Column) -> Column:
    """1 for 'W', 0 for any other value, null stays null."""
    return (col_(c) == "W").cast("int")


def matchup_key(a: str | Column, b: str | Column) -> Column:
    """'<a> <b>', a missing name written as 'NA'."""
    return F.concat(
        F.coalesce(col_(a), F.lit("NA")), F.lit(" "), F.coalesce(col_(b), F.lit("NA"))
    )


def search_url(name: str | Column, base: str) -> Column:
    """Search URL: squished name with spaces as '+', nothing else escaped."""
    return F.concat(F.lit(base), F.translate(squish(name), " ", "+"))


def split_trailing_tokens(c: str | Column, n: int = 3) -> tuple[Column, Column]:
    """Split on single spaces: the last ``n`` tokens and the tokens before.

    Returns (head, tail): head is null when there are no tokens before the
    tail, and both are null when there are fewer than ``n`` tokens.
    """
    tokens = F.split(col_(c), " ")
    size = F.size(tokens)
    tail = F.when(size >= n, F.array_join(F.slice(tokens, size - (n - 1), n), " "))
    head = F.when(size > n, F.array_join(F.slice(tokens, F.lit(1), size - n), " "))
    return head, tail
