"""Tokenization used by term statistics and search.

``W`` is a letter, mark, digit or underscore. A candidate term is a maximal
run ``W+(-W+)*`` (hyphenated words stay whole); a word token is a maximal
run ``W+``. Quantifiers are possessive so a pathological
token (thousands of hyphens) cannot blow the JVM stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"[\p{L}\p{M}\p{N}_]"
CANDIDATE_PATTERN = WORD_CLASS + "++(?:-" + WORD_CLASS + "++)*+"
TOKEN_PATTERN = WORD_CLASS + "++"
# A kept term: only ASCII lower-case letters, at least three of them.
KEPT_TERM_PATTERN = "^[a-z]{3,}$"

# Default stop words removed from candidate terms.
STOP_WORDS = ("and", "are", "for", "from", "that", "the", "this", "was", "with")


def candidates(text: Column) -> Column:
    """Array of candidate terms of ``text`` in order, case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0)


def word_tokens(text: Column) -> Column:
    """Array of word tokens of ``text`` in order, case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def distinct_sorted(words: Column) -> Column:
    """The different elements of an ascending array of strings.

    ``array_distinct`` compares each string with all others, which takes very
    long for a long text; here each is compared with the one before it.
    """
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit(None).cast("string")), words).alias("before"))
    new = F.filter(pairs, lambda p: p["word"].isNotNull() & ~p["word"].eqNullSafe(p["before"]))
    return F.transform(new, lambda p: p["word"])


def is_kept_term(term: Column, stop_words=STOP_WORDS, min_length: int = 3,
                 exclude: Column | None = None) -> Column:
    """True for terms of at least ``min_length`` letters a-z, not stop words."""
    cond = term.rlike(f"^[a-z]{{{int(min_length)},}}$")
    if stop_words:
        cond = cond & ~term.isin(list(stop_words))
    if exclude is not None:
        cond = cond & (term != exclude)
    return cond


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
