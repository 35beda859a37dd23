"""Canonical tokenization, normalization and line splitting, shared by indexing, queries and snippets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark's regular expressions \s is exactly space, tab, LF, vertical tab, form feed and CR, and \w is
# exactly [A-Za-z0-9_]. The shorthands match several times faster than explicit character classes.
WHITESPACE_PATTERN = r"\s+"
NON_TERM_CHARS_PATTERN = r"[^\w\s]+"
LINE_END_PATTERN = r"\r\n?|\n"


def tokens(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace into non-empty tokens. Null input returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), "")


def normalize(text: Column | str) -> Column:
    """Lowercase ``text`` and remove all characters except ``a-z0-9_`` and ASCII whitespace."""
    return F.regexp_replace(F.lower(text), NON_TERM_CHARS_PATTERN, "")


def terms(text: Column | str) -> Column:
    """Extract the searchable terms of ``text`` in order: ``Hot-dog, --- DON'T`` yields hotdog and dont."""
    return tokens(normalize(text))


def has_terms(text: Column | str) -> Column:
    """Check whether ``text`` contains any term, without tokenizing it."""
    return F.lower(text).rlike(r"\w")


def joined_terms(text: Column | str) -> Column:
    """Join the terms of ``text`` with single spaces, giving the canonical form used to compare queries."""
    return F.array_join(terms(text), " ")


def partial_term(partial_query: Column | str) -> Column:
    """Return the last, incomplete word of the query, normalized like a term. Empty after trailing whitespace."""
    return F.element_at(F.split(normalize(partial_query), WHITESPACE_PATTERN), -1)


def sliding_windows(words: Column | str, width: int) -> Column:
    """Return a struct of ``width`` consecutive elements starting at each position of the array column ``words``.

    Fields beyond the end of the array are null.
    """
    return F.arrays_zip(
        *(F.slice(words, start, F.size(words)) for start in range(1, width + 1))
    )


def lines(text: Column | str) -> Column:
    """Split ``text`` into lines without their terminators. Only CRLF, CR and LF end a line."""
    return F.split(text, LINE_END_PATTERN)


def document_name(path: Column | str) -> Column:
    """Return the part of a path or URI after the last ``/``, without trimming or decoding it."""
    return F.substring_index(path, "/", -1)
