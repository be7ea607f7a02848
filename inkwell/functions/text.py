"""Text functions: boilerplate stripping, TF-IDF terms and word-count words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of an e-book: after the first '***' that follows the start phrase, up to
# the next end phrase. Case-sensitive, spans lines, lazy.
BODY_PATTERN = (
    r"(?s)\*\*\* START OF THE PROJECT GUTENBERG EBOOK.*?\*\*\*(.*?)"
    r"\*\*\* END OF THE PROJECT GUTENBERG EBOOK"
)

# A word of the word count: a maximal run of ASCII letters and vertical tabs.
# Every other character either is a separator (space, tab, line feed, carriage
# return, form feed) or becomes one.
WORD_PATTERN = "[A-Za-z\\x0B]+"

# Characters that survive TF-IDF cleaning; everything else becomes a space.
TERM_CHARS = "[^a-z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_boilerplate(text: Column | str) -> Column:
    """The body between the start and end markers, or the whole text.

    The whole text stands when a marker is missing, uses other wording, or
    encloses nothing. The body is not trimmed.
    """
    t = _col(text)
    body = F.regexp_extract(t, BODY_PATTERN, 1)
    return F.when(body == "", t).otherwise(body)


def has_body(text: Column | str) -> Column:
    """True when the start and end markers enclose a non-empty body."""
    return F.regexp_extract(_col(text), BODY_PATTERN, 1) != ""


def terms(body: Column | str) -> Column:
    """Ordered TF-IDF terms of a body, empty tokens included.

    The body is lower-cased (Unicode rules), every character other than a-z
    becomes a space, and the result is split at every single space. As in
    MLlib's ``Tokenizer``, leading and inner empty tokens are kept, trailing
    ones are dropped, and a non-empty body of separators only gives no tokens.
    """
    cleaned = F.regexp_replace(F.lower(_col(body)), TERM_CHARS, " ")
    trimmed = F.rtrim(cleaned)
    return (
        F.when((F.length(cleaned) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def drop_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Tokens without the given stop words; order and repeats stay."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def raw_words(text: Column | str) -> Column:
    """Word-count words of a text, before upper-casing, as an array."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Upper-cased word-count words of a text, as an array.

    Digits, punctuation and non-ASCII letters split words, so "don't" gives
    DON and T and "straße" gives STRA and E.
    """
    return F.transform(raw_words(text), lambda w: F.upper(w))

