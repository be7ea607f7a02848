"""Header fields of an e-book, pulled from its whole text.

Each field is group 1 of the first match of its pattern anywhere in the text,
or '' when nothing matches. Patterns are Java regular expressions: '.' stops
at line ends, '\\s' includes line breaks, '\\w' and '\\d' are ASCII only.
Values are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header patterns of the corpus, each returning group 1 of its first match.
TITLE_PATTERN = r"(?m)^Title:\s*(.*)"
STRICT_YEAR_PATTERN = r"Release Date:\s*[A-Za-z]+,?\s*(\d{4})"
LANGUAGE_PATTERN = r"Language:\s*(\w+)"
ENCODING_PATTERN = r"Character set encoding:\s*([\w-]+)"
AUTHOR_PATTERN = r"Author:\s*([^\n\r]+)"
LENIENT_YEAR_PATTERN = r"Release Date:.*?\b(\d{4})\b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_group(text: Column | str, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern`` in ``text``, else ''."""
    return F.regexp_extract(_col(text), pattern, 1)


def extract_title(text: Column | str) -> Column:
    """Rest of the first line starting 'Title:'; a blank one takes the next non-blank line."""
    return first_group(text, TITLE_PATTERN)


def extract_release_year(text: Column | str) -> Column:
    """Strict year: four digits straight after a month word, as a string ('' when absent)."""
    return first_group(text, STRICT_YEAR_PATTERN)


def extract_language(text: Column | str) -> Column:
    """First ASCII word after 'Language:' (so 'Français' gives 'Fran')."""
    return first_group(text, LANGUAGE_PATTERN)


def extract_encoding(text: Column | str) -> Column:
    """Declared character set, letters, digits, '_' and '-' only."""
    return first_group(text, ENCODING_PATTERN)


def extract_author(text: Column | str) -> Column:
    """Raw author string: rest of the line after 'Author:', trailing spaces kept."""
    return first_group(text, AUTHOR_PATTERN)


def extract_year(text: Column | str) -> Column:
    """Lenient year: first standalone four digits on the 'Release Date:' line, as INT.

    ``try_cast`` turns a missing year into NULL whatever the session's ANSI setting.
    """
    return first_group(text, LENIENT_YEAR_PATTERN).try_cast("int")


def strict_year_int(text: Column | str) -> Column:
    """The strict year as INT, NULL when absent."""
    return extract_release_year(text).try_cast("int")


def file_basename(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)
