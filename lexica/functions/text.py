"""Tokenizer and path expressions.

A line splits into maximal runs of word characters and the stretches between
them.  Every run is a term.  A stretch loses the whitespace at each end that
touches a run; what remains, if anything, is a term.  A line without any word
character is a single term as it stands (unless it is empty).  Terms are then
lower-cased with Spark's full Unicode case mapping, term by term, so the
final-sigma rule applies within a term and a dotted capital I becomes ``i`` plus
a combining dot.

The rule is expressed as one extraction pattern so the work stays inside the
JVM and runs in linear time even on lines with thousands of spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, decimal digits, non-spacing marks and '_'.
WORD_CHAR = r"[\p{L}\p{Nd}\p{Mn}_]"
# Any character that is not a word character.
OTHER_CHAR = r"[^\p{L}\p{Nd}\p{Mn}_]"
# A non-word character that is not whitespace.  Whitespace is exactly
# space, TAB, LF, VT, FF and CR; a no-break space is not whitespace.
MARK_CHAR = r"[^\p{L}\p{Nd}\p{Mn}_ \t\n\x0B\f\r]"

# Alternatives, in order: a word run; a whole line without word characters;
# the stretch that opens a line (kept up to its last non-space character);
# the stretch that closes a line (kept from its first non-space character);
# an inner stretch (from its first to its last non-space character).
TOKEN_PATTERN = (
    f"{WORD_CHAR}+"
    f"|\\A{OTHER_CHAR}+\\z"
    f"|\\A{OTHER_CHAR}*{MARK_CHAR}"
    f"|{MARK_CHAR}{OTHER_CHAR}*\\z"
    f"|{MARK_CHAR}(?:{OTHER_CHAR}*{MARK_CHAR})?"
)


def line_pieces(line: Column) -> Column:
    """Array of the terms of one line as written (not yet lower-cased), in line order."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def line_terms(line: Column) -> Column:
    """Array of the lower-cased terms of one line, in line order."""
    return F.transform(line_pieces(line), lambda piece: F.lower(piece))


def lower_term(term: Column) -> Column:
    """Lower-case a term the way the tokenizer does."""
    return F.lower(term)


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Text before the last '/' of a path ('' when it has none)."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_hidden(path: Column) -> Column:
    """A file is hidden when its base name starts with '_' or '.'."""
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def local_path(path: Column) -> Column:
    """A file path without a ``file:`` scheme (other schemes are kept)."""
    return F.regexp_replace(path, r"\Afile:(//)?", "")


def decoded_path(uri: Column) -> Column:
    """A URL-encoded file URI (as ``_metadata.file_path`` gives it) as a plain path.

    '+' is literal in such URIs, so it is protected before decoding.
    """
    return local_path(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))))
