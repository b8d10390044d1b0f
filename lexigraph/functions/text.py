"""Column expressions for cleaning page text, titles, link targets and queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that cleaning collapses: space, tab, LF, VT, FF and CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Characters cut from both ends of a title: U+0000 to U+0020.
TITLE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A token: a maximal run of ASCII letters.
TOKEN = r"[a-zA-Z]+"
# A wiki link: '[[', one or more characters other than ']', then ']]'.
WIKI_LINK = r"\[\[([^\]]+)\]\]"
# Inner link text that names nothing: only '#' and '|'.
SEPARATORS_ONLY = r"^[#|]+\z"
# A link target: the inner text up to the first '#' or '|'.
LINK_TARGET = r"^[^#|]*"

# '\\z' is the very end; '$' would also match before a final line terminator such as U+0085.

_MAX_LEN = 2147483647


def collapse_whitespace(col: Column) -> Column:
    """Turn every whitespace run into one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def upper_first(col: Column) -> Column:
    """Upper-case the first character when its upper-case form is one character."""
    first = F.upper(F.substring(col, 1, 1))
    return F.when(
        F.char_length(first) == 1, F.concat(first, F.substring(col, 2, _MAX_LEN))
    ).otherwise(col)


def clean_title(col: Column) -> Column:
    """Cut U+0000..U+0020 from both ends, then upper-case the first character."""
    return upper_first(F.regexp_replace(col, TITLE_EDGES, ""))


def query_pieces(col: Column) -> Column:
    """Lower-case a query and split it at whitespace runs, dropping empty pieces."""
    pieces = F.split(F.lower(F.coalesce(col, F.lit(""))), WHITESPACE_RUN)
    return F.filter(pieces, lambda p: p != "")


def normalized_query(col: Column) -> Column:
    """The query's pieces joined by one space, in order; '' for null or blank queries."""
    return F.array_join(query_pieces(col), " ")


def query_signature(col: Column) -> Column:
    """The sorted multiset of a query's pieces; queries with equal signatures share answers."""
    return F.array_join(F.array_sort(query_pieces(col)), " ")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_revision_time(col: Column) -> Column:
    """Read a revision timestamp such as ``2026-03-01T17:14:55Z`` as UTC; null if unreadable."""
    trimmed = F.trim(col)
    return F.coalesce(
        F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )
