"""Text expressions that treat white space the Unicode way.

Java's ``\\s`` and ``trim`` only know ASCII spaces; the ``(?U)`` flag makes
``\\s`` match every Unicode white-space character (tabs, no-break spaces,
ideographic spaces, line breaks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions with Unicode character classes.
UNICODE_SPACE_RUN = r"(?U)\s+"
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_whitespace(c: Column | str) -> Column:
    """Delete every Unicode white-space character, inner ones included."""
    return F.regexp_replace(_col(c), UNICODE_SPACE_RUN, "")


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; inner text and case stay."""
    return F.regexp_replace(_col(c), UNICODE_EDGE_SPACE, "")


def join_key(left: Column | str, right: Column | str, sep: str = "|") -> Column:
    """``left + sep + right``, NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def split_pair(c: Column | str, sep: str = "|") -> tuple[Column, Column]:
    """First and second piece of ``c`` split at ``sep``; a missing piece is NULL.

    Further pieces are discarded; a NULL input gives two NULLs.
    """
    parts = F.split(_col(c), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    return F.get(parts, 0), F.get(parts, 1)
