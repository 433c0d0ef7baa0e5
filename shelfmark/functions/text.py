"""String expressions: ISBN cleaning and search patterns.

Search text is always passed to Spark as a value, never pasted into SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every hyphen and white-space character: ASCII white space, the next-line
# character and the Unicode space separators.
_ISBN_NOISE = r"[-\s\x{85}\p{Z}]"


def clean_isbn(col: Column) -> Column:
    """Remove every hyphen and white-space character; case and other text stay.

    No checksum or length test is made here: validation belongs to the
    catalogue rules, which refuse over-long values.
    """
    return F.regexp_replace(col, _ISBN_NOISE, "")


def like_contains_pattern(text: str) -> str:
    """SQL LIKE pattern matching ``text`` anywhere, ``%`` and ``_`` kept as wildcards.

    Spark's LIKE escape character is the backslash, and a backslash before an
    ordinary character is an error, so backslashes in the text are doubled to
    stand for themselves.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def matches_anywhere(col: Column, text: str, literal: bool = False) -> Column:
    """``col`` contains ``text``: as a LIKE pattern, or literally if ``literal``.

    Both compare stored code points: case-sensitive, no trimming and no
    Unicode normalisation.
    """
    if literal:
        return col.contains(F.lit(text))
    return col.like(like_contains_pattern(text))
