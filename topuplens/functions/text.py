"""Text helpers for document search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is one Han character, or a maximal run of letters and digits that
# are not Han.  Everything else separates tokens.
TOKEN_PATTERN = r"\p{IsHan}|[[\p{L}\p{N}]&&[^\p{IsHan}]]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Java's full lower-casing differs from the simple (one character to one
# character) mapping only for capital I with dot above and for capital sigma
# at a word end; mapping these two first makes ``lower`` the simple mapping.
FULL_CASE_EXCEPTIONS = ("\u0130\u03a3", "i\u03c3")


def simple_lower(c) -> Column:
    """Unicode simple lower case of the text."""
    src, dst = FULL_CASE_EXCEPTIONS
    return F.lower(F.translate(_col(c), src, dst))


def tokens(c) -> Column:
    """Lower-cased text split into search tokens, repeats kept, in text order."""
    return F.regexp_extract_all(simple_lower(c), F.lit(TOKEN_PATTERN), 0)


def wildcard_to_like(pattern: str) -> str:
    """A ``*`` / ``?`` wildcard pattern as a SQL LIKE pattern with ``\\`` escapes.

    ``*`` is any run of characters, ``?`` exactly one; ``%``, ``_`` and ``\\``
    are literal.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard_to_like_col(pattern) -> Column:
    """Column form of :func:`wildcard_to_like` for patterns stored in a table."""
    p = _col(pattern)
    p = F.regexp_replace(p, r"([%_\\])", r"\\$1")
    p = F.regexp_replace(p, r"\*", "%")
    return F.regexp_replace(p, r"\?", "_")
