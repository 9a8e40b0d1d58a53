"""Value helpers: JSON fields, amounts and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(c, key: str) -> Column:
    """A top-level field of a JSON object as text; null when absent or JSON null."""
    return F.get_json_object(_col(c), f"$.{key}")


def json_object(c, schema: str, build=None) -> Column:
    """Text parsed as ``schema`` (a struct or map type) when all of it is one JSON object.

    Null for anything else, also for an object with text behind it: the text is
    read as the first of two array elements, so whatever follows the object
    breaks the array or changes its length.  Text that closes the array itself keeps
    its length whatever is added, so text with a ``]`` must be one element on its own too.
    ``build`` shapes the parsed object.
    """
    text = _col(c)
    alone = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    parts = F.from_json(F.when(alone, F.concat(F.lit("["), text, F.lit(",{}]"))), f"array<{schema}>")

    def only(p: Column) -> Column:
        found = F.get(p, F.lit(0))
        return F.when((F.size(p) == 2) & found.isNotNull(), build(found) if build else found)

    return F.get(F.transform(F.array(parts), only), F.lit(0))


def parse_amount(c) -> Column:
    """Amount text to a 64-bit integer.

    Surrounding spaces are trimmed; the rest must be an optionally signed run
    of ASCII digits that fits 64 bits, otherwise null ('10.5', '', 'abc',
    full-width digits, 2**63).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def rounded_ratio(n, d, places: int) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, for counts n >= 0, d > 0.

    Exact integer arithmetic: floor((2 * 10^p * n + d) / (2 * d)) / 10^p,
    so 23 of 40 gives 0.58 and 1 of 4 gives 0.3 to one place.  Null when d is 0.
    """
    n, d = _col(n).cast("long"), _col(d).cast("long")
    scale = 10 ** places
    num = n * (2 * scale) + d
    return F.when(d > 0, F.floor(num / (d * 2)).cast("long") / F.lit(float(scale)))
