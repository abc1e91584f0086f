"""Column functions for text records: splitting, strict number parsing, rendering.

All are Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 signed 64-bit integer as written by a log producer: ASCII digits,
# an optional leading sign, nothing else (no spaces, no decimal point).
_STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, delimiter: str = ",") -> Column:
    """Split like ``String.split`` with a literal one-character delimiter.

    Trailing empty fields are dropped, so ``"a,,b,,"`` gives ``[a, "", b]`` and
    ``",,"`` gives ``[]``; leading and inner empty fields stay (``",a"`` gives
    ``["", a]``); an empty string gives ``[""]``; null stays null.
    """
    line = _col(line)
    escaped = "\\" + delimiter if delimiter in r".$|()[]{}^?*+\\" else delimiter
    stripped = F.regexp_replace(line, f"({escaped})+\\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def strict_long(text) -> Column:
    """Parse a base-10 signed 64-bit integer; null unless the whole text is one.

    Unlike a plain cast, spaces, decimal points and out-of-range values are rejected.
    """
    text = _col(text)
    return F.when(text.rlike(_STRICT_INTEGER), text.try_cast("bigint"))


def render(c) -> Column:
    """A value as text the way a JVM ``toString`` would print it, null as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def join_rendered(cols, sep: str = ",") -> Column:
    """Render each column and join them with ``sep``."""
    return F.concat_ws(sep, *[render(c) for c in cols])


def upper_full(c) -> Column:
    """Locale-independent full Unicode upper-casing (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))
