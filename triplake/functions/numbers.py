"""Strict conversion of text cells to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent. ASCII digits only, so full-width digits do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# White space removed from both ends of a cell: the Unicode White_Space
# characters (tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space
# mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def strict_double(c: Column) -> Column:
    """Text to double: the trimmed text must be a decimal number or ``NaN``.

    Anything else (``12,5``, ``$7.00``, ``one``, ``-``, an empty cell) is
    null, unlike Spark's cast, which also accepts forms such as ``1d``,
    ``Infinity`` or hexadecimal.
    """
    t = strip_ws(c)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )
