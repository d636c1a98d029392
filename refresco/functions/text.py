"""Normalization and strict parsing of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A base-10 integer with an optional sign; leading zeros are allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# Date layouts tried in order, each with the shape its text must have.
DATE_FORMATS = (("yyyy-MM-dd", ISO_DATE_TEXT), ("dd/MM/yyyy", DMY_DATE_TEXT))


# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_text(col: Column) -> Column:
    """Collapse white space to one blank, trim, and turn empty text into NULL.

    Every white-space character is first mapped to a blank with a character
    translation (no regular expression); only text that then holds two blanks
    in a row goes through the regular expression that merges them.
    """
    blanks = F.translate(col.cast("string"), WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    collapsed = F.when(F.instr(blanks, "  ") > 0, F.regexp_replace(blanks, " {2,}", " ")).otherwise(
        blanks
    )
    return F.nullif(F.trim(collapsed), F.lit(""))


def trim_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner text."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_integer(col: Column, data_type: T.DataType) -> Column:
    """Strict base-10 parse: NULL for decimals, exponents, prefixes or overflow."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(data_type))


def parse_date(col: Column, formats=DATE_FORMATS) -> Column:
    """The first layout that both matches and names a real calendar day."""
    attempts = [
        F.when(col.rlike(shape), F.try_to_date(col, pattern))
        for pattern, shape in formats
    ]
    return F.coalesce(*attempts)
