"""Text helpers: space trimming, white-space stripping and name quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters with the Unicode White_Space property: tab, line feed,
#: vertical tab, form feed, carriage return, space, next line, no-break space,
#: ogham space mark, en quad to hair space, line separator, paragraph
#: separator, narrow no-break space, medium mathematical space, ideographic
#: space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(name: str) -> str:
    """``name`` without leading and trailing Unicode white space."""
    return name.strip(UNICODE_WHITE_SPACE)


def trim_spaces(column: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Spark's one-argument ``trim`` removes exactly the space character, so
    tabs, newlines and no-break spaces survive and an all-space value
    becomes the empty string.
    """
    return F.trim(column)


def quote_name(name: str) -> str:
    """Quote a column name so that dots and spaces are not read as paths."""
    return "`" + name.replace("`", "``") + "`"
