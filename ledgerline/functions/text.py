"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The white space characters removed at both ends of a text: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\u000b\u000c"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def md5_int(text: Column) -> Column:
    """First eight hex digits of the MD5 of ``text`` as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
