"""Date parsing rules for ledger entries and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws


def iso_prefix_date(c: Column) -> Column:
    """A real calendar date 'YYYY-MM-DD' at the start of the trimmed text,
    followed by nothing or by 'T' (and a time of day); NULL otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}(T|$)"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def request_date(c: Column) -> Column:
    """Parse a typed request date: M/D/YY (00-68 is 20xx, 69-99 is 19xx) or
    YYYY-MM-DD, after trimming; NULL unless it is a real calendar date."""
    t = strip_ws(c)
    short = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    yy = F.regexp_extract(t, short, 3).cast("int")
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    rebuilt = F.concat_ws("-", year.cast("string"), F.regexp_extract(t, short, 1), F.regexp_extract(t, short, 2))
    return (
        F.when(t.rlike(short), F.try_to_date(rebuilt, "yyyy-M-d"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    )


def add_days(d: Column, days: Column) -> Column:
    return F.date_add(d, days.cast("int"))
