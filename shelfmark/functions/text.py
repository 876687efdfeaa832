"""Text expressions: trimming, search keys, years and seasons from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations by airing season, as the CSV export's aired text starts.
SEASON_MONTHS = {
    "winter": ["Jan", "Feb", "Mar"],
    "spring": ["Apr", "May", "Jun"],
    "summer": ["Jul", "Aug", "Sep"],
    "fall": ["Oct", "Nov", "Dec"],
}
UNKNOWN_SEASON = "UNKNOWN"

_FOUR_DIGITS = r"[0-9]{4}"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(c)


def search_key(c: Column) -> Column:
    """Lower-case and drop every U+0020 space: the key a title search compares."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Literal substring test; `%`, `_` and quotes are ordinary characters."""
    return F.instr(haystack, needle) > 0


def year_from_date_text(c: Column) -> Column:
    """Calendar year of the date a text starts with (ISO date, timestamp or bare year).

    The UTC offset of a timestamp is ignored: the year is read as written.
    Other text gives NULL.
    """
    return F.year(c.try_cast("date"))


def first_year_in_text(c: Column) -> Column:
    """Integer value of the first four consecutive digits in a text ("20056" gives 2005), else NULL."""
    digits = F.regexp_extract(c, _FOUR_DIGITS, 0)
    return F.when(digits != "", digits.try_cast("int"))


def season_from_text(c: Column) -> Column:
    """Airing season from the first three characters (case-sensitive month name)."""
    head = F.substring(c, 1, 3)
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = head.isin(*months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN_SEASON)), F.lit(UNKNOWN_SEASON))
