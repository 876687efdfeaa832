"""Numeric expressions: lenient parsing, score rescaling and the consensus score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding spaces; no thousands separators.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A whole number, optionally written with a zero fraction such as "12.0".
_WHOLE_TEXT = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"


def parse_decimal_or_zero(c: Column) -> Column:
    """The number a text spells as a double; sentinels, junk, empty and NULL give 0.0."""
    number = F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return F.coalesce(number, F.lit(0.0))


def parse_whole_number(c: Column) -> Column:
    """Integer value of whole-number text ("12", "12.0"); anything else NULL."""
    digits = F.regexp_extract(c, _WHOLE_TEXT, 1)
    return F.when(c.rlike(_WHOLE_TEXT), digits.try_cast("bigint"))


def rescale_score(c: Column) -> Column:
    """A 0-100 score as 0-10; NULL counts as 0."""
    return (F.coalesce(c, F.lit(0)) / F.lit(10)).cast("double")


def consensus_score(*scores: Column) -> Column:
    """Mean of the scores that are neither NULL nor 0, unrounded; 0.0 when there are none.

    The scores are added in argument order so the result is reproducible.
    """
    total = None
    count = None
    for s in scores:
        usable = s.isNotNull() & (s != 0)
        value = F.when(usable, s).otherwise(F.lit(0.0))
        one = F.when(usable, F.lit(1)).otherwise(F.lit(0))
        total = value if total is None else total + value
        count = one if count is None else count + one
    return F.coalesce(F.try_divide(total, count.cast("double")), F.lit(0.0))


def sum_as_exact(c: Column) -> Column:
    """Order-independent sum of a double column: added as a decimal, returned as a double.

    A double sum depends on the order partitions are combined in; a decimal sum
    does not, so the mean is the same on every run and every cluster size.
    """
    return F.sum(c.cast("decimal(28,17)")).cast("double")
