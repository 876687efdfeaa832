"""Missing-value report: one count per column, all columns in a single pass.

Which rule applies to a column depends on its data type:

* collection columns (by default ``studios``, ``producers``, ``genres``):
  a struct wrapping a list (``nodes`` or ``data``) is missing when NULL or the
  inner list is empty; a plain array is missing when NULL or empty; an array of
  structs or any other type only when NULL;
* any other struct or array-of-struct column: missing only when NULL;
* everything else: missing when NULL or when its text is exactly one of the
  sentinels (``Unknown``, ``N/A``, the empty string), case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SENTINELS = ("Unknown", "N/A", "")
DEFAULT_COLLECTIONS = ("studios", "producers", "genres")
WRAPPER_FIELDS = ("nodes", "data")


def _has_struct(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_struct(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_struct(dtype.keyType) or _has_struct(dtype.valueType)
    return False


def _is_empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) == 0, F.lit(False))


def missing_scalar(c: Column, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> Column:
    """NULL, or text exactly equal to a sentinel."""
    return c.isNull() | F.coalesce(c.cast("string").isin(*sentinels), F.lit(False))


def missing_rule(name: str, dtype: T.DataType, sentinels=DEFAULT_SENTINELS, collections=DEFAULT_COLLECTIONS) -> Column:
    """The 'is missing' predicate for one column."""
    c = F.col(f"`{name}`")
    if name in collections:
        if isinstance(dtype, T.StructType):
            inner = [f.name for f in dtype.fields if f.name in WRAPPER_FIELDS and isinstance(f.dataType, T.ArrayType)]
            if inner:
                return c.isNull() | _is_empty(c.getField(inner[0]))
            return c.isNull()
        if isinstance(dtype, T.ArrayType) and not _has_struct(dtype):
            return c.isNull() | _is_empty(c)
        return c.isNull()
    if _has_struct(dtype):
        return c.isNull()
    return missing_scalar(c, sentinels)


def health_report(df: DataFrame, sentinels=DEFAULT_SENTINELS, collections=DEFAULT_COLLECTIONS) -> DataFrame:
    """One row with a bigint count of missing values per input column, same names.

    A single global aggregate: every task counts its own rows and only one
    partial row per task reaches the final merge.
    """
    aggs = [
        F.count_if(missing_rule(f.name, f.dataType, sentinels, collections)).cast("bigint").alias(f.name)
        for f in df.schema.fields
    ]
    return df.agg(*aggs)


# Text that spells the number zero, outer spaces allowed.
ZERO_TEXT = r"^ *[+-]?(0+([.]0*)?|[.]0+) *$"


def zero_report(datasets: dict[str, DataFrame], texts: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per dataset and numeric column, how many rows hold a zero, and how many rows there are.

    ``texts`` names, by dataset, the columns that hold numbers as text; in the
    other datasets every numeric column counts. Each dataset is read once.
    """
    parts = []
    for dataset, df in datasets.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        columns = texts.get(dataset, numeric)
        zero = {c: F.col(c).rlike(ZERO_TEXT) if dataset in texts else F.col(c) == 0 for c in columns}
        counts = df.agg(F.count("*").alias("rows"), *[F.count_if(zero[c]).alias(f"zeros_{c}") for c in columns])
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"zeros_{c}").alias("zeros")) for c in columns])
        parts.append(counts.select(F.lit(dataset).alias("dataset"), F.inline(each), "rows"))
    return reduce(DataFrame.unionByName, parts)
