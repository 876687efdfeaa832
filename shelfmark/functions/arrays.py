"""Array expressions: names out of struct arrays, list splitting, allow-lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_STUDIO = "Unknown"


def struct_names(c: Column, field: str = "name") -> Column:
    """One field of every struct in an array, in order; NULL and empty arrays stay as they are."""
    return F.transform(c, lambda x: x.getField(field))


def split_list(c: Column, sep: str = ", ") -> Column:
    """Split text on an exact separator; pieces are kept untrimmed and empty text gives [""]."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.split(c, pattern, -1)


def lower_trim_all(c: Column) -> Column:
    """Lower-case and trim every element of a string array."""
    return F.transform(c, lambda x: F.lower(F.trim(x)))


def allowlist_filter(names: Column, allowed: list[str]) -> Column:
    """Normalised names that appear in an allow-list, repeats dropped, first-seen order.

    Names and the allow-list are compared trimmed and lower-cased. When nothing
    is kept (also for NULL or empty input) the value is ["Unknown"].
    """
    normal = sorted({a.strip(" ").lower() for a in allowed if a is not None})
    allowed_arr = F.array(*[F.lit(a) for a in normal]) if normal else F.array().cast("array<string>")
    kept = F.array_distinct(F.filter(lower_trim_all(names), lambda x: F.array_contains(allowed_arr, x)))
    return F.when(F.coalesce(F.size(kept), F.lit(0)) > 0, kept).otherwise(
        F.array(F.lit(UNKNOWN_STUDIO))
    )


def explode_names(c: Column) -> Column:
    """One row per element (generator); NULL and empty arrays give no rows, repeats are kept."""
    return F.explode(c)


def flatten_array(c: Column, sep: str = ", ") -> Column:
    """Join an array into text; NULL elements are skipped, NULL and empty arrays give ""."""
    return F.coalesce(F.concat_ws(sep, c), F.lit(""))
