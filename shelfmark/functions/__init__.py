"""Column expressions: text, numbers, dates, arrays and display formats.

Each function takes and returns pyspark Columns built from built-in functions,
so every expression stays inside whole-stage code generation and gives the
same answer whether ANSI mode is on or off.
"""

from shelfmark.functions.arrays import (
    allowlist_filter,
    explode_names,
    flatten_array,
    lower_trim_all,
    split_list,
    struct_names,
)
from shelfmark.functions.numbers import (
    consensus_score,
    parse_decimal_or_zero,
    parse_whole_number,
    rescale_score,
    sum_as_exact,
)
from shelfmark.functions.text import (
    contains_literal,
    first_year_in_text,
    search_key,
    season_from_text,
    trim_spaces,
    year_from_date_text,
)

__all__ = [
    "allowlist_filter",
    "consensus_score",
    "contains_literal",
    "explode_names",
    "first_year_in_text",
    "flatten_array",
    "lower_trim_all",
    "parse_decimal_or_zero",
    "parse_whole_number",
    "rescale_score",
    "search_key",
    "season_from_text",
    "split_list",
    "struct_names",
    "sum_as_exact",
    "trim_spaces",
    "year_from_date_text",
]
