"""One vocabulary for the master's type, status, source and season, which each source writes in its own way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("type", "status", "source", "season")
# Words of the GraphQL listing and what the REST listing calls the same.
REST_WORDS = {
    "status": {"finished": "finished airing", "releasing": "currently airing", "not yet released": "not yet aired"},
    "source": {"video game": "game", "multimedia project": "mixed media"},
}


def harmonised(master: DataFrame) -> DataFrame:
    """``master`` with its categories in lower case, without underscores, and in the words of the REST listing.

    Values without a counterpart stay as they then are, and so does NULL.
    """
    columns = {}
    for name in COLUMNS:
        word = F.trim(F.replace(F.lower(name), F.lit("_"), F.lit(" ")))
        for own, common in REST_WORDS.get(name, {}).items():
            word = F.when(word == own, common).otherwise(word)
        columns[name] = word
    return master.withColumns(columns)
