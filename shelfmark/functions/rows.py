"""Tell whole rows apart by a fingerprint, so that a comparison need not move them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT = "_row_hash"


def fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a SHA-256 fingerprint of the row's full content (NULLs and empties kept distinct).

    Timestamps count in microseconds since 1970, whatever the session's time zone.
    """
    times = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
    values = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns]
    body = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return df.withColumn(FINGERPRINT, F.sha2(body, 256))
