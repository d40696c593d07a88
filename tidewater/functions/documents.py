"""Rows as flat JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_document(*cols: str) -> Column:
    """A JSON object keyed by column name; NULL stays as null and NaN as ``"NaN"``.

    Timestamps are written as ISO date-time text.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"},
    )
