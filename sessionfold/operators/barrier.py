"""Keep an expensive projection from being evaluated more than once.

Catalyst pushes filters below projections by substituting column
definitions into the predicate, and merges projections by inlining. For
cheap expressions that is what we want; for a chain like "decode, repair,
parse, key" it copies the whole chain into every reference. Re-emitting the
columns through a generator (``inline`` of a one-element array) stops both:
predicates on generated columns stay above it and the columns below are
computed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once below a generator."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols))))
