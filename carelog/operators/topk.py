"""Deterministic top-k: a measure, then the group keys, ascending, nulls last.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge, so the cost
does not depend on how many groups tie or how large they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, descending: bool,
          tie_keys: Sequence[str]) -> DataFrame:
    """The k rows with the highest (or lowest) ``measure``, ties broken by ``tie_keys``."""
    first = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc_nulls_last() for c in tie_keys]).limit(k)
