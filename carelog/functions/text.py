"""Case and accent folding of labels.

Spark SQL has no Unicode normalisation function, so folding runs as an
Arrow-batched pandas UDF.  Callers apply it to distinct labels only (after a
JVM-side pre-aggregation), which keeps the Python work proportional to the
number of distinct values rather than to the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Lower-case, decompose canonically (NFD) and drop the combining marks.

    White space is kept as it is.
    """
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_case_accents(col: Column | str) -> Column:
    """Column form of :func:`fold_text`."""
    return _fold_series(F.col(col) if isinstance(col, str) else col)
