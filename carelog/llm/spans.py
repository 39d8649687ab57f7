"""Spans of a text: structs with ``kind``, ``start`` and ``end``, in order of their start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span, or overlapping group of spans, replaced by ``mark``."""
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    cut = F.aggregate(spans, begin, lambda done, s: F.when(
        s.start >= done.end,
        F.struct(F.concat(done.text, F.substring(text, done.end + 1, s.start - done.end),
                          F.lit(mark)).alias("text"), s.end.alias("end")))
        .otherwise(F.struct(done.text.alias("text"),
                            F.greatest(done.end, s.end).alias("end"))))
    rest = F.struct(cut.alias("cut"))["cut"]
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(rest["text"], F.substring(text, rest["end"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
