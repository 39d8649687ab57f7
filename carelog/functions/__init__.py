"""Column expressions shared by the operators."""

from carelog.functions.bands import AGE_BAND_LABELS, age_band
from carelog.functions.cells import integer_cell, trimmed
from carelog.functions.text import fold_case_accents, fold_text
from carelog.functions.timestamps import wall_clock_time

__all__ = [
    "AGE_BAND_LABELS",
    "age_band",
    "fold_case_accents",
    "fold_text",
    "integer_cell",
    "trimmed",
    "wall_clock_time",
]
