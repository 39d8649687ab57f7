"""Age bands of the clinic's reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, youngest first: under 18, 18 to 60 inclusive, everything else.
AGE_BAND_LABELS = ("Pediátrico", "Mediana edad", "Geriátrico")


def age_band(age: Column | str = "age", child_below: int = 18, adult_max: int = 60,
             null_label: str | None = None) -> Column:
    """Band of an age.

    Ages below ``child_below`` (negative ones too) are paediatric, ages from
    ``child_below`` to ``adult_max`` inclusive are middle-aged, and everything
    else is geriatric: older ages, impossible ones such as 150, and null.
    ``null_label`` overrides the band given to a null age.
    """
    age = F.col(age) if isinstance(age, str) else age
    pediatric, middle, geriatric = AGE_BAND_LABELS
    band = F.when(age < child_below, pediatric)
    if null_label is not None:
        band = band.when(age.isNull(), null_label)
    return band.when(age.between(child_below, adult_max), middle).otherwise(geriatric)
