"""Demographic user segments for reports. Out-of-range values map to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AGE = 59
GENDERS = (0, 1)


def age_band() -> Column:
    """Return the lower bound of the ten-year band containing ``age``."""
    age = F.col("age")
    return F.when(age.between(0, MAX_AGE), age - age % 10)


def known_gender() -> Column:
    return F.when(F.col("gender").isin(*GENDERS), F.col("gender"))
