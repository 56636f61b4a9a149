"""Deterministic train/test split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(key: Column) -> Column:
    """Return whether an example is in the holdout set. This depends only on ``key``, so it is stable across runs."""
    return F.pmod(key, F.lit(HOLDOUT_MODULUS)) == 0
