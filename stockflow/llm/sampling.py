"""Samples of bounded size that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_chance(*columns: str) -> Column:
    """A number from 0 to 1 for each value, spread evenly over distinct values.

    Keeping rows below a share of it cuts a table where it is read, so only the
    sample itself travels. Sorting by hash with a limit would send that many
    rows from every partition to the driver.
    """
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5
