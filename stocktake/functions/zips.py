"""Zip-code expressions: postal code to integer zip, and integer zip to padded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_prefix(col: str | Column) -> Column:
    """First five characters of a postal code read as an integer; null unless all five are digits.

    ``02134-5678`` gives 2134; ``2134-5678`` (a lost leading zero) gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head.cast("int"))


def zip_pad(col: str | Column) -> Column:
    """Integer zip back to a five-character, zero-padded string (2134 -> '02134')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), 5, "0")
