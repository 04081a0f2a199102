"""Column functions on words and sets, all of them built from SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays without repeats (two empty ones: 1)."""
    return bind(F.size(F.array_intersect(a, b)), lambda both: F.when(
        F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both)))


def prefix_length(size: Column, similarity: float) -> Column:
    """How many first elements, in any fixed order, two similar sets can't both lack."""
    return (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")
