"""Dotted version numbers as sortable values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_dotted(text: Column) -> Column:
    """Numbers separated by single dots. Written as what such a text lacks, so that the
    pattern has no repeated group and long texts cost no stack."""
    return ~text.rlike(r"[^0-9.]|^\.|\.\.|\.$") & (text != "")


def version_key(text: Column) -> Column:
    """Sort key of a dotted version; null for any other text.

    Each number becomes (count of digits, digits) without leading zeros, so numbers of
    any length compare by value. Zeros at the end are left out: 2.4 = 2.4.0 < 2.10.
    """
    numbers = F.transform(F.split(text, r"\."), lambda p: F.struct(
        F.length(F.ltrim(p, F.lit("0"))).alias("n"), F.ltrim(p, F.lit("0")).alias("digits")))
    used = F.array_max(F.transform(numbers, lambda p, i: F.when(p["n"] > 0, i + 1).otherwise(0)))
    return F.when(_is_dotted(text), F.slice(numbers, F.lit(1), used))


def plain_version(text: Column) -> Column:
    """One text for all spellings of a dotted version (``02.4.0`` is ``2.4``); other text as it is."""
    digits = F.transform(version_key(text), lambda p: F.when(p["n"] > 0, p["digits"]).otherwise("0"))
    return F.coalesce(F.when(F.size(digits) == 0, "0").otherwise(F.array_join(digits, ".")), text)
