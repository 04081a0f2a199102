"""CPE 2.3 name functions.

Two readings are offered. The report reading splits at every ':' (an escaped
colon cuts a name short), matching how the product reports have always grouped.
The exact reading honours backslash escapes and yields the eleven named fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven attribute names of a CPE 2.3 formatted string, in order.
CPE_FIELDS = ["part", "vendor", "product", "version", "update_", "edition", "language",
              "sw_edition", "target_sw", "target_hw", "other"]

PREFIX = "cpe:2.3:"


def split_field(uri: Column, n: int) -> Column:
    """The n-th (1-based) ':'-separated field; '' when there are fewer fields."""
    return F.split_part(uri, F.lit(":"), F.lit(n))


def report_product(uri: Column) -> Column:
    """Product as the product reports group it: the fifth field at every ':'."""
    return split_field(uri, 5)


def report_vendor(uri: Column) -> Column:
    return split_field(uri, 4)


def has_product(uri: Column) -> Column:
    """True when the URI has at least five ':'-separated fields."""
    return F.size(F.split(uri, ":")) >= 5


def cpe_attributes(uri: Column) -> dict[str, Column]:
    """The eleven fields of a 'cpe:2.3:' name, splitting at unescaped colons.

    A backslash escapes the next character and stays in the field text. Missing
    fields are null and extra fields are joined into ``other`` with ':'. Any
    other URI gives all fields null.
    """
    rest = F.substring(uri, F.lit(len(PREFIX) + 1), F.length(uri))
    # Most names have no escape and are split as they are. In others, protect escaped
    # backslashes, then escaped colons, split at the remaining colons and restore the
    # escapes inside each field.
    guarded = F.regexp_replace(F.regexp_replace(rest, r"\\\\", "\u0001"), r"\\:", "\u0002")
    restored = F.transform(
        F.split(guarded, ":"),
        lambda p: F.regexp_replace(F.regexp_replace(p, "\u0001", r"\\\\"), "\u0002", r"\\:"))
    parts = F.when(F.contains(uri, F.lit("\\")), restored).otherwise(F.split(rest, ":"))
    ok = uri.startswith(PREFIX)
    out = {}
    for i, name in enumerate(CPE_FIELDS[:-1]):
        out[name] = F.when(ok & (F.size(parts) > i), F.get(parts, i))
    last = len(CPE_FIELDS) - 1
    out["other"] = F.when(ok & (F.size(parts) > last),
                          F.array_join(F.slice(parts, F.lit(last + 1), F.size(parts)), ":"))
    return out
