"""Column functions that turn feed text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEC

# ISO-8601 local date, or local date-time with optional seconds and fraction.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def feed_time(text: Column) -> Column:
    """Parse a feed time as a UTC instant; a date alone means midnight.

    Anything that is not an ISO local date or date-time, or names a day or hour
    that does not exist, becomes null. The result does not depend on the
    session time zone: the text is completed to seconds and marked as UTC.
    """
    full = (F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00")))
            .when(F.length(text) == 16, F.concat(text, F.lit(":00")))
            .otherwise(text))
    return F.when(text.rlike(ISO_LOCAL), F.concat(full, F.lit("Z")).try_cast("timestamp"))


def exact_decimal(text: Column) -> Column:
    """JSON number text to ``decimal(3,1)``, or null when it has more than one
    decimal place or does not fit (7.55 and 100.0 are null, 7.50 is 7.5)."""
    wide = text.try_cast("decimal(38,18)")
    ok = (wide == F.round(wide, 1)) & (F.abs(wide) < 100)
    return F.when(ok, wide.cast(DEC))


def unusable(text: Column, parsed: Column) -> Column:
    """True when a value was sent but could not be converted."""
    return text.isNotNull() & parsed.isNull()
