"""Text helpers: URL hosts and Unicode-aware trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL: after the first '://' up to the next '/', '?', '#' or ':',
    lower-cased. Null when the URL has no '://'."""
    host = F.regexp_extract(url, r"^.*?://([^/?#:]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(host))


# Unicode white space (Java \p{IsWhite_Space}) at either end of a text.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def strip_unicode(text: Column) -> Column:
    """Remove Unicode white space (including no-break spaces) at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
