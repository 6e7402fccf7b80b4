"""URL helpers for link analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_fragment(url: Column) -> Column:
    """The URL with everything from the first '#' removed."""
    return F.substring_index(url, "#", 1)


def url_host(url: Column) -> Column:
    """Lower-cased host: the text after '://' up to the first '/', ':', '?' or '#'.

    Null when the URL has no '://'.
    """
    after = F.split(url, "://", 2).getItem(1)
    host = F.split(after, "[/:?#]", 2).getItem(0)
    return F.when(F.instr(url, "://") > 0, F.lower(host))
