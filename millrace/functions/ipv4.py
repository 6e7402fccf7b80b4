"""IPv4 addresses and CIDR blocks as 32-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|\d{1,2}|0\d\d)"
DOTTED_QUAD_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(addr: Column) -> Column:
    """Numeric value of a dotted IPv4 address; null when it is not one."""
    parts = F.split(addr, r"\.", -1)
    value = (
        F.get(parts, 0).try_cast("long") * 16777216
        + F.get(parts, 1).try_cast("long") * 65536
        + F.get(parts, 2).try_cast("long") * 256
        + F.get(parts, 3).try_cast("long")
    )
    return F.when(addr.rlike(DOTTED_QUAD_PATTERN), value)


def cidr_range(network: Column) -> tuple[Column, Column]:
    """(first, last) address numbers of a block written as 'a.b.c.d/len'."""
    base = ipv4_to_long(F.substring_index(network, "/", 1))
    length = F.substring_index(network, "/", -1).try_cast("int")
    size = F.pow(F.lit(2.0), F.lit(32) - length).cast("long")
    first = base - F.pmod(base, size)
    return first, first + size - 1
