"""Identity expressions for graph nodes: hashed node ids and /24-style subnet keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to the third dot: three parts and an optional remainder.
_THREE_PARTS = r"^([^.]*)\.([^.]*)\.([^.]*)(\..*)?$"
# A base-10 integer as Python's int() reads it (sign and surrounding blanks allowed).
_INTEGER = r"^\s*[+-]?\d+\s*$"


def node_id(ip: Column) -> Column:
    """Stable 60-bit node id: the first 15 hex digits of the MD5 of the address text."""
    return F.conv(F.substring(F.md5(ip), 1, 15), 16, 10).cast("long")


def subnet_key(ip: Column) -> Column:
    """``struct(o1, o2, o3)`` of the first three dot-separated integer parts, else (0, 0, 0)."""
    texts = [F.regexp_extract(ip, _THREE_PARTS, i) for i in (1, 2, 3)]
    numbers = [F.when(text.rlike(_INTEGER), F.trim(text).try_cast("int")) for text in texts]
    whole = ip.rlike(_THREE_PARTS)
    for number in numbers:
        whole = whole & number.isNotNull()
    names = ("o1", "o2", "o3")
    return F.struct(*[F.when(whole, n).otherwise(F.lit(0)).alias(name) for n, name in zip(numbers, names)])
