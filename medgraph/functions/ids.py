"""Deterministic content-derived identifiers as Column expressions.

A row without an id gets ``uuid5(NAMESPACE_DNS, md5_hex(content))``: identical
content gives identical ids on every run and every executor, with no state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The DNS namespace of RFC 4122 name-based UUIDs, as 32 hex digits.
NAMESPACE_DNS_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def content_md5(*parts: Column, null_text: str = "nan", sep: str = ",") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; null parts read ``null_text``."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(p, F.lit(null_text)) for p in parts]))


def uuid5_dns(name: Column) -> Column:
    """RFC 4122 version-5 UUID of ``name`` in the DNS namespace, lower-case text.

    SHA-1 over namespace bytes followed by the UTF-8 name; the version nibble
    becomes 5 and the variant bits become 10.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(NAMESPACE_DNS_HEX)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
