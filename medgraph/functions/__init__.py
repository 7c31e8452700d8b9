"""Column expressions: text cleaning, date parsing and content-derived ids."""

from medgraph.functions.dates import DATE_SHAPES, format_date, parse_date
from medgraph.functions.ids import content_md5, uuid5_dns
from medgraph.functions.text import clean_text, strip_hex_escapes, strip_whitespace

__all__ = [
    "DATE_SHAPES",
    "clean_text",
    "content_md5",
    "format_date",
    "parse_date",
    "strip_hex_escapes",
    "strip_whitespace",
    "uuid5_dns",
]
