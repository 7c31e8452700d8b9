"""Text cleaning as Column expressions.

Publication fields arrive with edge white space of many kinds and with literal
byte-escape text (``\\xc3\\xb1``) left behind by a broken encoding step.  These
functions clean them inside Spark's code generation, with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as white space at the edges of a value: space, tab,
# line feed, vertical tab, form feed, carriage return, U+001C-U+001F, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A literal escape: one or two backslashes, a lower-case x, two hex digits and
# at most one space right after them.
HEX_ESCAPE_PATTERN = r"\\{1,2}x[0-9a-fA-F]{2} ?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_hex_escapes(c: Column | str) -> Column:
    """Delete literal byte-escape text, left to right, without rescanning.

    Nulls stay null and nothing else changes: real non-ASCII characters survive.
    Values without a backslash skip the regular expression.
    """
    value = _col(c)
    return F.when(F.instr(value, "\\") > 0, F.regexp_replace(value, HEX_ESCAPE_PATTERN, "")).otherwise(
        value
    )


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds only white space."""
    return F.coalesce(strip_whitespace(c) == F.lit(""), F.lit(True))


def clean_text(c: Column | str) -> Column:
    """Null to '', then edge white space stripped, then escapes deleted.

    The order matters: an escape removed after stripping can leave a space at
    either edge ('foo \\xc3\\xa9' gives 'foo ').
    """
    return strip_hex_escapes(strip_whitespace(F.coalesce(_col(c), F.lit(""))))


# A run of escapes with nothing between them, or the text up to the next run.
_ESCAPE_RUNS = r"(?s)(?:\\{1,2}x[0-9a-fA-F]{2})++|.+?(?=\\{1,2}x[0-9a-fA-F]{2}|\z)"
# One valid UTF-8 character as upper-case hex digits, else any one byte.
_UTF8_HEX = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|E0[AB].[89AB].|ED[89].[89AB].|E[1-9A-CEF](?:[89AB].){2}"
    "|F0[9AB].(?:[89AB].){2}|F[1-3](?:[89AB].){3}|F48.(?:[89AB].){2}|.."
)


def decode_hex_escapes(c: Column | str) -> Column:
    """Turn literal byte escapes back into the UTF-8 characters they stand for.

    Escapes that follow one another directly are read as one run of bytes; a byte that
    starts no valid character is deleted.  All other text stays, nulls stay null, and
    decoded text is not scanned again.
    """
    value = _col(c)

    def decoded(run: Column) -> Column:
        digits = F.upper(F.regexp_replace(run, r"\\{1,2}x", ""))
        characters = F.filter(
            F.regexp_extract_all(digits, F.lit(_UTF8_HEX), F.lit(0)), lambda h: (F.length(h) > 2) | (h < "80"))
        return F.decode(F.unhex(F.array_join(characters, "")), "UTF-8")

    parts = F.transform(
        F.regexp_extract_all(value, F.lit(_ESCAPE_RUNS), F.lit(0)),
        lambda part: F.when(part.rlike(r"^\\{1,2}x[0-9a-fA-F]{2}"), decoded(part)).otherwise(part))
    return F.when(F.instr(value, "\\") > 0, F.array_join(parts, "")).otherwise(value)
