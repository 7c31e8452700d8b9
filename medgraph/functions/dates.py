"""Mixed-format date text to calendar dates, as Column expressions.

Each accepted shape is a regular expression over the whole (stripped) value
that fixes the number of digits, paired with Spark datetime patterns that read
it as a real calendar date with ``try_to_date``.  The first reading that
yields a real date wins, so an ambiguous ``02/04/2021`` is read month-first and
``27/2/2019`` falls through to day-first.  The shape list is a parameter: a
day-first caller reorders it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from medgraph.functions.text import strip_whitespace

# English month names, full and three-letter, mapped to their month number.
MONTH_NAMES = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

_FULL = "january|february|march|april|may|june|july|august|september|october|november|december"
_SHORT = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"


@dataclass(frozen=True)
class DateShape:
    """One accepted date layout.

    ``pattern`` is a regular expression over the whole value that fixes the
    number of digits; ``formats`` are Spark datetime patterns that read the
    value into a real calendar date (or null), tried in order.  For free-text
    search, ``year``, ``month`` and ``day`` name the groups of ``pattern``.
    """

    name: str
    pattern: str
    formats: tuple[str, ...] = ()
    year: int = 0
    month: int = 0
    day: int = 0


# The default shapes, tried in this order; the slash shape is month-first, then day-first.
DATE_SHAPES: tuple[DateShape, ...] = (
    DateShape("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", ("yyyy-M-d",)),
    DateShape("M/d/yyyy or d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", ("M/d/yyyy", "d/M/yyyy")),
    DateShape("d MMMM yyyy", rf"(?i)^[0-9]{{1,2}} ({_FULL}) [0-9]{{4}}$", ("d MMMM yyyy",)),
    DateShape("d MMM yyyy", rf"(?i)^[0-9]{{1,2}} ({_SHORT}) [0-9]{{4}}$", ("d MMM yyyy",)),
    DateShape("MMMM d, yyyy", rf"(?i)^({_FULL}) [0-9]{{1,2}}, [0-9]{{4}}$", ("MMMM d, yyyy",)),
)


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])


def _shape_date(value: Column, shape: DateShape) -> Column:
    read = F.coalesce(*[F.try_to_date(value, f) for f in shape.formats])
    return F.when(F.regexp_like(value, F.lit(shape.pattern)), read)


def parse_date(c: Column | str, shapes: tuple[DateShape, ...] = DATE_SHAPES) -> Column:
    """The first real calendar date that one of ``shapes`` reads from the value.

    Edge white space is ignored.  Null, '', impossible dates (2019-02-30),
    partial dates (2019-13) and other text give null.
    """
    value = strip_whitespace(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[_shape_date(value, s) for s in shapes])


def format_date(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


_B = r"(?<![0-9A-Za-z])"
_E = r"(?![0-9A-Za-z])"
_E_OR_TIME = r"(?:(?![0-9A-Za-z])|(?=[Tt][0-9]{2}:?[0-9]{2}))"
_ORD = r"(?:st|nd|rd|th)?"
_ANY_MONTH = f"{_FULL}|{_SHORT}|sept"

# Shapes of a free-text reader, searched anywhere in the value (surrounding words
# are skipped), in this order.  Partial dates (a month and year only) stay null.
FREE_TEXT_SHAPES: tuple[DateShape, ...] = (
    DateShape("yyyy-M-d", rf"{_B}([0-9]{{4}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{1,2}}){_E_OR_TIME}", (), 1, 2, 3),
    DateShape("M/d/yyyy", rf"{_B}([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{4}}){_E}", (), 3, 1, 2),
    DateShape("d/M/yyyy", rf"{_B}([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{4}}){_E}", (), 3, 2, 1),
    DateShape(
        "d MMMM yyyy",
        rf"(?i){_B}([0-9]{{1,2}}){_ORD}[ -]+(?:of )?({_ANY_MONTH})\.?,?[ -]+([0-9]{{4}}){_E}", (), 3, 2, 1,
    ),
    DateShape(
        "MMMM d yyyy",
        rf"(?i){_B}({_ANY_MONTH})\.? +([0-9]{{1,2}}){_ORD},? +([0-9]{{4}}){_E}", (), 3, 1, 2,
    ),
    DateShape("yyyy MMMM d", rf"(?i){_B}([0-9]{{4}})[ -]+({_ANY_MONTH})\.?[ -]+([0-9]{{1,2}}){_ORD}{_E}", (), 1, 2, 3),
    DateShape("yyyyMMdd", rf"{_B}([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){_E_OR_TIME}", (), 1, 2, 3),
    DateShape("M/d/yy", rf"{_B}([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{2}}){_E}", (), 3, 1, 2),
    DateShape("d/M/yy", rf"{_B}([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{2}}){_E}", (), 3, 2, 1),
    DateShape("d MMMM yy", rf"(?i){_B}([0-9]{{1,2}}){_ORD}[ -]+({_ANY_MONTH})\.?,?[ -]+'?([0-9]{{2}}){_E}", (), 3, 2, 1),
)

# Two-digit years from this one on belong to the last century.
LAST_CENTURY_FROM = 69


def _free_month_number(text: Column) -> Column:
    lowered = F.lower(text)
    return F.coalesce(
        F.try_to_number(text, F.lit("99")).cast("int"),
        _month_map()[F.when(lowered == "sept", F.lit("sep")).otherwise(lowered)],
    )


def _search_date(value: Column, shape: DateShape) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(value, shape.pattern, i)

    month = _free_month_number(part(shape.month))
    digits = part(shape.year)
    century = F.when(F.length(digits) == 4, F.lit("")).when(digits >= str(LAST_CENTURY_FROM), F.lit("19")).otherwise(F.lit("20"))
    iso = F.format_string("%s%s-%02d-%02d", century, digits, month, part(shape.day).cast("int"))
    found = F.regexp_like(value, F.lit(shape.pattern))
    return F.when(found & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_free_text_date(c: Column | str, shapes: tuple[DateShape, ...] = FREE_TEXT_SHAPES) -> Column:
    """The first real date found anywhere in free text, like a fuzzy date reader.

    Each shape is searched, not matched against the whole value, so dates
    embedded in words ('published 16 March 2021 online') are found.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_search_date(value, s) for s in shapes])


def free_text_shape(c: Column | str, shapes: tuple[DateShape, ...] = FREE_TEXT_SHAPES) -> Column:
    """Name of the first shape that yields a real date, or null."""
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        *[F.when(_search_date(value, s).isNotNull(), F.lit(s.name)) for s in shapes]
    )
