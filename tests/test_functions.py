"""Column functions on small hand-written values."""

import datetime as dt
import hashlib
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medgraph.functions import clean_text, parse_date, strip_hex_escapes, uuid5_dns
from medgraph.functions.dates import parse_free_text_date


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_hex_escapes(spark):
    values = [" \\\\xc3\\\\xc3", "a or \\xc3\\xb1 b", "n \\xc3\\x28", None, "café ™", "\\\\\\xc3x", "\\XC3 kept"]
    assert one_column(spark, values, strip_hex_escapes) == [
        " ", "a or b", "n ", None, "café ™", "\\x", "\\XC3 kept",
    ]


def test_clean_text(spark):
    values = ["   a b   ", None, "\t x　 ", "foo \\xc3\\xa9", "\x1c\x1f", "\\xc3\\xa9", "A  b"]
    assert one_column(spark, values, clean_text) == ["a b", "", "x", "foo ", "", "", "A  b"]


def test_clean_text_matches_python_strip(spark):
    chars = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    values = [f"{c}v{c}" for c in chars]
    assert one_column(spark, values, clean_text) == ["v"] * len(chars)


def test_parse_date(spark):
    values = [
        "2022-01-01", "25/05/2020", "02/01/2019", "27 April 2020", "02/04/2021", "27/2/2019",
        "18 Feb 2021", "May 16, 2018", " 2018-10-26 ", "16 march 2021", "2019-02-30", "31/31/2019",
        "2019-13", "not reported", "", None, "2019-4-5", "12019-01-01", "18 Sept 2021",
    ]
    d = dt.date
    assert one_column(spark, values, parse_date) == [
        d(2022, 1, 1), d(2020, 5, 25), d(2019, 2, 1), d(2020, 4, 27), d(2021, 2, 4), d(2019, 2, 27),
        d(2021, 2, 18), d(2018, 5, 16), d(2018, 10, 26), d(2021, 3, 16), None, None,
        None, None, None, None, d(2019, 4, 5), None, None,
    ]


def test_free_text_dates(spark):
    values = ["published 16 March 2021 online", "on 2019/04/24.", "March 3rd, 2020", "2019-13", "20200131"]
    d = dt.date
    assert one_column(spark, values, parse_free_text_date) == [
        d(2021, 3, 16), d(2019, 4, 24), d(2020, 3, 3), None, d(2020, 1, 31),
    ]
    values = ["2020-01-01T10:00:00", "20200101T1000", "5 May 21", "05/06/21", "25/06/99", "2021 March 16", "May 5 '21", "10:20:30"]
    assert one_column(spark, values, parse_free_text_date) == [
        d(2020, 1, 1), d(2020, 1, 1), d(2021, 5, 5), d(2021, 5, 6), d(1999, 6, 25), d(2021, 3, 16), None, None,
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=20))
def test_uuid5_matches_python(spark, names):
    got = one_column(spark, names, uuid5_dns)
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


def test_uuid5_of_md5(spark):
    text = "2019-01-01,Journal,Title é"
    h = hashlib.md5(text.encode()).hexdigest()
    got = one_column(spark, [text], lambda c: uuid5_dns(F.md5(c)))
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, h))]


@pytest.mark.parametrize("value", ["", "a", "é" * 50])
def test_uuid5_shapes(spark, value):
    (got,) = one_column(spark, [value], uuid5_dns)
    assert uuid.UUID(got).version == 5
