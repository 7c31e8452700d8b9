"""JSON records held in a text column: parse, quarantine and flatten.

Each record is parsed with ``from_json`` on the executors.  A record counts as valid
when its text is exactly one ``{...}`` object; the rest are quarantined.  Spark's JSON
reader rewrites numbers in canonical form (``10300005.0`` becomes ``1.0300005E7``), so
records where that can happen are read again with their numbers turned into strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medgraph.functions.text import strip_whitespace

# Name of a field that no record can hold; it closes the array a record is read in.
_END = f"end {uuid.uuid4().hex}"

# A number and all that stands before it, strings as a whole, from the last number on.
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Parsed text that may be a number in another form than it was written in.
_REWRITTEN = r'^(-?[0-9]*[.eE]|0$|"?-?Inf)'


def _parsed_objects(record: Column, fields: Sequence[str]) -> Column:
    """The objects in a record's text and one that closes the list: two for a valid record.

    Read as an array, so that text after the first object, or a bracket that would end the
    array early, is noticed.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _END)]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    closed = F.concat(F.lit("["), record, F.lit(f', {{"{_END}": "."}}]'))
    return F.from_json(closed, schema, strict)


def is_valid_object(record: Column, parsed: Column) -> Column:
    """True when the record's text is exactly one JSON object."""
    first, last = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    one = (F.size(parsed) == 2) & first.isNotNull() & first[_END].isNull() & last[_END].isNotNull()
    return F.coalesce(one, F.lit(False)) & strip_whitespace(record).startswith("{")


def _field_texts(record: Column, parsed: Column, fields: Sequence[str]) -> Column:
    """The fields of a valid record as a struct of text; a JSON number keeps its text as written."""
    first = F.get(parsed, F.lit(0))
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    quoted = F.from_json(F.regexp_replace(record, _UP_TO_NUMBER, '$1"$2"'), schema)
    unsure = F.exists(F.array(*[first[f] for f in fields]), lambda text: F.coalesce(text.rlike(_REWRITTEN), F.lit(False)))
    return F.when(unsure, quoted).otherwise(F.struct(*[first[f].alias(f) for f in fields]))


def parse_records(
    df: DataFrame,
    fields: Sequence[str] = ("id", "title", "date", "journal"),
    record_col: str = "record",
    keep: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Valid JSON object records as rows of ``keep`` columns plus ``fields`` as text.

    Strings lose their quotes and have escapes decoded, numbers keep their
    text, JSON null or an absent key gives null.  Other keys are ignored.
    """
    record = F.col(record_col)
    parsed = _parsed_objects(record, fields)
    staged = df.select(*keep, record.alias("_record"), parsed.alias("_parsed"))
    rec, par = F.col("_record"), F.col("_parsed")
    read = staged.where(is_valid_object(rec, par)).select(*keep, _field_texts(rec, par, fields).alias("_fields"))
    return read.select(*keep, *[F.col("_fields")[f].alias(f) for f in fields])


def record_fields(
    df: DataFrame,
    fields: Sequence[str] = ("id", "title", "date", "journal"),
    record_col: str = "record",
    keep: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Every row with a ``valid`` flag and the fields as text (null when invalid)."""
    record = F.col(record_col)
    staged = df.select(*keep, record.alias("_record"), _parsed_objects(record, fields).alias("_parsed"))
    rec, par = F.col("_record"), F.col("_parsed")
    valid = is_valid_object(rec, par)
    read = staged.select(*keep, valid.alias("valid"), F.when(valid, _field_texts(rec, par, fields)).alias("_fields"))
    return read.select(*keep, "valid", *[F.col("_fields")[f].alias(f) for f in fields])


def malformed_records(
    df: DataFrame, record_col: str = "record", keep: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Rows whose record is not one complete, valid JSON object, unchanged."""
    record = F.col(record_col)
    parsed = _parsed_objects(record, ["id"])
    return df.where(~is_valid_object(record, parsed)).select(*keep, record_col)


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into ``a.b.c`` columns; arrays stay whole."""

    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(field.dataType, path + [field.name])
        else:
            yield path

    columns = []
    for field in df.schema.fields:
        for path in walk(field.dataType, [field.name]):
            ref = F.col(path[0])
            for part in path[1:]:
                ref = ref.getField(part)
            columns.append(ref.alias(sep.join(path)))
    return df.select(*columns)

