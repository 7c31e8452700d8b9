"""CSV and JSON file sources and sinks, with the settings that keep text intact.

Spark's CSV defaults would change values: a backslash escape splits fields with
doubled quotes, and the writer trims edge spaces.  These helpers set the
options once so that text survives a write and a read unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medgraph.functions.text import strip_whitespace
from medgraph.session import first_byte
from medgraph.sources.records import malformed_records

log = logging.getLogger(__name__)

# An unquoted empty field reads as null and a quoted empty field as '': the
# parser reports unquoted empties as ``nullValue``, so it is set to a marker
# that Spark then turns into null, while ``emptyValue`` keeps ''.
NULL_MARKER = "\u0000null\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Most bytes that one batch of a stream takes from a folder, unless told otherwise.
STREAM_BATCH_SIZE = 4 * 2**30


class SourceMissing(FileNotFoundError):
    """A listed source path does not exist."""


class UnknownFormat(ValueError):
    """A listed source has a format that cannot be read."""


def string_schema(columns: Sequence[str]) -> T.StructType:
    """A schema reading every listed column as text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _is_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header line, every column as text by default.

    Quoted fields may hold commas, doubled quotes and line breaks.  Rows whose
    every field is null or blank (for example a trailing tab-only line) are
    dropped; short rows get nulls for their missing fields.

    A file whose quoted fields may hold line breaks is read by one task.  Where none do,
    ``multi_line=False`` lets many tasks share a large file.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    try:
        df = reader.csv(path)
    except AnalysisException as err:
        if _is_missing(err):
            raise SourceMissing(path) from err
        raise
    blank = F.lit(True)
    for c in df.columns:
        blank = blank & F.coalesce(strip_whitespace(F.col(c)) == F.lit(""), F.lit(True))
    return df.where(~blank)


def with_file_order(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Add an increasing order key in read order when a file source has none.

    A multi-line CSV or JSON file is read by one task, so the generated ids
    increase in the file's row order.  Several files follow one another by path,
    whatever their sizes: each file's place in that order leads the key.
    """
    if column in df.columns:
        return df
    files = sorted(df.inputFiles())
    if len(files) < 2:
        return df.withColumn(column, F.monotonically_increasing_id() + F.lit(1))
    bits = 33  # monotonically_increasing_id keeps the row's place in its lower 33 bits
    places = df.sparkSession.createDataFrame(list(enumerate(files)), "_place long, _file string")
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << bits) - 1))
    placed = df.withColumns({"_file": F.input_file_name(), "_row": row}).join(places, "_file", "left")
    return placed.select(*df.columns, (F.shiftleft("_place", bits) + F.col("_row") + 1).alias(column))


def with_split_order(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Number the rows of split files from 1, file by file in path order.

    Unlike in :func:`with_file_order`, several tasks may share a file.  The rows of each
    split are counted first; only those counts are summed up to place the splits.
    """
    if column in df.columns:
        return df
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # Rows of one split follow one another in a task, which may read other splits before.
    rows = df.withColumns({"_split": place, "_row": F.monotonically_increasing_id()})
    sizes = rows.groupBy("_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return rows.join(placed.drop("_rows"), "_split").select(
        *df.columns, (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias(column))


def holds_json_lines(spark: SparkSession, path: str) -> bool:
    """Whether a JSON file has one record per line, by its first line that is not blank.

    Of several files under ``path`` one is looked at; they must share a layout.
    """
    try:
        lines = spark.read.text(path).where(strip_whitespace("value") != "").limit(1)
    except AnalysisException as err:
        if _is_missing(err):
            raise SourceMissing(path) from err
        raise
    return malformed_records(lines, "value", keep=()).count() == 0 and lines.count() == 1


def _is_plain_utf8(spark: SparkSession, path: str) -> bool:
    """Whether JSON files are valid UTF-8 without a byte order mark.

    All text is checked; of several files under ``path`` only one is looked at for its first
    byte, as they must share a layout.
    """
    text = spark.read.text(path)
    odd = text.where(~F.is_valid_utf8("value") | F.contains(F.col("value"), F.lit("\0"))).limit(1)
    return first_byte(spark, text.inputFiles()[0]) in tuple(b"[{ \t\r\n") and odd.count() == 0


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              tolerant: bool = False, lines: bool | None = None) -> DataFrame:
    """Read a JSON file holding one array of records, or one record per line.

    ``lines`` tells which; by default the file's first line does.  A file of lines can be
    shared by many tasks.  A broken file fails the read unless ``tolerant``, which drops
    malformed records instead of producing an all-null phantom row.
    """
    if lines is None:
        lines = holds_json_lines(spark, path)
    reader = spark.read.option("multiLine", str(not lines).lower()).option(
        "mode", "DROPMALFORMED" if tolerant else "FAILFAST"
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("primitivesAsString", "true")
    try:
        # Finding out the encoding makes the parser read in pieces that file systems with
        # checksums answer by reading the same blocks many times over.
        if not lines and _is_plain_utf8(spark, path):
            reader = reader.option("encoding", "UTF-8")
        return reader.json(path)
    except AnalysisException as err:
        if _is_missing(err):
            raise SourceMissing(path) from err
        raise


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header line and text kept exactly.

    ``mode`` is a Spark save mode: ``ignore`` leaves an existing target
    untouched, ``overwrite`` replaces it.
    """
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)


def stream_parquet(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder, as a stream.

    A batch takes what has arrived, up to ``STREAM_BATCH_SIZE``, so that many small files do
    not make many batches; ``files_per_batch`` limits the number of files instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STREAM_BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


@dataclass
class Source:
    """One input of a merge: a path and its format, or a ready DataFrame."""

    name: str
    path: str | None = None
    format: str = "parquet"
    frame: DataFrame | None = None


def load_source(spark: SparkSession, source: Source, schema: T.StructType | None = None) -> DataFrame:
    """Load one source; a missing path raises :class:`SourceMissing`.

    ``schema`` is that of a CSV or JSON source, whose columns are found out if it is left out.
    """
    if source.frame is not None:
        return source.frame
    fmt = source.format.lower()
    if fmt == "csv":
        return with_file_order(read_csv(spark, source.path, schema))
    if fmt == "json":
        lines = holds_json_lines(spark, source.path)
        rows = read_json(spark, source.path, schema, lines=lines)
        return with_split_order(rows) if lines else with_file_order(rows)
    if fmt == "parquet":
        try:
            return spark.read.parquet(source.path)
        except AnalysisException as err:
            if _is_missing(err):
                raise SourceMissing(source.path) from err
            raise
    raise UnknownFormat(f"unknown source format {source.format!r}")
