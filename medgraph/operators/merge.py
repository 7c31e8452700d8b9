"""Merging publication exports of mixed formats into one raw text table.

Each export keeps its own order key; merge order is the position of the
export in the list, then that key.  The merge is a union by column name, so no
row moves between partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medgraph.sources.files import Source, SourceMissing, UnknownFormat, load_source, string_schema
from medgraph.sources.records import parse_records

log = logging.getLogger(__name__)

RAW_COLUMNS = ["id", "title", "date", "journal"]
MERGED_COLUMNS = ["origin", "line_no", *RAW_COLUMNS]


def as_raw_text(df: DataFrame, origin: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Tag rows with ``origin`` and cast the listed columns to text; absent ones are null."""
    present = set(df.columns)
    return df.select(
        F.lit(origin).alias("origin"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
          for c in columns],
    )


def json_export_rows(df: DataFrame, origin: str) -> DataFrame:
    """Valid JSON records of an export as raw text rows; malformed ones are left out."""
    return as_raw_text(parse_records(df, RAW_COLUMNS), origin)


def merge_publications(parts: Sequence[DataFrame]) -> DataFrame:
    """Union raw text parts by column name, without de-duplication."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged.select(*MERGED_COLUMNS)


def merge_order(df: DataFrame, origins: Sequence[str]) -> list:
    """Sort keys giving merge order: origins as listed, then line_no."""
    rank = F.array_position(F.array(*[F.lit(o) for o in origins]), F.col("origin"))
    return [rank, F.col("line_no")]


def merge_pubmed_exports(pubmed: DataFrame, pubmed_json: DataFrame) -> DataFrame:
    """The CSV export's rows, then the JSON export's valid records, as raw text."""
    return merge_publications(
        [as_raw_text(pubmed, "pubmed"), json_export_rows(pubmed_json, "pubmed_json")]
    )


def merge_sources(
    spark: SparkSession, sources: Sequence[Source], on_missing: str = "raise"
) -> tuple[DataFrame, list[str]]:
    """Merge listed sources in order; return the merged rows and the missing names.

    A source in format ``json_records`` is a table of JSON text records.  With
    ``on_missing='skip'`` a missing source is logged and left out; by default it
    raises :class:`SourceMissing` before anything is read or written.
    """
    parts, missing = [], []
    for src in sources:
        fmt = src.format.lower()
        try:
            if fmt == "json_records":
                raw = load_source(spark, Source(src.name, src.path, "parquet", src.frame))
                part = json_export_rows(raw, src.name)
            else:
                part = as_raw_text(load_source(spark, src), src.name)
        except SourceMissing:
            if on_missing != "skip":
                raise
            log.warning("source %s is missing (%s); merging the others", src.name, src.path)
            missing.append(src.name)
            continue
        parts.append(part)
    if not parts:
        raise SourceMissing("no listed source exists")
    return merge_publications(parts), missing


def numbered(df: DataFrame, order: Sequence[str], folder: str, column: str = "position") -> DataFrame:
    """Number rows from 1 without gaps in a total order, never gathering them in one task.

    The sorted rows are written to ``folder`` with their place within their partition;
    only the partitions' sizes are summed up to shift those places.
    """
    bits = 33  # monotonically_increasing_id keeps the place in its lower 33 bits
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_at", bits))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    return rows.join(F.broadcast(shifts), "_part").select(place.alias(column), *df.columns)


def _is_json(source: Source) -> bool:
    return source.frame is None and source.format.lower() == "json"


def _json_rows(spark: SparkSession, source: Source) -> DataFrame:
    """The raw text columns of a JSON source and its ``line_no``, or its rows' places if it has none.

    Spark finds out the columns of array files in far fewer and larger tasks than it reads
    their rows in, so the few columns needed are named instead.
    """
    rows = load_source(spark, source, string_schema(["line_no", *RAW_COLUMNS]))
    if rows.where(F.col("line_no").isNotNull()).isEmpty():
        return load_source(spark, source, string_schema(RAW_COLUMNS))
    return rows


def stage_files(
    spark: SparkSession, sources: Sequence[Source], folder: str, on_error: str = "raise",
    schema: T.StructType | None = None,
) -> tuple[list[DataFrame], dict[str, str]]:
    """Read every listed file once, as raw text, into ``folder``; return the parts and the files skipped, with reasons.

    A missing or broken file or one of an unknown format is an error; with
    ``on_error='skip'`` it gives no rows at all, not even its readable ones, and is
    reported.  A break near a file's end is found before any of its rows are used.
    """
    parts, skipped = [], {}
    for place, source in enumerate(sources):
        staged = f"{folder}/file-{place:05d}"
        try:
            rows = load_source(spark, source, schema) if schema or not _is_json(source) else _json_rows(spark, source)
            as_raw_text(rows, source.name).withColumn("_listed", F.lit(place)).write.parquet(staged)
        except (SourceMissing, UnknownFormat, PySparkException, Py4JJavaError) as err:
            known = isinstance(err, SourceMissing | UnknownFormat)
            if on_error != "skip" or not (known or "MALFORMED_RECORD" in str(err)):
                raise
            skipped[source.name] = {SourceMissing: "missing", UnknownFormat: "unknown format"}.get(type(err), "broken")
            log.warning("skipping %s: %s", source.name, skipped[source.name])
            continue
        parts.append(spark.read.parquet(staged))
    if not parts:
        raise SourceMissing("no listed file can be read")
    return parts, skipped


def merge_listed_files(
    spark: SparkSession, sources: Sequence[Source], folder: str, on_error: str = "raise"
) -> tuple[DataFrame, dict[str, str]]:
    """Merge files of mixed formats in listed order; return the rows and the files skipped, with reasons.

    Each file must carry ``line_no``, which orders its rows.  Files are read as
    :func:`stage_files` says.
    """
    columns = ["line_no", *RAW_COLUMNS]
    parts, skipped = stage_files(spark, sources, folder, on_error, string_schema(columns))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    rows = numbered(merged, ["_listed", "line_no"], f"{folder}/merged")
    return rows.select("position", F.col("origin").alias("file"), *columns), skipped
