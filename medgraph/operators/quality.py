"""Data-quality reports on raw and cleaned publication tables.

Each report is a grouped aggregate or a filter over whole tables: problems are
counted where the rows lie, and only the small report travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.functions.dates import parse_date
from medgraph.functions.text import clean_text
from medgraph.operators.graph import ORIGIN_ORDER
from medgraph.sources.records import record_fields


def unreadable_dates(raw: DataFrame, origin: str, date_col: str = "date") -> DataFrame:
    """Raw rows whose date text no accepted shape reads: ``origin, line_no, raw_date``."""
    return raw.where(parse_date(date_col).isNull()).select(
        F.lit(origin).alias("origin"), "line_no", F.col(date_col).alias("raw_date")
    )


def id_conflicts(clean: DataFrame) -> DataFrame:
    """Ids carried by more than one distinct (title, date, journal) combination."""
    return (
        clean.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("title", "date", "journal")).alias("versions"),
        )
        .where(F.col("versions") > 1)
    )


def duplicate_records(clean: DataFrame, origins: tuple[str, ...] = ORIGIN_ORDER) -> DataFrame:
    """Groups of two or more identical cleaned records, with the earliest copy."""
    rank = F.array_position(F.array(*[F.lit(o) for o in origins]), F.col("origin"))
    first = F.min(F.struct(rank.alias("r"), F.col("origin").alias("o"), F.col("line_no").alias("l")))
    return (
        clean.groupBy("id", "title", "date", "journal")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .where(F.col("copies") > 1)
        .select("id", "title", "date", "journal", "copies",
                F.col("first.o").alias("first_origin"), F.col("first.l").alias("first_line"))
    )


def _stage_counts(
    table_name: str, rows: DataFrame, title_col: str, malformed: Column | None = None
) -> DataFrame:
    title = clean_text(title_col)
    journal = clean_text("journal")
    bad = malformed if malformed is not None else F.lit(False)
    missing_id = F.col("id").isNull() | (F.col("id") == F.lit(""))
    ok = ~bad
    kept = ok & (title != "") & (journal != "")
    return rows.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(bad).alias("malformed"),
        F.count_if(ok & (title == "")).alias("empty_title"),
        F.count_if(ok & (title != "") & (journal == "")).alias("empty_journal"),
        F.count_if(kept & parse_date("date").isNull()).alias("null_dates"),
        F.count_if(kept & missing_id).alias("generated_ids"),
        F.count_if(kept).alias("rows_out"),
    )


def cleaning_report(pubmed: DataFrame, pubmed_json: DataFrame, trials: DataFrame) -> DataFrame:
    """One row per raw publication table: rows read, malformed, dropped, kept."""
    json_rows = record_fields(pubmed_json, ("id", "title", "date", "journal"))
    return (
        _stage_counts("pubmed", pubmed, "title")
        .unionByName(_stage_counts("pubmed_json", json_rows, "title", ~F.col("valid")))
        .unionByName(_stage_counts("trials", trials, "scientific_title"))
    )


def journal_name_variants(pubs: DataFrame) -> DataFrame:
    """Journals whose cleaned names differ only by letter case or inner spacing.

    ``variant_key`` is the lower-cased name with runs of white space collapsed;
    one row per spelling of a key that has two or more spellings, with its row
    count.
    """
    key = F.lower(F.regexp_replace(F.col("journal"), r"\s+", " "))
    spellings = pubs.groupBy(key.alias("variant_key"), "journal").agg(F.count(F.lit(1)).alias("rows"))
    keys = spellings.groupBy("variant_key").agg(F.count(F.lit(1)).alias("spellings")).where(
        F.col("spellings") > 1
    )
    return spellings.join(keys, "variant_key").select("variant_key", "journal", "rows", "spellings")


# Letters of other scripts that look like Latin ones, and their Latin twins:
# first Cyrillic, then Greek.
LOOKALIKE_LETTERS = "аеорсухіѕјАВЕКМНОРСТХІЅЈ" + "οΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN_TWINS = "aeopcyxisjABEKMHOPCTXISJ" + "oABEZHIKMNOPTYX"


def journal_lookalikes(pubs: DataFrame) -> DataFrame:
    """Journals whose cleaned names differ only by look-alike letters of other scripts.

    ``reading`` is the name with those letters replaced by their Latin twins; one row per
    name that shares its reading with another, with its publications.
    """
    reading = F.translate("journal", LOOKALIKE_LETTERS, LATIN_TWINS)
    names = pubs.groupBy("journal").agg(F.count(F.lit(1)).alias("publications")).withColumn("reading", reading)
    shared = names.groupBy("reading").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    return names.join(shared, "reading").select("reading", "journal", "publications")
