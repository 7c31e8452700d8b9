"""Cleaning publication tables: text, dates, required fields, ids, renames.

All steps are narrow column expressions and filters, so cleaning never
shuffles: each partition of the raw table is cleaned where it lies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.functions.dates import DATE_SHAPES, DateShape, format_date, parse_date
from medgraph.functions.ids import content_md5, uuid5_dns
from medgraph.functions.text import clean_text


def clean_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column by its cleaned text (never null)."""
    return df.withColumns({c: clean_text(c) for c in columns})


def normalize_date_columns(
    df: DataFrame, columns: Sequence[str], shapes: tuple[DateShape, ...] = DATE_SHAPES
) -> DataFrame:
    """Replace each listed column of date text by a DATE (null when unreadable)."""
    return df.withColumns({c: parse_date(c, shapes) for c in columns})


class UnreadableDate(ValueError):
    """A raw row has no date, or one that no accepted shape reads."""


def require_dates(df: DataFrame, column: str = "date") -> None:
    """Raise :class:`UnreadableDate` unless every row's date can be read; only dates are scanned."""
    bad = df.where(parse_date(column).isNull()).select(column).first()
    if bad is not None:
        raise UnreadableDate(f"cannot read the {column} {bad[0]!r}")


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column equals ''.

    Only '' counts as missing; a null survives unless text cleaning turned it
    into '' first.
    """
    keep = F.lit(True)
    for c in required:
        keep = keep & ~F.col(c).eqNullSafe(F.lit(""))
    return df.where(keep)


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType.typeName()
    return format_date(c) if dtype == "date" else F.col(c).cast("string")


def generated_id(df: DataFrame, content: Sequence[str]) -> Column:
    """The content-derived id: uuid5 in the DNS namespace of md5 over ``content``.

    Columns are joined with ',' in the given order; dates as yyyy-MM-dd and
    nulls as 'nan'.
    """
    return uuid5_dns(content_md5(*[_as_text(df, c) for c in content]))


def backfill_ids(
    df: DataFrame, id_col: str, content: Sequence[str], flag_col: str | None = None
) -> DataFrame:
    """Give rows whose id is null or '' a content-derived id; others keep theirs.

    The name to hash is computed in its own projection, only for rows that
    need it, so the digest work is done once per such row.
    """
    missing = F.col(id_col).isNull() | (F.col(id_col) == F.lit(""))
    name = content_md5(*[_as_text(df, c) for c in content])
    staged = df.withColumn("_id_name", F.when(missing, name))
    new_id = F.when(F.col("_id_name").isNotNull(), uuid5_dns(F.col("_id_name"))).otherwise(
        F.col(id_col)
    )
    columns = {id_col: new_id}
    if flag_col:
        columns = {flag_col: F.col("_id_name").isNotNull(), id_col: new_id}
    return staged.withColumns(columns).drop("_id_name")


def clean_table(
    df: DataFrame,
    text: Sequence[str] = (),
    dates: Sequence[str] = (),
    required: Sequence[str] = (),
    id_column: str | None = None,
    hash_columns: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    shapes: tuple[DateShape, ...] = DATE_SHAPES,
    generated_flag: str | None = None,
) -> DataFrame:
    """Clean a table in a fixed order: text, dates, required fields, ids, rename.

    ``hash_columns`` defaults to the cleaned text and date columns sorted by
    name, the content a missing id is derived from.  Unknown names in
    ``rename`` are ignored.
    """
    out = clean_text_columns(df, text)
    out = normalize_date_columns(out, dates, shapes)
    out = drop_incomplete(out, required)
    if id_column:
        content = list(hash_columns) if hash_columns is not None else sorted([*text, *dates])
        out = backfill_ids(out, id_column, content, generated_flag)
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k and k in out.columns})
    return out


PUBLICATION_COLUMNS = ["origin", "line_no", "id", "title", "date", "journal"]


def clean_pubmed(merged: DataFrame) -> DataFrame:
    """Clean merged PubMed rows: text, dates, rows without title or journal dropped, ids."""
    return clean_table(
        merged,
        text=["title", "journal"],
        dates=["date"],
        required=["title", "journal"],
        id_column="id",
        hash_columns=["date", "journal", "title"],
    ).select(*PUBLICATION_COLUMNS)


def clean_trials(trials: DataFrame, origin: str = "trials") -> DataFrame:
    """Clean raw trials the same way and name the title column ``title``."""
    return (
        clean_table(
            trials,
            text=["scientific_title", "journal"],
            dates=["date"],
            required=["scientific_title", "journal"],
            id_column="id",
            hash_columns=["date", "journal", "scientific_title"],
            rename={"scientific_title": "title"},
        )
        .withColumn("origin", F.lit(origin))
        .select(*PUBLICATION_COLUMNS)
    )


def recover_split_trials(trials: DataFrame, origin: str = "trials") -> DataFrame:
    """Clean trials, giving rows without an id the one delivered on their other half.

    A trial can arrive as two rows with one title and date: one with the id but no
    journal, which cleaning drops, and one with the journal but no id.  The id is taken
    over where the halves leave no doubt, that is, one id and one journal per title and
    date.  ``recovered`` marks these rows; all others equal those of `clean_trials`.
    """
    staged = normalize_date_columns(clean_text_columns(trials, ["scientific_title", "journal"]), ["date"])
    no_id = F.coalesce(F.col("id") == "", F.lit(True))
    no_journal = F.col("journal") == ""
    lent, borrowing = F.when(~no_id & no_journal, F.col("id")), F.when(no_id & ~no_journal, F.col("journal"))
    halves = (
        staged.where((F.col("scientific_title") != "") & F.col("date").isNotNull())
        .groupBy("scientific_title", "date")
        .agg(F.min(lent).alias("lent_id"), F.max(lent).alias("other_id"),
             F.min(borrowing).alias("one_journal"), F.max(borrowing).alias("other_journal"))
        .where("lent_id = other_id and one_journal = other_journal")
        .select("scientific_title", "date", "lent_id")
    )
    joined = drop_incomplete(staged, ["scientific_title", "journal"]).join(halves, ["scientific_title", "date"], "left")
    taken = joined.withColumn("recovered", no_id & F.col("lent_id").isNotNull()).withColumn(
        "id", F.when(F.col("recovered"), F.col("lent_id")).otherwise(F.col("id")))
    return backfill_ids(taken, "id", ["date", "journal", "scientific_title"]).select(
        F.lit(origin).alias("origin"), "line_no", "id", F.col("scientific_title").alias("title"), "date", "journal",
        "recovered")
