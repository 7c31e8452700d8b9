"""The graph job: raw drug, PubMed and trial tables to a stored drug graph.

Beside the cleaned tables it writes two quarantine tables: malformed JSON
records and raw rows whose date cannot be read.

Each stage writes its output as a table and the next stage reads that table
back, so lineage stays short and a failed run can be restarted.  Raw inputs that
several stages need are copied first: each is read once, and one that changes during
the run cannot give outputs that disagree.  Every output is written beside its target and
takes the target's name only when complete, so a stopped run never leaves half a table.
Should it stop while names are exchanged, the next run finishes that first.
Outputs depend only on the data, never on partitioning, so reruns give
identical tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.functions.dates import parse_date
from medgraph.operators import cleaning, graph, mentions, merge, quality
from medgraph.session import list_names, path_exists, rename, work_dir
from medgraph.sources import files
from medgraph.sources.files import Source
from medgraph.sources.records import malformed_records
from medgraph.sources.tables import RawTables


@dataclass(frozen=True)
class PipelinePaths:
    """Where the graph job writes its tables, under one output folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in OUTPUTS:
            return f"{self.root.rstrip('/')}/{name}"
        raise AttributeError(name)


# The job's outputs, in the order they are written.
OUTPUTS = (
    "skipped_files",
    "raw_pubmed_json",
    "merged_pubmed",
    "malformed_pubmed_json",
    "clean_pubmed",
    "raw_trials",
    "clean_trials",
    "invalid_dates",
    "raw_drugs",
    "graph",
    "graph_json",
)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; ``ignore`` keeps a finished target, ``overwrite`` replaces it."""
    _publish(df.sparkSession, path, mode, lambda fresh: df.write.parquet(fresh))


def _publish(spark: SparkSession, path: str, mode: str, write: Callable[[str], None]) -> None:
    """Write beside the target and give the result its name only when complete.

    Only a target with a finished write counts as existing.  Whatever stood there
    before, finished or not, is set aside under a name of its own and left to the owner.
    """
    if mode not in ("ignore", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    finish_exchange(spark, path)
    if mode == "ignore" and path_exists(spark, f"{path}/_SUCCESS"):
        return
    run = uuid.uuid4().hex[:12]
    write(f"{path}.new-{run}")
    if path_exists(spark, path):
        rename(spark, path, f"{path}.old-{run}")
    rename(spark, f"{path}.new-{run}", path)


def finish_exchange(spark: SparkSession, path: str) -> None:
    """Give a complete new table its name if a run stopped after setting the old one aside."""
    if path_exists(spark, path):
        return
    folder, _, name = path.rstrip("/").rpartition("/")
    siblings = list_names(spark, folder) if folder else []
    for old in siblings:
        fresh = old.replace(f"{name}.old-", f"{name}.new-", 1)
        if old.startswith(f"{name}.old-") and fresh in siblings:
            rename(spark, f"{folder}/{fresh}", path)
            return


def write_graph_json(graph_df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the graph as JSON lines, one object keyed by drug code per line."""
    lines = graph.graph_json_lines(graph_df).select("line")
    _publish(graph_df.sparkSession, path, mode, lambda fresh: lines.write.text(fresh))


def run_pipeline(
    spark: SparkSession,
    raw: RawTables,
    output_root: str,
    match: str = "literal",
    after_write: Callable[[str], None] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Run merge, cleaning, mention join and graph build; return the stored graph.

    ``after_write`` is called with each output's name once it is committed,
    for progress reporting.  A missing or unreadable input fails the run; with
    ``strict_dates`` so does an unreadable or missing date, before anything is written.
    """
    paths = PipelinePaths(output_root)
    if strict_dates:
        cleaning.require_dates(merge.merge_pubmed_exports(raw.pubmed, raw.pubmed_json))
        cleaning.require_dates(raw.trials)
    records = _copied(raw.pubmed_json, paths.raw_pubmed_json)
    write_table(merge.merge_pubmed_exports(raw.pubmed, records), paths.merged_pubmed)
    if after_write:
        after_write("merged_pubmed")
    write_table(malformed_records(records), paths.malformed_pubmed_json)
    if after_write:
        after_write("malformed_pubmed_json")
    return _clean_and_build(spark, raw.drugs, raw.trials, paths, match, after_write)


def run_pipeline_from_files(
    spark: SparkSession,
    drugs: str | Source,
    pubmed_sources: Sequence[Source],
    trials: str | Source,
    output_root: str,
    match: str = "literal",
    on_error: str = "raise",
    strict_dates: bool = False,
) -> DataFrame:
    """The same job from CSV and JSON files, every column read as text.

    ``pubmed_sources`` lists the PubMed exports in merge order (for example a
    CSV file and a JSON array file).  A missing or broken one, or one of an unknown
    format, fails the run; with ``on_error='skip'`` it is left out as a whole and listed
    in ``skipped_files`` with the reason.  With ``strict_dates`` an unreadable or missing
    date in any row fails the run, even where cleaning would drop the row.  In each case
    the stored outputs stay as they were.  ``drugs`` and ``trials`` are CSV files unless
    given as a source.
    """
    paths = PipelinePaths(output_root)
    drug_rows, trial_rows = (files.load_source(spark, s if isinstance(s, Source) else Source("", s, "csv"))
                             for s in (drugs, trials))
    parts, skipped = merge.stage_files(spark, pubmed_sources, work_dir(spark, "listed-files"), on_error)
    merged = merge.merge_publications(parts)
    if strict_dates:
        cleaning.require_dates(merged)
        cleaning.require_dates(trial_rows)
    write_table(spark.createDataFrame(list(skipped.items()), "file string, reason string"), paths.skipped_files)
    write_table(merged, paths.merged_pubmed)
    return _clean_and_build(spark, drug_rows, trial_rows, paths, match, None)


def _copied(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _clean_and_build(
    spark: SparkSession,
    drugs_raw: DataFrame,
    trials_raw: DataFrame,
    paths: PipelinePaths,
    match: str,
    after_write: Callable[[str], None] | None,
) -> DataFrame:
    reader = spark.read

    def done(name: str) -> None:
        if after_write:
            after_write(name)

    write_table(cleaning.clean_pubmed(reader.parquet(paths.merged_pubmed)), paths.clean_pubmed)
    done("clean_pubmed")
    trials_raw = _copied(trials_raw, paths.raw_trials)
    write_table(cleaning.clean_trials(trials_raw), paths.clean_trials)
    done("clean_trials")
    unreadable = reader.parquet(paths.merged_pubmed).where(parse_date("date").isNull()).select(
        "origin", "line_no", F.col("date").alias("raw_date")
    ).unionByName(quality.unreadable_dates(trials_raw, "trials"))
    write_table(unreadable, paths.invalid_dates)
    done("invalid_dates")

    drugs = mentions.effective_drugs(_copied(drugs_raw, paths.raw_drugs))
    pubs = mentions.publications(reader.parquet(paths.clean_pubmed), reader.parquet(paths.clean_trials))
    found = mentions.find_mentions(drugs, pubs, match)
    write_table(graph.nest_graph(drugs, found), paths.graph)
    done("graph")
    write_graph_json(reader.parquet(paths.graph), paths.graph_json)
    done("graph_json")
    return reader.parquet(paths.graph)


def read_graph_json(spark: SparkSession, path: str) -> DataFrame:
    """Read stored graph JSON lines back as ``atccode, pubmed, clinical_trials`` rows."""
    return graph.parse_graph_json(spark.read.text(path), "value")


def clean_trials_job(trials: DataFrame, target: str, mode: str = "ignore", strict_dates: bool = False) -> None:
    """Clean raw trials into ``target``; by default an existing target is left as is.

    With ``strict_dates`` an unreadable or missing date in any raw row fails the run
    before anything is written.
    """
    if strict_dates:
        cleaning.require_dates(trials)
    write_table(cleaning.clean_trials(trials), target, mode)


def clean_pubmed_job(merged: DataFrame, target: str, mode: str = "ignore", strict_dates: bool = False) -> None:
    """Clean merged PubMed rows into ``target``; by default an existing target is kept.

    ``strict_dates`` works as in :func:`clean_trials_job`.
    """
    if strict_dates:
        cleaning.require_dates(merged)
    write_table(cleaning.clean_pubmed(merged), target, mode)
