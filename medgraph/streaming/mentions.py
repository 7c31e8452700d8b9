"""Drug mentions matched as publications stream in, against a static dictionary.

Each arriving row is parsed, cleaned and kept or dropped on its own, so the
cleaning is stateless and runs inside each micro-batch.  The cleaned stream is
joined to the static dictionary (stream-static join): the dictionary is
broadcast after a size check, or, when it is large, the titles are exploded
into character grams and equi-joined to name keys.  Mentions go to a Parquet
sink whose commit log, together with the checkpoint, gives exactly-once
output across restarts.  Malformed JSON records go to a quarantine sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medgraph.operators import cleaning, mentions
from medgraph.operators.merge import as_raw_text, json_export_rows
from medgraph.sources.files import stream_parquet
from medgraph.sources.records import malformed_records

PUBMED_SCHEMA = "line_no bigint, id string, title string, date string, journal string"
PUBMED_JSON_SCHEMA = "line_no bigint, record string"
TRIALS_SCHEMA = "line_no bigint, id string, scientific_title string, date string, journal string"


def cleaned_publication_stream(
    spark: SparkSession, pubmed_dir: str, pubmed_json_dir: str, trials_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The three raw streams parsed and cleaned into one publication stream."""
    pubmed = as_raw_text(stream_parquet(spark, pubmed_dir, PUBMED_SCHEMA, files_per_batch), "pubmed")
    records = json_export_rows(
        stream_parquet(spark, pubmed_json_dir, PUBMED_JSON_SCHEMA, files_per_batch), "pubmed_json"
    )
    trials = stream_parquet(spark, trials_dir, TRIALS_SCHEMA, files_per_batch)
    return mentions.publications(
        cleaning.clean_pubmed(pubmed.unionByName(records)), cleaning.clean_trials(trials)
    )


def start_mention_stream(
    spark: SparkSession,
    drugs: DataFrame,
    pubmed_dir: str,
    pubmed_json_dir: str,
    trials_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    method: str = "auto",
) -> list[StreamingQuery]:
    """Start the mention stream and the malformed-record quarantine stream.

    ``method`` chooses the join plan as in :func:`mentions.find_mentions`.
    """
    pubs = cleaned_publication_stream(spark, pubmed_dir, pubmed_json_dir, trials_dir, files_per_batch)
    found = mentions.find_mentions(mentions.effective_drugs(drugs), pubs, method=method)
    mention_query = (
        found.writeStream.format("parquet")
        .option("path", f"{output_dir}/mentions")
        .option("checkpointLocation", f"{checkpoint_dir}/mentions")
        .trigger(availableNow=True)
        .start()
    )
    bad = malformed_records(stream_parquet(spark, pubmed_json_dir, PUBMED_JSON_SCHEMA, files_per_batch))
    quarantine_query = (
        bad.writeStream.format("parquet")
        .option("path", f"{output_dir}/malformed_pubmed_json")
        .option("checkpointLocation", f"{checkpoint_dir}/malformed")
        .trigger(availableNow=True)
        .start()
    )
    return [mention_query, quarantine_query]


def read_mentions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Mentions committed by the stream so far."""
    return spark.read.parquet(f"{output_dir}/mentions")
