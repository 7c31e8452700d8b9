"""Turn a raw document table into training-ready subword ids, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medgraph.llm import jobs
from medgraph.llm.common import stored
from medgraph.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("language ID", jobs.in_known_language),
    ("SimHash near-dedup", jobs.without_near_copies),
    ("benchmark decontamination", jobs.without_benchmark),
    ("SentencePiece encoding and decoding", jobs.as_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
