"""The publication flow over a folder of raw tables, as lazy DataFrames.

``PublicationFlow`` wires the raw drug, PubMed and trial tables through
merging, cleaning and the mention join.  Nothing runs until an action, and Spark
plans each output as one job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from medgraph.operators import cleaning, graph, mentions, merge
from medgraph.sources.tables import RawTables


class PublicationFlow:
    """Lazy intermediate tables of the drug graph, from raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, match: str = "literal",
                 method: str = "auto"):
        self.raw = RawTables(spark, root)
        self.match = match
        self.method = method

    @cached_property
    def merged(self) -> DataFrame:
        return merge.merge_pubmed_exports(self.raw.pubmed, self.raw.pubmed_json)

    @cached_property
    def clean_pubmed(self) -> DataFrame:
        return cleaning.clean_pubmed(self.merged)

    @cached_property
    def clean_trials(self) -> DataFrame:
        return cleaning.clean_trials(self.raw.trials)

    @cached_property
    def drugs(self) -> DataFrame:
        return mentions.effective_drugs(self.raw.drugs)

    @cached_property
    def publications(self) -> DataFrame:
        return mentions.publications(self.clean_pubmed, self.clean_trials)

    @cached_property
    def mentions(self) -> DataFrame:
        """The mention table over the publications as they are now; nothing is kept between calls."""
        return mentions.find_mentions(self.drugs, self.publications, self.match, self.method)

    @cached_property
    def graph(self) -> DataFrame:
        return graph.nest_graph(self.drugs, self.mentions)
