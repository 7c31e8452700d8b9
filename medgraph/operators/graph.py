"""The nested drug graph: build it from flat mentions, flatten it, store it as JSON.

Analytics run on the flat mention table; nesting happens only for export.
Each drug's lists are built with ``collect_list`` (partially aggregated before
the shuffle) and put in order with ``array_sort`` on an order key, so no
global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medgraph.functions.dates import format_date

MENTION_STRUCT = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("id", "title", "date", "journal")]
)
MENTION_LIST = T.ArrayType(MENTION_STRUCT)
GRAPH_VALUE = T.StructType(
    [T.StructField("pubmed", MENTION_LIST), T.StructField("clinical_trials", MENTION_LIST)]
)
GRAPH_JSON_SCHEMA = T.MapType(T.StringType(), GRAPH_VALUE)

# Order of publication origins in a drug's PubMed list.
ORIGIN_ORDER = ("pubmed", "pubmed_json", "trials")


def mention_element() -> Column:
    """A mention as the graph stores it: id, title, date as yyyy-MM-dd text, journal."""
    return F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("title").alias("title"),
        format_date("date").alias("date"),
        F.col("journal").alias("journal"),
    )


def mention_order(origins: tuple[str, ...] = ORIGIN_ORDER) -> Column:
    """Position key of a mention: origin as listed, then line_no."""
    rank = F.array_position(F.array(*[F.lit(o) for o in origins]), F.col("origin"))
    return F.struct(rank.alias("rank"), F.col("line_no").alias("line_no"))


def _ordered_list(source: str) -> Column:
    keyed = F.when(
        F.col("source") == source, F.struct(F.col("_ord").alias("o"), F.col("_el").alias("e"))
    )
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["e"])


def nest_graph(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per drug code: ``atccode, drug_line, pubmed, clinical_trials``.

    PubMed lists follow merge order, trial lists follow line_no; a code with no
    mention gets two empty lists.
    """
    lists = (
        mentions.select("atccode", "source", mention_order().alias("_ord"),
                        mention_element().alias("_el"))
        .groupBy("atccode")
        .agg(_ordered_list("pubmed").alias("pubmed"),
             _ordered_list("clinical_trials").alias("clinical_trials"))
    )
    empty = F.array().cast(MENTION_LIST)
    return drugs_eff.select("atccode", F.col("first_line").alias("drug_line")).join(
        lists, "atccode", "left"
    ).select(
        "atccode",
        "drug_line",
        F.coalesce("pubmed", empty).alias("pubmed"),
        F.coalesce("clinical_trials", empty).alias("clinical_trials"),
    )


def flatten_graph(graph: DataFrame) -> DataFrame:
    """One row per list element: ``atccode, source, pos, id, title, date, journal``.

    PubMed elements come before trials; a missing list counts as empty.
    """
    lists = [F.struct(F.lit(source).alias("source"), F.col(source).alias("items")) for source in ("pubmed", "clinical_trials")]
    # Both lists come from one pass over the graph, which may still have to be built.
    flat = graph.select("atccode", F.inline(F.array(*lists))).select(
        "atccode", "source", F.posexplode("items").alias("pos", "m"))
    return flat.select(
        "atccode", "source", F.col("pos").cast("int").alias("pos"),
        *[F.col("m")[f].alias(f) for f in ("id", "title", "date", "journal")],
    )


def mentions_of_graph(graph: DataFrame) -> DataFrame:
    """A stored graph as the flat mention table that the journal questions take.

    Places in a drug's lists stand in for the publications' own line numbers, which the
    graph does not hold, so the earliest mention stays the earliest.
    """
    return flatten_graph(graph).select(
        "atccode", "source", F.when(F.col("source") == "pubmed", "pubmed").otherwise("trials").alias("origin"),
        F.col("pos").cast("long").alias("line_no"), "id", "title", F.to_date("date", "yyyy-MM-dd").alias("date"), "journal")


def graph_json_lines(graph: DataFrame, keep: tuple[str, ...] = ("atccode",)) -> DataFrame:
    """Each graph row as one JSON object keyed by its drug code, beside the columns in ``keep``.

    Nulls are written, not omitted; non-ASCII characters are written as
    themselves.  Merging all lines gives one object keyed by code.
    """
    value = F.struct(F.col("pubmed"), F.col("clinical_trials"))
    line = F.to_json(F.create_map(F.col("atccode"), value), {"ignoreNullFields": "false"})
    return graph.select(*keep, line.alias("line"))


def parse_graph_json(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Graph JSON lines back into ``atccode, pubmed, clinical_trials`` rows."""
    parsed = lines.select(F.explode(F.from_json(F.col(line_col), GRAPH_JSON_SCHEMA)).alias("atccode", "v"))
    empty = F.array().cast(MENTION_LIST)
    return parsed.select(
        "atccode",
        F.coalesce(F.col("v.pubmed"), empty).alias("pubmed"),
        F.coalesce(F.col("v.clinical_trials"), empty).alias("clinical_trials"),
    )


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Mention records that two graphs hold a different number of times, with both counts.

    A record is a code, a source and a list element's fields; its place in the list does
    not matter.
    """
    record = ["atccode", "source", "id", "title", "date", "journal"]
    one, none = F.lit(1), F.lit(0)
    both = flatten_graph(old).select(*record, one.alias("old"), none.alias("new")).unionByName(
        flatten_graph(new).select(*record, none.alias("old"), one.alias("new")))
    return both.groupBy(*record).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies")).where(
        F.col("old_copies") != F.col("new_copies"))


def publication_links(mentions: DataFrame) -> DataFrame:
    """Each code and distinct publication it is linked to, with an id for the publication.

    Copies of a publication share its title and so its codes.  The earliest copy per code
    is therefore the earliest of all, and names the publication without a join.
    """
    earliest = F.min(F.struct(mention_order().alias("order"), "origin"))
    return mentions.groupBy("atccode", "source", "id", "title", "date", "journal").agg(earliest.alias("first")).select(
        "atccode", F.concat_ws(":", "first.origin", "first.order.line_no").alias("publication"), "title", "journal")


def graph_database_tables(drugs_eff: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """Nodes and relationships for loading the graph into a graph database, by kind.

    Every table has ``kind, id, target, label``: nodes have no target, relationships no
    label, and both ends of a relationship are nodes.
    """
    none = F.lit(None).cast("string")
    publications = links.select("publication", "title", "journal").distinct()
    columns = {
        "drug": (drugs_eff, "atccode", F.lit(""), F.col("drug")),
        "publication": (publications, "publication", F.lit(""), F.col("title")),
        "journal": (links.select("journal").distinct(), "journal", F.lit(""), F.col("journal")),
        "mentioned_in": (links, "atccode", F.col("publication"), none),
        "published_in": (publications, "publication", F.col("journal"), none),
    }
    return {
        kind: rows.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), target.alias("target"), label.alias("label"))
        for kind, (rows, key, target, label) in columns.items()
    }
