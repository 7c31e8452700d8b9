"""Questions on the mention graph, asked of the flat mention table.

Every function takes the flat ``mentions`` table (one row per drug code and
publication row) rather than the nested graph, so work is spread by key and a
popular drug never has to fit in one row.  Pairs of drugs are built only from
de-duplicated (drug, journal) edges, never from raw mention rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.functions.dates import format_date
from medgraph.operators.graph import ORIGIN_ORDER


def _source_is(source: str) -> Column:
    return F.col("source") == F.lit(source)


def drugs_without_mentions(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """Codes no publication title mentions, with their effective name and first line."""
    return drugs_eff.join(mentions.select("atccode").distinct(), "atccode", "left_anti").select(
        "atccode", "drug", "first_line"
    )


def journal_count_per_drug(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """Distinct journals per code over both sources; codes with no mention get 0."""
    counts = mentions.groupBy("atccode").agg(F.count_distinct("journal").alias("journal_count"))
    return drugs_eff.select("atccode").join(counts, "atccode", "left").select(
        "atccode", F.coalesce("journal_count", F.lit(0)).cast("bigint").alias("journal_count")
    )


def list_position() -> Column:
    """Position of a mention in its drug's list: PubMed before trials, then merge order."""
    origin_rank = F.array_position(F.array(*[F.lit(o) for o in ORIGIN_ORDER]), F.col("origin"))
    return F.struct(
        F.when(_source_is("pubmed"), 0).otherwise(1).alias("s"),
        origin_rank.alias("o"),
        F.col("line_no").alias("l"),
    )


def most_repeated_mention(mentions: DataFrame) -> DataFrame:
    """Per code, the mention record occurring most often; the earliest wins ties.

    Records are counted per (code, record) first, so only one row per distinct
    record reaches the per-code choice.
    """
    records = mentions.select(
        "atccode", "id", "title", format_date("date").alias("date"), "journal",
        list_position().alias("pos"),
    )
    counted = records.groupBy("atccode", "id", "title", "date", "journal").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("first_pos")
    )
    best = counted.groupBy("atccode").agg(
        F.min_by(
            F.struct("id", "title", "date", "journal", "occurrences"),
            F.struct((-F.col("occurrences")).alias("n"), F.col("first_pos").alias("p")),
        ).alias("r")
    )
    return best.select("atccode", "r.id", "r.title", "r.date", "r.journal", "r.occurrences")


def journal_of_widest_drug(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """A journal of the first drug (by first line) that appears in the most journals.

    One row ``journal, atccode, width``; no row when nothing is mentioned.
    """
    widths = journal_count_per_drug(drugs_eff, mentions).join(
        drugs_eff.select("atccode", "first_line"), "atccode"
    )
    widest = (
        widths.where(F.col("journal_count") > 0)
        .orderBy(F.desc("journal_count"), F.asc("first_line"))
        .limit(1)
    )
    own = mentions.join(F.broadcast(widest.select("atccode")), "atccode", "left_semi")
    return widest.join(most_repeated_mention(own), "atccode").select(
        "journal", "atccode", F.col("journal_count").alias("width")
    )


def top_journals(mentions: DataFrame) -> DataFrame:
    """Journals mentioning the largest number of distinct drugs, all ties kept."""
    counts = mentions.groupBy("journal").agg(F.count_distinct("atccode").alias("drug_count"))
    best = counts.agg(F.max("drug_count").alias("drug_count"))
    return counts.join(F.broadcast(best), "drug_count").select("journal", "drug_count")


def drug_pubmed_journals(mentions: DataFrame) -> DataFrame:
    """Distinct (code, journal) edges of PubMed mentions, with the article count."""
    return (
        mentions.where(_source_is("pubmed"))
        .groupBy("atccode", "journal")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def trial_journals(mentions: DataFrame) -> DataFrame:
    """Journals named by at least one clinical-trial mention."""
    return mentions.where(_source_is("clinical_trials")).select("journal").distinct()


def linking_edges(edges: DataFrame, excluded_journals: DataFrame | None = None) -> DataFrame:
    """(code, journal) edges that may link drugs, without excluded journals."""
    out = edges.select("atccode", "journal")
    if excluded_journals is not None:
        out = out.join(excluded_journals, "journal", "left_anti")
    return out


def related_drugs_for_target(
    edges: DataFrame, targets: DataFrame, excluded_journals: DataFrame | None = None
) -> DataFrame:
    """Codes sharing a linking journal with the target code(s) in ``targets.target``.

    A semi-join: only the target's journals travel, not pairs of drugs.
    """
    links = linking_edges(edges, excluded_journals)
    target_journals = links.join(
        targets.select(F.col("target").alias("atccode")).distinct(), "atccode"
    ).select("journal").distinct()
    return (
        links.join(target_journals, "journal", "left_semi")
        .join(targets.select(F.col("target").alias("atccode")), "atccode", "left_anti")
        .select("atccode")
        .distinct()
    )


def _journal_pairs(links: DataFrame, block_drugs: int = 500) -> DataFrame:
    """Pairs a < b of codes linked to the same journal, one row per pair and journal.

    Where links carry ``articles``, a pair has both counts, as ``articles_a`` and ``articles_b``.

    A journal naming many drugs is cut into blocks of about ``block_drugs``, and every
    two blocks meet under a key of their own, so its pairs spread over many tasks.
    """
    sizes = links.groupBy("journal").agg(F.ceil(F.count(F.lit(1)) / block_drugs).cast("int").alias("blocks"))
    dealt = links.join(sizes, "journal").withColumn("own", F.pmod(F.hash("atccode"), "blocks"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    counts = [c for c in ("articles",) if c in links.columns]
    a = dealt.select(F.col("atccode").alias("a"), "journal", F.col("own").alias("left"), each.alias("right"),
                     *[F.col(c).alias(f"{c}_a") for c in counts])
    b = dealt.select(F.col("atccode").alias("b"), "journal", each.alias("left"), F.col("own").alias("right"),
                     *[F.col(c).alias(f"{c}_b") for c in counts])
    return a.join(b, ["journal", "left", "right"]).where(F.col("a") < F.col("b"))


def related_drug_pairs(edges: DataFrame, excluded_journals: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of different codes sharing at least one linking journal."""
    pairs = _journal_pairs(linking_edges(edges, excluded_journals))
    once = pairs.select("a", "b").distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return once.select(both.alias("pair")).select(
        F.col("pair.a").alias("atccode"), F.col("pair.b").alias("related_atccode"))


def shared_journal_counts(edges: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) with the number of PubMed journals they share."""
    pairs = _journal_pairs(linking_edges(edges).distinct())
    return pairs.groupBy(
        F.col("a").alias("atccode_a"), F.col("b").alias("atccode_b")
    ).agg(F.count(F.lit(1)).alias("shared"))


def closest_drugs(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per code, the ``k`` codes whose PubMed journals resemble its own most.

    Similarity is the cosine of the article counts per journal, to six decimals; ties go
    by code.  Codes that share no journal with another are absent.
    """
    shared = _journal_pairs(edges.select("atccode", "journal", "articles")).groupBy("a", "b").agg(
        F.sum(F.col("articles_a") * F.col("articles_b")).alias("dot"))
    length = edges.groupBy("atccode").agg(F.sqrt(F.sum(F.col("articles") * F.col("articles"))).alias("length"))
    scored = (
        shared.join(length.select(F.col("atccode").alias("a"), F.col("length").alias("length_a")), "a")
        .join(length.select(F.col("atccode").alias("b"), F.col("length").alias("length_b")), "b")
        .withColumn("similarity", F.round(F.col("dot") / (F.col("length_a") * F.col("length_b")), 6))
    )
    both = scored.select(F.col("a").alias("atccode"), F.col("b").alias("related_atccode"), "similarity").unionByName(
        scored.select(F.col("b").alias("atccode"), F.col("a").alias("related_atccode"), "similarity"))
    order = Window.partitionBy("atccode").orderBy(F.desc("similarity"), "related_atccode")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "atccode", "rank", "related_atccode", "similarity")


def answers(drugs_eff: DataFrame, mentions: DataFrame, target: str | None) -> DataFrame:
    """Top journals and drugs related to ``target`` as ``question, answer`` rows."""
    targets = mentions.sparkSession.range(1).select(F.lit(target).cast("string").alias("target"))
    asked = {
        "widest_drug_journal": journal_of_widest_drug(drugs_eff, mentions).select("journal"),
        "top_journal": top_journals(mentions).select("journal"),
        "related_drug": related_drugs_for_target(drug_pubmed_journals(mentions), targets),
    }
    parts = [found.toDF("answer").select(F.lit(question).alias("question"), "answer") for question, found in asked.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drug_clusters(edges: DataFrame) -> DataFrame:
    """Connected components of drugs linked through shared journals.

    Min-label propagation on the bipartite drug-journal graph: each journal
    takes the smallest label of its drugs, each drug the smallest label of its
    journals and then the label of that label (pointer jumping, so long chains
    of drugs settle in a logarithmic number of rounds), until no label
    changes.  Labels only decrease and always name a drug of the same
    component.  The edge list and each round's labels
    are checkpointed in the session's checkpoint folder, so a round reads the
    previous round's labels instead of recomputing the whole history, and a
    lost executor costs one round at most.
    """
    links = linking_edges(edges).distinct().checkpoint(eager=True)
    labels = links.select("atccode").distinct().withColumn("label", F.col("atccode"))
    labels = labels.checkpoint(eager=True)
    while True:
        journal_label = links.join(labels, "atccode").groupBy("journal").agg(
            F.min("label").alias("jlabel")
        )
        spread = links.join(journal_label, "journal").groupBy("atccode").agg(
            F.min("jlabel").alias("label")
        )
        parent = spread.select(F.col("atccode").alias("label"), F.col("label").alias("parent_label"))
        new_labels = (
            spread.join(parent, "label", "left")
            .select("atccode", F.least("label", F.coalesce("parent_label", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), "atccode")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "atccode", F.col("label").alias("cluster"), "size"
    )


def drug_mention_summary(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per code: mentions by source, distinct journals and the span of mention dates."""
    stats = mentions.groupBy("atccode").agg(
        F.count_if(_source_is("pubmed")).alias("pubmed_mentions"),
        F.count_if(_source_is("clinical_trials")).alias("trial_mentions"),
        F.count_distinct("journal").alias("journals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    zero = F.lit(0).cast("bigint")
    return drugs_eff.select("atccode", "drug").join(stats, "atccode", "left").select(
        "atccode", "drug",
        F.coalesce("pubmed_mentions", zero).alias("pubmed_mentions"),
        F.coalesce("trial_mentions", zero).alias("trial_mentions"),
        F.coalesce("journals", zero).alias("journals"),
        "first_date", "last_date",
    )


def journal_drug_counts(mentions: DataFrame) -> DataFrame:
    """Per journal: distinct drugs, mentions by source and distinct publication rows."""
    return mentions.groupBy("journal").agg(
        F.count_distinct("atccode").alias("drugs"),
        F.count_if(_source_is("pubmed")).alias("pubmed_mentions"),
        F.count_if(_source_is("clinical_trials")).alias("trial_mentions"),
        F.count_distinct(F.struct("origin", "line_no")).alias("publications"),
    )


def drug_monthly_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions per code, source and calendar month (first day), dated mentions only."""
    return (
        mentions.where(F.col("date").isNotNull())
        .groupBy("atccode", "source", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def drug_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Unordered pairs of codes matched by the same publication row, with counts.

    The self-join is on the publication key, whose group size is the number of
    drugs one title names.
    """
    m = mentions.select("atccode", "source", "origin", "line_no")
    a = m.select(F.col("atccode").alias("atccode_a"), "source", "origin", "line_no")
    b = m.select(F.col("atccode").alias("atccode_b"), "origin", "line_no")
    pairs = a.join(b, ["origin", "line_no"]).where(F.col("atccode_a") < F.col("atccode_b"))
    return pairs.groupBy("atccode_a", "atccode_b").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_if(_source_is("pubmed")).alias("pubmed"),
    )


def approx_distinct_drugs_per_journal(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per journal: exact mention count and a HyperLogLog++ estimate of distinct drugs."""
    return mentions.groupBy("journal").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("atccode", rsd).alias("drugs"),
    )
