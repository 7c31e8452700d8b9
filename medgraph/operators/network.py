"""Questions on the network that drugs and journals form: communities, importance, chains.

All three repeat a step until nothing changes.  Every step starts from the one before as
a checkpoint in the session's checkpoint folder, so a lost executor costs one step, and
sends sums and minima through the shuffle, never the pairs of drugs that share a journal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.operators.merge import numbered
from medgraph.session import checkpoint_root, work_dir

# A drug changes its community only for a gain in quality above this.
LEAST_GAIN = 5e-6
# Share of a node's importance that its neighbours decide; every node has the rest in equal parts.
DAMPING = 0.85


def _kept(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# --- communities -----------------------------------------------------------------

def drug_communities(edges: DataFrame) -> DataFrame:
    """Communities of drugs written about in the same journals: ``atccode, community, size``.

    ``edges`` are distinct (code, journal) rows with their ``articles``.  Two drugs weigh the
    sum over shared journals of the product of their articles over the journal's own.
    Starting from each drug's main journal, drugs move to the community that raises the
    partition's modularity most, until no single move raises it noticeably.  Codes
    without a journal in common with another stay where their main journal puts them,
    and if no two codes share a journal, every code is alone.

    A drug's weight towards a community is read from the community's articles per
    journal, so drugs are never paired.
    """
    in_journal = edges.groupBy("journal").agg(F.sum("articles").alias("all_articles"))
    links = _kept(edges.join(in_journal, "journal").select(
        "atccode", "journal", F.col("articles").cast("double").alias("articles"),
        (F.col("articles") / F.col("all_articles")).alias("share")))
    strengths = _kept(links.groupBy("atccode").agg(
        F.sum(F.col("articles") - F.col("articles") * F.col("share")).alias("strength"),
        F.min_by("journal", F.struct(-F.col("articles"), "journal")).alias("community")))
    total = strengths.agg(F.sum("strength")).first()[0]
    if not total:
        communities = strengths.select("atccode", F.col("atccode").alias("community"))
    else:
        communities = _improved(links, strengths, total)
    sizes = communities.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    numbers = numbered(sizes, ["community"], work_dir(edges.sparkSession, "communities"), "number")
    return communities.join(numbers, "community").select("atccode", F.col("number").alias("community"), "size")


def _improved(links: DataFrame, drugs: DataFrame, total: float) -> DataFrame:
    """Move drugs between communities until no move gains more than ``LEAST_GAIN``."""
    state = _kept(_best_moves(links, drugs, total))
    quality, open_moves = _quality(state)
    step = 0
    while open_moves:
        step += 1
        # Half of the drugs try their best move at once.  Should they get in each other's
        # way, only moves that share no community are made, whose gains add up exactly.
        half = (F.col("gain") > LEAST_GAIN) & (F.pmod(F.xxhash64("atccode", F.lit(step)), F.lit(2)) == 0)
        tried = _kept(_best_moves(links, _moved(state, half, step), total))
        better, left = _quality(tried)
        if better <= quality + LEAST_GAIN:
            tried = _kept(_best_moves(links, _moved(_undisputed(state), F.col("undisputed"), step), total))
            better, left = _quality(tried)
        state, quality, open_moves = tried, better, left
    return state.select("atccode", "community")


def _best_moves(links: DataFrame, drugs: DataFrame, total: float) -> DataFrame:
    """Per drug its community, what it adds there, and its best move with the gain in modularity.

    ``target`` is null where the best move is to a community of its own.
    """
    placed = links.join(drugs, "atccode")
    held = placed.groupBy("journal", "community").agg(F.sum("articles").alias("held"))
    own = F.col("community") == F.col("target")
    towards = placed.join(held.withColumnRenamed("community", "target"), "journal").groupBy(
        "atccode", "strength", "community", "target").agg(
        F.sum(F.col("share") * (F.col("held") - F.when(own, F.col("articles")).otherwise(0.0))).alias("weight"))
    sums = drugs.groupBy(F.col("community").alias("target")).agg(F.sum("strength").alias("held_strength"))
    # What a drug adds to a community it is in; a community of its own adds nothing.
    score = F.col("weight") / total - F.col("strength") * F.col("held_strength") / total**2
    scored = towards.join(sums, "target").groupBy("atccode", "strength", "community").agg(
        F.max(F.when(own, score)).alias("here"),
        F.max(F.when(~own, F.struct(score.alias("score"), "target"))).alias("there"))
    alone = F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("target"))
    return scored.withColumn("best", F.array_max(F.array("there", alone))).select(
        "atccode", "strength", "community", "here", "best.target",
        (2 * (F.col("best.score") - F.col("here") - (F.col("strength") / total) ** 2)).alias("gain"))


def _quality(state: DataFrame) -> tuple[float, int]:
    """Modularity of the partition, and how many drugs would still gain by a move."""
    row = state.agg(F.sum("here"), F.count_if(F.col("gain") > LEAST_GAIN)).first()
    return row[0], row[1]


def _moved(state: DataFrame, chosen: Column, step: int) -> DataFrame:
    own = F.concat(F.lit(f"alone since {step}: "), "atccode")
    return state.select("atccode", "strength",
                        F.when(chosen, F.coalesce("target", own)).otherwise(F.col("community")).alias("community"))


def _undisputed(state: DataFrame) -> DataFrame:
    """Mark the moves that gain most in both communities they touch."""
    move = F.struct("gain", "atccode")
    wanted = state.where(F.col("gain") > LEAST_GAIN)
    touched = wanted.select(move.alias("move"), F.explode(F.array_compact(F.array("community", "target"))).alias("touched"))
    best = touched.groupBy("touched").agg(F.max("move").alias("move"))
    beaten = touched.join(best.withColumnRenamed("move", "best"), "touched").where("move < best").select(
        F.col("move.atccode").alias("atccode")).distinct().withColumn("beaten", F.lit(True))
    return state.join(beaten, "atccode", "left").withColumn(
        "undisputed", (F.col("gain") > LEAST_GAIN) & F.col("beaten").isNull())


# --- importance --------------------------------------------------------------------

def journal_importance(mentions: DataFrame, error: float = 0.0005) -> DataFrame:
    """Importance of every journal that mentions a drug: ``journal, importance``.

    Drugs and journals hand their importance on to each other in proportion to the mentions
    they share, so a journal counts for more when its drugs appear in other important
    journals.  The values of all drugs and journals add up to 1.  Journals start with
    their share of the mentions, close to the solution, and steps are repeated until no
    value can be off by more than the relative ``error``.
    """
    counts = mentions.groupBy("atccode", "journal").agg(F.count(F.lit(1)).alias("n"))
    of_drug = counts.groupBy("atccode").agg(F.sum("n").alias("drug_mentions"))
    of_journal = counts.groupBy("journal").agg(F.sum("n").alias("journal_mentions"))
    links = _kept(counts.join(of_drug, "atccode").join(of_journal, "journal").select(
        "atccode", "journal", (F.col("n") / F.col("drug_mentions")).alias("to_journal"),
        (F.col("n") / F.col("journal_mentions")).alias("to_drug"), "n"))
    values = links.groupBy("journal").agg(F.sum("n").alias("n"))
    size = links.agg(F.count_distinct("atccode") + F.count_distinct("journal"), F.sum("n")).first()
    values = _kept(values.select("journal", (F.col("n") / (2 * (size[1] or 1))).alias("importance")))
    if not size[0]:
        return values

    def received(part: str) -> Column:
        return F.lit((1 - DAMPING) / size[0]) + DAMPING * F.sum(F.col("importance") * F.col(part))

    while True:
        drugs = links.join(values, "journal").groupBy("atccode").agg(received("to_drug").alias("importance"))
        journals = links.join(drugs, "atccode").groupBy("journal").agg(received("to_journal").alias("importance"))
        stepped = _kept(journals.join(values.select("journal", F.col("importance").alias("before")), "journal"))
        moved, least = stepped.agg(F.sum(F.abs(F.col("importance") - F.col("before"))), F.min("importance")).first()
        values = stepped.select("journal", "importance")
        # A step over drugs and back shrinks what is still missing by DAMPING squared at least.
        if moved * DAMPING**2 / (1 - DAMPING**2) <= error * least:
            return values


# --- chains ------------------------------------------------------------------------

def drug_chains(pairs: DataFrame, mention_counts: DataFrame) -> DataFrame:
    """Shortest chains from the least mentioned linked drug to all others it reaches.

    ``pairs`` are codes named together (``atccode_a, atccode_b``) and ``mention_counts``
    the ``mentions`` per ``atccode``.  Returns ``atccode, steps, previous``: following
    ``previous`` leads back to the start.  Of several equally short ways the first code in
    character order is taken.  Each step looks at the drugs just reached only.
    """
    links = _kept(pairs.select(F.col("atccode_a").alias("atccode"), F.col("atccode_b").alias("next")).unionByName(
        pairs.select(F.col("atccode_b").alias("atccode"), F.col("atccode_a").alias("next"))).distinct())
    start = mention_counts.join(links, "atccode", "left_semi").orderBy("mentions", "atccode").limit(1)
    levels = [_kept(start.select("atccode", F.lit(0).alias("steps"), F.lit(None).cast("string").alias("previous")))]
    while levels[-1].limit(1).count():
        reached = levels[-1].join(links, "atccode").groupBy(F.col("next").alias("reached")).agg(
            F.min("atccode").alias("previous"))
        # A neighbour of the last level is in it, just before it, or new.
        for level in levels[-2:]:
            reached = reached.join(level.select(F.col("atccode").alias("reached")), "reached", "left_anti")
        levels.append(_kept(reached.select(
            F.col("reached").alias("atccode"), F.lit(len(levels)).alias("steps"), "previous")))
    found = levels[0].where("steps > 0")
    for level in levels[1:]:
        found = found.unionByName(level)
    return found
