"""Linking drugs to the publications whose titles name them.

The mention join is a theta join: a title matches a drug when it contains the
drug's name, ignoring case.  Two physical plans give the same rows:

* ``broadcast``: the drug dictionary, after a size check, is broadcast and
  every title is tested against every name (a broadcast nested-loop join).
  Right for a few names.
* ``qgram``: an exact equi-join for dictionaries of any size.  A name can stand
  in a title only where its beginning stands, so only the few places where some
  name begins are looked at further.  Work per title hardly depends on the number
  of names.  Within a size check the names are broadcast, found by hashes of the
  title's bytes (see :mod:`medgraph.operators.name_search`) and compared, and titles
  never move.  Beyond it, the title's character grams are joined to the names'
  first ``gram`` characters, and then text of each length that such names have.

Regular-expression names use the same plans: the blocking key is the name's
leading literal text, and names without one are tested by broadcast, in as
many parts as the size limit asks for.  Patterns match ignoring Unicode letter case, and '.'
matches any character, line breaks included.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.functions.text import is_blank
from medgraph.operators.name_search import names_within, with_hash

MENTION_COLUMNS = ["atccode", "source", "origin", "line_no", "id", "title", "date", "journal"]

# Up to this many usable names, testing every title against each takes less time than grams.
BROADCAST_NAME_LIMIT = 50
# Patterns without literal text to look for are tried on every title, this many at a time.
UNKEYED_PATTERN_LIMIT = 5000
# Length of the character grams used to block the join for larger dictionaries.
GRAM_LENGTH = 5
# Up to this many names or name keys are broadcast to every task.
KEY_FILTER_LIMIT = 1_000_000

_REGEX_META = r"\\.\[\]{}()*+?^$|"


def effective_drugs(drugs: DataFrame) -> DataFrame:
    """One row per drug code: the name on its highest line wins, first line is kept.

    Partial aggregation runs before the shuffle, so a code repeated many times
    costs no more than one row per partition.
    """
    return drugs.groupBy("atccode").agg(
        F.max_by("drug", "line_no").alias("drug"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("lines"),
    )


def publications(pubmed: DataFrame, trials: DataFrame) -> DataFrame:
    """Cleaned PubMed rows and cleaned trials as one table with a ``source`` tag."""
    cols = ["origin", "line_no", "id", "title", "date", "journal"]
    return pubmed.select(F.lit("pubmed").alias("source"), *cols).unionByName(
        trials.select(F.lit("clinical_trials").alias("source"), *cols)
    )


def _regex_valid(pattern: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def _regex_prefix(pattern: Column) -> Column:
    """The literal text every match of ``pattern`` must start with ('' when unknown)."""
    run = F.regexp_extract(pattern, f"^[^{_REGEX_META}]*", 0)
    after = F.substring(pattern, F.length(run) + 1, 1)
    optional_last = after.isin("?", "*", "{")
    prefix = F.when(optional_last, F.substring(run, F.lit(1), F.length(run) - 1)).otherwise(run)
    return F.when(F.instr(pattern, "|") > 0, F.lit("")).otherwise(prefix)


def usable_names(drugs_eff: DataFrame, match: str = "literal") -> DataFrame:
    """Names that can match: not null, not blank and, for regexes, valid patterns.

    Returns ``atccode, drug, name_lc, prefix_lc``; ``prefix_lc`` is the text every
    match must contain (the whole name for literal matching).
    """
    names = drugs_eff.where(~is_blank("drug")).select("atccode", "drug")
    if match == "regex":
        names = names.where(_regex_valid(F.col("drug")))
        return names.select(
            "atccode", "drug", lower_characters("drug").alias("name_lc"),
            folded_characters(_regex_prefix(F.col("drug"))).alias("prefix_lc"),
        )
    if match != "literal":
        raise ValueError(f"unknown match mode {match!r}")
    return names.select(
        "atccode", "drug", lower_characters("drug").alias("name_lc"), lower_characters("drug").alias("prefix_lc")
    )


def lower_characters(text: str | Column) -> Column:
    """Lower-case each character on its own.

    Whole-text lower-casing makes exceptions for a capital sigma at a word's end and
    for a dotted capital I, which would hide names inside longer words.
    """
    return F.lower(F.translate(text, "Σİ", "σi"))


def folded_characters(text: str | Column) -> Column:
    """Each character in the one form that case-insensitive patterns compare.

    To them characters are equal when their capitals are, so a sigma at a word's end
    equals any other sigma.
    """
    return lower_characters(F.upper(F.translate(text, "ẞ", "ß")))


def _matches(match: str) -> Column:
    if match == "regex":
        # The literal prefix is tested first, so the pattern is compiled and run
        # only for titles that can match.
        pattern = F.concat(F.lit("(?ius)"), F.col("drug"))
        return F.contains(F.col("title_lc"), F.col("prefix_lc")) & F.regexp_like(F.col("title"), pattern)
    return F.contains(F.col("title_lc"), F.col("name_lc"))


def is_bounded(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def _broadcast_join(pubs: DataFrame, names: DataFrame, match: str) -> DataFrame:
    return pubs.join(F.broadcast(names), _matches(match), "inner")


def _title_grams(pubs: DataFrame, lengths: list[int]) -> DataFrame:
    """Each publication with every ``gram`` of its title, of the listed lengths, and its place ``at`` from 0."""
    # One pass over the title per length; cutting each gram out by its place would count characters anew.
    grams = [F.regexp_extract_all("title_lc", F.lit(f"(?s)(?=(.{{{n}}})).")) for n in lengths]
    listed = pubs.select("*", F.explode(F.array(*grams)).alias("grams"))
    return listed.select(*pubs.columns, F.posexplode("grams").alias("at", "gram"))


def _named_in_titles(pubs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Publications with each of the names, few enough to broadcast, that their titles hold."""
    named = pubs.withColumn("name_hash", F.explode(names_within(keyed, "prefix_lc", F.col("title_lc"))))
    return named.join(F.broadcast(with_hash(keyed, "prefix_lc", "name_hash")), "name_hash").where(
        F.contains("title_lc", "prefix_lc"))


def _grams_in_titles(pubs: DataFrame, keyed: DataFrame, gram: int) -> DataFrame:
    """The same for any number of names, through a join that moves pieces of the titles."""
    keyed = keyed.withColumns({"gram": F.substring("prefix_lc", 1, gram), "size": F.length("prefix_lc")})
    lengths = keyed.agg(F.collect_set(F.length("gram"))).first()[0]
    beginnings = keyed.groupBy("gram").agg(F.collect_set("size").alias("sizes"))
    begun = _title_grams(pubs, sorted({gram, *lengths})).join(beginnings, "gram").select(
        *pubs.columns, "at", F.explode("sizes").alias("cut"))
    written = F.substring(F.col("title_lc"), F.col("at") + 1, F.col("cut"))
    # A title that repeats a name is taken at the first place only.
    return begun.join(keyed.drop("gram"), (F.col("cut") == F.col("size")) & (written == F.col("prefix_lc"))).where(
        F.position("prefix_lc", "title_lc") == F.col("at") + 1)


def _qgram_join(pubs: DataFrame, names: DataFrame, match: str, gram: int) -> DataFrame:
    keyed = names.where(F.length("prefix_lc") > 0)
    if is_bounded(keyed, KEY_FILTER_LIMIT):
        found = _named_in_titles(pubs, keyed)
    else:
        found = _grams_in_titles(pubs, keyed, gram)
    if match != "regex":
        return found
    found = found.where(_matches(match))
    unkeyed = names.where(F.length("prefix_lc") == 0)
    # These have to be tried on every title; each part of them is small enough to broadcast.
    parts = -(-unkeyed.count() // UNKEYED_PATTERN_LIMIT)
    for part in range(parts):
        some = unkeyed.where(F.pmod(F.hash("atccode"), F.lit(parts)) == part)
        found = found.unionByName(_broadcast_join(pubs, some, match), allowMissingColumns=True)
    return found


def find_mentions(
    drugs_eff: DataFrame,
    pubs: DataFrame,
    match: str = "literal",
    method: str = "auto",
    broadcast_limit: int = BROADCAST_NAME_LIMIT,
    gram: int = GRAM_LENGTH,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per (drug code, publication row) whose title names the drug.

    ``drugs_eff`` holds one name per code (see :func:`effective_drugs`);
    ``pubs`` holds cleaned publications with ``source``.  ``method`` is
    ``auto`` (broadcast within ``broadcast_limit`` names, q-grams beyond),
    ``broadcast`` or ``qgram``.  The publications may be a stream, the dictionary
    must be static.  ``extra`` names further columns of the publications, or ``drug``,
    to carry along.
    """
    names = usable_names(drugs_eff, match)
    prepared = pubs.where(F.col("title").isNotNull()).withColumn(
        "title_lc", folded_characters("title") if match == "regex" else lower_characters("title"))
    if method == "auto":
        method = "broadcast" if is_bounded(names, broadcast_limit) else "qgram"
    if method == "broadcast":
        found = _broadcast_join(prepared, names, match)
    elif method == "qgram":
        found = _qgram_join(prepared, names, match, gram)
    else:
        raise ValueError(f"unknown join method {method!r}")
    return found.select(*MENTION_COLUMNS, *extra)


def _places(titles: pa.Array, names: pa.Array) -> pa.Array:
    """Numbers of the characters, from 1, where each title has the name beside it."""
    out = []
    for title, name in zip(titles.to_pylist(), names.to_pylist(), strict=True):
        title, name = title.decode("utf-8", "replace"), name.decode("utf-8", "replace")
        found, at = [], title.find(name)
        while at >= 0:
            found.append(at + 1)
            at = title.find(name, at + 1)
        out.append(found)
    return pa.array(out, pa.list_(pa.int32()))


def title_positions(drugs_eff: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every place where a mention's title names the drug, overlapping ones included.

    ``start`` counts characters from 0 and ``matched`` is the title's own text there.
    ``inside_word`` tells matches that begin or end in the middle of a word.
    """
    names = drugs_eff.select("atccode", lower_characters("drug").alias("name"))
    title, name = lower_characters("title"), F.col("name")
    size = F.length("name")
    starts = F.arrow_udf(_places, "array<int>")(F.col("title_lc").cast("binary"), name.cast("binary"))
    placed = mentions.join(names, "atccode").withColumn("title_lc", title).select(
        "atccode", "origin", "line_no", "title", size.alias("size"), F.explode(starts).alias("at"))

    def within_word(first: Column) -> Column:
        return F.substring(F.col("title"), first, F.lit(2)).rlike(r"^[\p{L}\p{Nd}]{2}$")

    cut_before = (F.col("at") > 1) & within_word(F.col("at") - 1)
    return placed.select(
        "atccode", "origin", "line_no", (F.col("at") - 1).alias("start"),
        F.substring(F.col("title"), F.col("at"), F.col("size")).alias("matched"),
        (cut_before | within_word(F.col("at") + F.col("size") - 1)).alias("inside_word"))


def name_overlaps(drugs_eff: DataFrame, method: str = "auto") -> DataFrame:
    """Pairs of codes whose name contains another code's name, ignoring case.

    The dictionary is matched against itself with the mention join, so large
    dictionaries use the same q-gram plan.  The shorter drug co-occurs with
    the longer one wherever the longer is mentioned.
    """
    as_titles = drugs_eff.where(~is_blank("drug")).select(
        F.lit("drugs").alias("source"), F.lit("drugs").alias("origin"),
        F.col("first_line").alias("line_no"), F.col("atccode").alias("id"),
        F.col("drug").alias("title"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("journal"),
    )
    found = find_mentions(drugs_eff, as_titles, method=method)
    return found.where(F.col("atccode") != F.col("id")).select(
        F.col("atccode").alias("contained_atccode"),
        F.col("id").alias("containing_atccode"),
        F.col("title").alias("containing_drug"),
    )
