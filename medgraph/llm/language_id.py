"""Language of texts by fusing what the text, its markup and its address say.

Four pieces of evidence are multiplied as in Bayes' rule: how likely the text's
letter triples are in each language; the language the markup declares; the country
suffix of the address; and how often the host publishes in each language.  Host
habits are grouped sums of the other evidence, smoothed towards the host's suffix
and that towards the whole collection, so a host with two pages says little and one
with millions says much.  A page never counts towards its own host's habits.
"""

from __future__ import annotations

import html
import math
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import stored, with_row_key

TRAINING_DOCUMENTS = 2_000
UNKNOWN = "und"
# Stands for all languages that a model was not trained on, and for unreadable text.
OTHER = "other"
# How much less likely, as a logarithm, letter triples are in other texts than in the least
# typical ones of the trained languages.
OTHER_MARGIN = 3.0
# Neighbouring letter triples overlap, so each counts as a fraction of an independent one.
TEXT_WEIGHT = 0.2
# Chance that a declaration, or a country suffix, names the true language.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
# Pages that a suffix's or the collection's habits weigh in a host's.
SMOOTHING = 10.0
# Main language of country suffixes.
SUFFIX_LANGUAGE = {
    "at": "de", "de": "de", "li": "de",
    "fr": "fr",
    "ar": "es", "cl": "es", "co": "es", "es": "es", "mx": "es", "pe": "es",
    "au": "en", "ie": "en", "nz": "en", "uk": "en", "us": "en",
    "br": "pt", "pt": "pt", "it": "it", "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "cn": "zh",
}
_BINS = 1 << 16
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# What a tag's beginning tells about its end: scripts, styles and comments end in their own way.
_TAG = re.compile(r"<(?:(script|style)\b|(!--))?", re.IGNORECASE)
_ENDS = {"script": re.compile(r"</script\s*>", re.IGNORECASE), "style": re.compile(r"</style\s*>", re.IGNORECASE),
         "!--": re.compile("-->"), "": re.compile(">")}
_DECLARED = r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b"


def visible_text(markup: str | None) -> str:
    """Text of a page without tags, scripts, styles and comments.

    Goes from tag to tag; an end that is missing once is not looked for again, so broken
    pages take no longer than sound ones.
    """
    page, parts, at, missing = markup or "", [], 0, set()
    for tag in iter(lambda: _TAG.search(page, at), None):
        parts.append(page[at:tag.start()])
        for kind in ((tag[1] or tag[2] or "").lower(), ""):
            end = None if kind in missing else _ENDS[kind].search(page, tag.end())
            if end:
                break
            missing.add(kind)
        parts.append(" " if end else "<")
        at = end.end() if end else tag.start() + 1
    return html.unescape("".join([*parts, page[at:]]))


def letter_triples(text: str | None) -> np.ndarray:
    """Bin of every run of three bytes around a letter; other characters count as spaces."""
    data = f" {text or ''} ".encode("utf-8", "replace").translate(_LETTERS)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    middle = codes[1:-1]
    bins = (codes[:-2] * 961 + middle * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(16)
    return bins[middle != 32]


class TripleModel:
    """Log-probabilities of letter triples per language, and ``other``, that of any triple elsewhere."""

    other = -math.inf

    def __init__(self, texts: list[str | None], languages: list[str]):
        self.languages = sorted(set(languages)) or [UNKNOWN]
        counts = np.full((_BINS, len(self.languages)), 0.1)
        for text, language in zip(texts, languages, strict=True):
            counts[:, self.languages.index(language)] += np.bincount(letter_triples(text), minlength=_BINS)
        self.table = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    def calibrate(self, texts: list[str | None], languages: list[str]) -> None:
        """Set ``other`` so that texts in the trained languages stay clear of it.

        Each half of the texts is judged by a model of the other half.  The language that
        is recognised worst sets the level, so one with few texts lets more foreign ones pass.
        """
        levels: dict[str, list[float]] = {}
        for k in range(2):
            half = TripleModel(texts[1 - k::2], languages[1 - k::2])
            for text, language in zip(texts[k::2], languages[k::2], strict=True):
                bins = letter_triples(text)
                if len(bins) and language in half.languages:
                    levels.setdefault(language, []).append(half._sums(bins).max() / len(bins))
        if levels:
            self.other = float(min(np.quantile(v, 0.05, method="higher") for v in levels.values())) - OTHER_MARGIN

    def _sums(self, bins: np.ndarray) -> np.ndarray:
        return sum(self.table[bins[a:a + 65536]].sum(axis=0, dtype=np.float64) for a in range(0, len(bins), 65536))

    def likelihoods(self, text: str | None, others: bool = False) -> np.ndarray | None:
        """Log-likelihood of a text per language, or None when it has no letters.

        With ``others``, that of a text in none of them comes last.
        """
        bins = letter_triples(text)
        if not len(bins):
            return None
        total = self._sums(bins)
        if others:
            total = np.append(total, self.other * len(bins))
        return TEXT_WEIGHT * (total - total.max())


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> bytes:
    """Fit on at most ``limit`` documents with a ``lang``, picked by a hash of their id."""
    picked = docs.where("lang is not null and doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    picked = picked.orderBy(F.xxhash64("id"), "id").limit(limit)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[1], r[0] or ""))
        texts, languages = [r[0] for r in rows], [r[1] for r in rows]
        model = TripleModel(texts, languages)
        model.calibrate(texts, languages)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    sample = docs.select("doc_id", "text", "lang").join(
        F.broadcast(picked), F.col("doc_id") == F.col("id")).where("lang is not null")
    found = sample.select(F.col("text").cast("string"), F.lower("lang").alias("lang")).repartition(1).mapInArrow(
        run, "model binary").first()
    return bytes(found.model) if found else pickle.dumps(TripleModel([], []))


@lru_cache(maxsize=2)
def _load(model: bytes) -> TripleModel:
    return pickle.loads(model)


def identify(rows: DataFrame, model: bytes, markup: bool = False, others: bool = False) -> DataFrame:
    """Language per row of ``row_id, text, declared, host``.

    With ``markup`` the text is a page whose tags are left out.  With ``others`` a text
    may also be in none of the model's languages; its ``lang`` is 'other'.  Returns ``row_id, host,
    declared, lang, confidence, text_lang``.  ``lang`` is 'und' with confidence 0 where
    the text has no letters (null and empty ones included), whatever else is declared.
    A null host shares the habits of all rows without one.  Declared languages unknown
    to the model are no evidence.
    """
    own = _load(model)
    languages = own.languages + [OTHER] * others
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def text_evidence(texts: pa.Array) -> pa.Array:
        found = _load(shared.value)
        clean = visible_text if markup else lambda t: t
        return pa.array([found.likelihoods(clean(t.as_py()), others) for t in texts], pa.list_(pa.float64()))

    suffix = F.lower(F.regexp_extract("host", r"\.([A-Za-z]+)$", 1))
    evidence = stored(rows.select(
        "row_id", "host", F.lower("declared").alias("declared"), suffix.alias("suffix"),
        text_evidence(F.col("text").cast("string")).alias("text_part"),
    ), "language-evidence")

    def named(column: Column, right: float, k: int) -> Column:
        wrong = (1 - right) / max(1, len(languages) - 1)
        return F.when(~F.coalesce(column.isin(languages), F.lit(False)), 0.0).when(
            column == languages[k], math.log(right)).otherwise(math.log(max(wrong, 1e-9)))

    country = F.coalesce(*[F.when(F.col("suffix") == s, F.lit(v)) for s, v in SUFFIX_LANGUAGE.items()])
    parts = F.array(*[
        F.col("text_part")[k] + named(F.col("declared"), DECLARED_RIGHT, k) + named(country, SUFFIX_RIGHT, k)
        for k in range(len(languages))])
    single = evidence.withColumn("parts", F.when(F.col("text_part").isNotNull(), parts)).withColumn(
        "chances", _normalised(F.col("parts")))

    # Sums per host, per suffix and overall: each level is built from the one below.
    sums = [F.sum(F.col("chances")[k]).alias(f"s{k}") for k in range(len(languages))]
    again = [F.sum(f"s{k}").alias(f"s{k}") for k in range(len(languages))]
    names = [f"s{k}" for k in range(len(languages))]
    hosts = single.where("chances is not null").groupBy("host", "suffix").agg(*sums)
    hosts = stored(hosts, "host-languages")
    total = hosts.agg(*again).first()
    total = [total[n] or 0.0 for n in names]
    overall = [(t + 1) / (sum(total) + len(languages)) for t in total]
    suffixes = hosts.groupBy("suffix").agg(*again)
    of_suffix = sum(F.col(n) for n in names)
    suffixes = suffixes.select("suffix", F.array(*[
        (F.col(n) + SMOOTHING * overall[k]) / (of_suffix + SMOOTHING) for k, n in enumerate(names)]).alias("suffix_habits"))
    habits = hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["suffix"])).select(
        F.col("host").alias("known_host"), F.array(*names).alias("host_sums"), "suffix_habits")

    joined = single.join(habits, F.col("host").eqNullSafe(F.col("known_host")), "left")
    others = [F.greatest(F.col("host_sums")[k] - F.col("chances")[k], F.lit(0.0)) for k in range(len(languages))]
    weight = sum(others) + SMOOTHING
    fused = _normalised(F.array(*[
        F.col("parts")[k] + F.log((others[k] + SMOOTHING * F.col("suffix_habits")[k]) / weight)
        for k in range(len(languages))]))
    known = F.array(*map(F.lit, languages))
    best = joined.withColumn("fused", fused).withColumn("confidence", F.coalesce(F.array_max("fused"), F.lit(0.0)))
    pick = lambda values: F.get(known, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    return best.select(
        "row_id", "host", "declared",
        F.coalesce(pick(F.col("fused")), F.lit(UNKNOWN)).alias("lang"), "confidence",
        F.coalesce(pick(F.col("text_part")), F.lit(UNKNOWN)).alias("text_lang"))


def _normalised(parts: Column) -> Column:
    """Chances from log-weights."""
    raised = F.transform(parts, lambda x: F.exp(x - F.array_max(parts)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, model: bytes) -> DataFrame:
    """Language per web page: ``page_id, host, declared, lang, confidence, text_lang``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", _DECLARED, 1)
    rows = pages.select(F.col("page_id").alias("row_id"), F.col("html").alias("text"),
                        declared.alias("declared"), host.alias("host"))
    return identify(rows, model, markup=True).withColumnRenamed("row_id", "page_id")


def drop_unidentified(docs: DataFrame, model: bytes, confidence: float = 0.5) -> DataFrame:
    """``docs`` without texts in no recognisable language; all columns are kept.

    A document's ``lang`` serves as its declaration and its ``source`` as the host.
    Texts without letters go, those more likely in none of the model's languages, and
    those whose best language stays under ``confidence``.  Every row is judged on its own,
    whether its id is null, repeated or shared.
    """
    docs, key = with_row_key(docs)
    rows = docs.select(F.col(key).alias("row_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rejected = stored(
        identify(rows, model, others=True).where(
            (F.col("confidence") < confidence) | (F.col("lang") == OTHER)).select(F.col("row_id").alias("rejected_id")),
        "rejected")
    return docs.join(rejected, F.col(key) == F.col("rejected_id"), "left_anti").drop(key)
