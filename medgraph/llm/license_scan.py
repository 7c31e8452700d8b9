"""Find licence notices and tags in texts and judge how far they restrict reuse.

One Aho-Corasick pass over a text's words finds every notice phrase and every
``SPDX-License-Identifier`` tag.  The expression behind a tag is read with a
shunting-yard parser and evaluated over restriction levels: ``OR`` leaves the
choice of the freer side, ``AND`` binds to the stricter one, ``WITH`` grants an
exception that halves the restriction.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import plain_words

# Notice phrases (as words) and the label each stands for; the first three are the base set.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_PHRASES = {
    "apache license": "apache-2.0",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc0": "cc0-1.0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl-2.0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)

# How far a licence restricts reuse, by the start of its identifier: 0 not at all, 1 wholly.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "zlib": 0.1,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "cc-by-sa": 0.5, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "agpl": 0.8, "gpl": 0.7, "reserved": 1.0,
}
UNKNOWN = 0.6
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def restriction_level(identifier: str) -> float:
    """Level of one licence identifier; the longest listed start counts."""
    starts = [s for s in RESTRICTION if identifier.startswith(s)]
    return RESTRICTION[max(starts, key=len)] if starts else UNKNOWN


def evaluate_expression(expression: str) -> tuple[list[str], float]:
    """Identifiers of a licence expression and its restriction level.

    Text after a complete expression is ignored, as tags often stand inside
    comments.  An expression that breaks off or is badly nested counts as unknown.
    """
    output: list = []
    pending: list[str] = []
    names: list[str] = []
    expects_name = True
    for token in re.findall(r"[()]|[a-z0-9.+:-]+", expression.lower()):
        if token == "(" and expects_name:
            pending.append(token)
        elif token == ")" and not expects_name and "(" in pending:
            while pending[-1] != "(":
                output.append(pending.pop())
            pending.pop()
        elif token in _PRECEDENCE and not expects_name:
            while pending and _PRECEDENCE.get(pending[-1], 0) >= _PRECEDENCE[token]:
                output.append(pending.pop())
            pending.append(token)
            expects_name = True
        elif token not in _PRECEDENCE and token not in "()" and expects_name:
            if pending[-1:] != ["with"]:
                names.append(token)
            output.append(restriction_level(token))
            expects_name = False
        else:
            break
    if expects_name or "(" in pending:
        return names, UNKNOWN
    values: list[float] = []
    for item in [*output, *reversed(pending)]:
        if isinstance(item, float):
            values.append(item)
            continue
        right, left = values.pop(), values.pop()
        values.append(min(left, right) if item == "or" else max(left, right) if item == "and" else left / 2)
    return names, values[0]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> dict:
    """Licence findings of one text; see `scan_licenses` for the fields."""
    words = plain_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    base, noticed, named, levels, starts = set(), set(), set(), [], []
    tagged = False
    for end, phrase in _automaton().iter(line):
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            starts.append(end - len(phrase) - 1)
        elif phrase == TAG:
            tagged = True
        else:
            noticed.add(MORE_PHRASES[phrase])
    if tagged:
        for expression in _EXPRESSION.findall(text):
            names, level = evaluate_expression(expression)
            named.update(names)
            levels.append(level)
    levels.extend(map(restriction_level, base | noticed))
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": line.count(" ", 0, min(starts)) if starts else None,
        "last_word": line.count(" ", 0, max(starts)) if starts else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | noticed | named)),
        "score": max(levels, default=0.0),
    }


_FIELDS = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def license_findings(text: Column) -> Column:
    """Licence findings of a text column, as a struct."""

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t) for t in texts.to_pylist()], _FIELDS)

    return scan(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns, per
    row: ``n_words``; ``n_base``, places where a base phrase stands; ``first_word``
    and ``last_word``, the smallest and largest word number where one starts;
    ``base_labels`` and ``labels``, sorted and comma-joined; and ``score``, the
    restriction from 0 to 1 that all notices together put on reuse.  Null and empty
    texts have no words and no labels, null positions and score 0.
    """
    found = docs.select("doc_id", license_findings(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.*")
