"""Similar titles and misspelt names against versions that test every pair."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from medgraph.operators import mentions
from medgraph.plans import catalog
from tests import brute

PUBS = "source string, origin string, line_no long, id string, title string, date date, journal string"
WORD = r"[^\W_]+"


def similar_pairs(rows):
    """Every pair of different titles, with its similarity and whether one issue holds both."""
    issues = defaultdict(set)
    for r in rows:
        issues[r["title"]].add((r["journal"], r["date"]))
    words = {t: {w.lower() for w in re.findall(WORD, t)} for t in sorted(issues)}
    titles, found = [t for t in words if words[t]], {}
    for k, a in enumerate(titles):
        for b in titles[k + 1:]:
            both, either = len(words[a] & words[b]), len(words[a] | words[b])
            if 10 * both >= 9 * either:
                found[a, b] = (both / either, any(day for _, day in issues[a] & issues[b]))
    return found


def as_pairs(df):
    return {(r.title_a, r.title_b): (r.similarity, r.same_issue) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_titles_of_articles(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert as_pairs(catalog.same_article_titles(spark, root)) == similar_pairs(brute.clean_pubmed(root))


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def misspellings(names, pubs):
    """First stretch of whole words that is one edit away from each name."""
    sought = {code: name.strip().lower() for code, name in names.items() if name and name.strip()}
    found = {}
    for p in pubs:
        title = p["title"]
        words = [m.span() for m in re.finditer(WORD, title)]
        for code, name in sought.items():
            if len(name) < 5 or names[code].lower() in title.lower():
                continue
            for k, (start, _) in enumerate(words):
                hit = next((title[start:end] for _, end in words[k:] if differ_by_one(title[start:end].lower(), name)), None)
                if hit:
                    other = any(n == hit.lower() for c, n in sought.items() if c != code)
                    found[code, p["origin"], p["line_no"]] = (hit, other)
                    break
    return found
