"""The mention join on small hand-built dictionaries, both physical plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medgraph.operators import graph, mentions

# Drug names made up for the test, with the awkward cases a dictionary can hold.
DRUGS = [
    (1, "A01", "MEXO(2)TAN"), (2, "A02", "DI+ZOLAM"), (3, "A03", "NOR.VEXIN"),
    (4, "A04", "ÉPHORINE"), (5, "A05", " CORVALIN"), (6, "A06", None), (7, "A07", "   "),
    (8, "A08", "Poqu"), (9, "A09", "POQUVIR"), (10, "A01", "mexo"), (11, "123", "xa"),
    (12, "A12", "NEVERSEEN"), (13, "A13", "a(b"),
]
TITLES = [
    "mexo(2)tan and mexo2tan", "di+zolam once", "diizolam", "nor.vexin", "norxvexin", "éphorine",
    "Éphorine twice ÉPHORINE", "with  corvalin", "corvalin alone", "poquvir", "POQU", "xa", "x",
    "a(b literal",
]


@pytest.fixture
def frames(spark):
    drugs = spark.createDataFrame(DRUGS, "line_no long, atccode string, drug string")
    pubs = spark.createDataFrame(
        [("pubmed", "pubmed", i, str(i), t, dt.date(2020, 1, 1), "J") for i, t in enumerate(TITLES)],
        "source string, origin string, line_no long, id string, title string, date date, journal string",
    )
    return mentions.effective_drugs(drugs), pubs


def pairs(df):
    return sorted((r.atccode, r.line_no) for r in df.collect())


def brute(match):
    import re

    names = {}
    for line, code, name in sorted(DRUGS):
        names[code] = name
    out = []
    for code, name in names.items():
        if name is None or not name.strip():
            continue
        for i, t in enumerate(TITLES):
            if match == "literal":
                hit = name.lower() in t.lower()
            else:
                try:
                    hit = re.search(name, t, re.IGNORECASE | re.DOTALL)
                except re.error:
                    hit = False
            if hit:
                out.append((code, i))
    return sorted(out)


@pytest.mark.parametrize("method", ["broadcast", "qgram"])
@pytest.mark.parametrize("match", ["literal", "regex"])
def test_plans_agree_with_brute_force(frames, method, match):
    drugs, pubs = frames
    found = mentions.find_mentions(drugs, pubs, match=match, method=method)
    assert pairs(found) == brute(match)


def test_literal_cases(frames):
    drugs, pubs = frames
    got = set(pairs(mentions.find_mentions(drugs, pubs)))
    assert ("A05", 7) in got and ("A05", 8) not in got
    assert ("A04", 6) in got and ("A02", 2) not in got
    assert ("A08", 9) in got and ("A09", 10) not in got
    assert not any(code in ("A06", "A07", "A12") for code, _ in got)


def test_graph_round_trip(spark, frames):
    drugs, pubs = frames
    found = mentions.find_mentions(drugs, pubs)
    g = graph.nest_graph(drugs, found)
    assert g.count() == drugs.count()
    flat = graph.flatten_graph(g)
    assert flat.count() == found.count()
    lines = graph.graph_json_lines(g)
    back = graph.parse_graph_json(lines.withColumnRenamed("line", "value"))
    assert sorted(map(tuple, graph.flatten_graph(back).collect())) == sorted(map(tuple, flat.collect()))
    assert "É" in "".join(r.line for r in lines.collect())


def test_regex_dot_matches_line_breaks(spark):
    # A made-up title with a line break where the pattern has '.'.
    drugs = spark.createDataFrame([(1, "R1", "NOR.VEXIN")], "line_no long, atccode string, drug string")
    pubs = spark.createDataFrame(
        [("pubmed", "pubmed", 1, "1", "nor\nvexin study", dt.date(2020, 1, 1), "J")],
        "source string, origin string, line_no long, id string, title string, date date, journal string",
    )
    for method in ("broadcast", "qgram"):
        found = mentions.find_mentions(mentions.effective_drugs(drugs), pubs, match="regex", method=method)
        assert found.count() == 1


@pytest.mark.parametrize("method", ["broadcast", "qgram"])
def test_patterns_ignore_unicode_case(spark, method):
    names, titles = ["οδος", "ΟΔΟΣ", "straße", "İz", "ſea"], ["ΟΔΟΣ study", "οδοσ", "a STRAẞE", "iz", "Seas", "οδος"]
    drugs = spark.createDataFrame([(n, n) for n in names], "atccode string, drug string")
    pubs = spark.createDataFrame([("pubmed", "pubmed", k, "x", t, None, "J") for k, t in enumerate(titles)],
                                 "source string, origin string, line_no long, id string, title string, date date, journal string")
    want = pubs.join(drugs, F.expr("regexp_like(title, concat('(?iu)', drug))")).select("atccode", "line_no")
    assert pairs(mentions.find_mentions(drugs, pubs, match="regex", method=method)) == pairs(want)
    assert ("οδος", 0) in pairs(want)
