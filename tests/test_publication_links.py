"""Articles that report a trial, and one spelling per journal, against row-by-row versions."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from medgraph.operators.quality import LATIN_TWINS, LOOKALIKE_LETTERS
from medgraph.plans import catalog
from tests import brute

PUBS = "source string, origin string, line_no long, id string, title string, date date, journal string"


def words(title):
    return {w.lower() for w in re.findall(r"[^\W_]+", title)}


def reporting_articles(root):
    """The best article per trial row, by comparing every trial with every article."""
    codes = defaultdict(set)
    for m in brute.mentions(root):
        codes[m["origin"], m["line_no"]].add(m["atccode"])
    articles = [(a, words(a["title"]), codes[a["origin"], a["line_no"]]) for a in brute.clean_pubmed(root) if a["date"]]
    found = {}
    for t in brute.clean_trials(root):
        ours, mine = words(t["title"]), codes["trials", t["line_no"]]
        best = None
        for a, theirs, others in articles:
            if not mine or not mine <= others or t["date"] is None or a["date"] < t["date"]:
                continue
            both, either = len(ours & theirs), len(ours | theirs)
            if 10 * both >= 7 * either:
                rank = (-both / either, a["date"], brute.ORIGIN_RANK[a["origin"]], a["line_no"])
                best = min(best or (rank, a), (rank, a), key=lambda x: x[0])
        if best:
            (similarity, *_), a = best
            found[t["line_no"]] = (t["id"], a["origin"], a["line_no"], a["id"], -similarity, (a["date"] - t["date"]).days)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trial_articles(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {r.trial_line: tuple(r)[1:] for r in catalog.trial_articles(spark, root).collect()}
    assert got == reporting_articles(root)


def reading(journal):
    text = journal.translate(str.maketrans(LOOKALIKE_LETTERS, LATIN_TWINS))
    text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(text.lower().translate(str.maketrans("10", "lo")).split())


def common_spellings(names):
    counts, standard = Counter(names), {}
    for name, n in counts.items():
        standard.setdefault(reading(name), []).append((-n, name))
    return {name: min(standard[reading(name)])[1] for name in counts}


def test_unify_journals(spark, data_root):
    root = f"{data_root}/odd"
    rows = catalog.unified_journals(spark, root).collect()
    want = common_spellings([r.journal for r in rows])
    assert {r.journal: r.standard for r in rows} == want
    assert {r.origin for r in rows} == {"pubmed", "pubmed_json", "trials", "pubmed_scans"}
    assert sum(a != b for a, b in want.items()) > 10
