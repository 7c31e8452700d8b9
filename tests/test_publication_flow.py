"""The Spark publication flow against a plain-Python, row-by-row version of it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from medgraph.plans import catalog
from tests import brute
from tests.conftest import rows_of

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_strip_hex_escapes(spark, root):
    got = rows_of(catalog.strip_hex_escapes_report(spark, root))
    want = Counter((r["line_no"], brute.strip_escapes(r["title"])) for r in brute.read(root, "pubmed"))
    assert got == want


def test_clean_text(spark, root):
    got = rows_of(catalog.clean_text_report(spark, root))
    want = Counter(
        (r["line_no"], brute.clean(r["title"]), brute.clean(r["journal"]))
        for r in brute.read(root, "pubmed")
    )
    assert got == want


def test_normalized_dates(spark, root):
    got = rows_of(catalog.normalized_dates(spark, root))
    want = Counter()
    for r in brute.read(root, "pubmed"):
        want[("pubmed", r["line_no"], brute.parse_date(r["date"]))] += 1
    for r in brute.read(root, "pubmed_json"):
        fields = brute.parse_record(r["record"])
        if fields is not None:
            want[("pubmed_json", r["line_no"], brute.parse_date(fields["date"]))] += 1
    for r in brute.read(root, "trials"):
        want[("trials", r["line_no"], brute.parse_date(r["date"]))] += 1
    assert got == want


def test_parsed_json_records(spark, root):
    got = rows_of(catalog.parsed_pubmed_json(spark, root))
    want = Counter()
    for r in brute.read(root, "pubmed_json"):
        f = brute.parse_record(r["record"])
        if f is not None:
            want[(r["line_no"], f["id"], f["title"], f["date"], f["journal"])] += 1
    assert got == want


def test_malformed_and_parsed_cover_every_record(spark, root):
    bad = {r.line_no for r in catalog.malformed_json(spark, root).collect()}
    good = {r.line_no for r in catalog.parsed_pubmed_json(spark, root).collect()}
    every = {r["line_no"] for r in brute.read(root, "pubmed_json")}
    assert not bad & good and bad | good == every
    want_bad = {r["line_no"] for r in brute.read(root, "pubmed_json") if brute.parse_record(r["record"]) is None}
    assert bad == want_bad


def _pub_key(r):
    return (r["origin"], r["line_no"], r["id"], r["title"], r["date"], r["journal"])


def test_clean_pubmed(spark, root):
    got = rows_of(catalog.clean_pubmed(spark, root))
    assert got == Counter(_pub_key(r) for r in brute.clean_pubmed(root))


def test_clean_trials(spark, root):
    got = rows_of(catalog.clean_trials(spark, root))
    assert got == Counter(_pub_key(r) for r in brute.clean_trials(root))


def test_backfilled_ids(spark, root):
    got = rows_of(catalog.backfilled_ids(spark, root))
    want = Counter()
    for r in brute.read(root, "pubmed"):
        title, journal = brute.clean(r["title"]), brute.clean(r["journal"])
        if title and journal:
            missing = r["id"] in (None, "")
            rid = brute.generated_id(brute.parse_date(r["date"]), journal, title) if missing else r["id"]
            want[(r["line_no"], rid, missing)] += 1
    assert got == want


MENTION_COLS = ["atccode", "source", "origin", "line_no", "id", "title", "date", "journal"]


@pytest.mark.parametrize("job", ["drug_mentions", "drug_mentions_qgram"])
def test_mentions(spark, root, job):
    got = rows_of(getattr(catalog, job)(spark, root), MENTION_COLS)
    assert got == Counter(tuple(m[c] for c in MENTION_COLS) for m in brute.mentions(root))


def test_regex_mentions(spark, root):
    got = rows_of(catalog.drug_mentions_regex(spark, root), MENTION_COLS)
    assert got == Counter(tuple(m[c] for c in MENTION_COLS) for m in brute.mentions(root, regex=True))


def test_graph(spark, root):
    rows = catalog.build_drug_graph(spark, root).collect()
    got = {
        r.atccode: (r.drug_line, [tuple(x) for x in r.pubmed], [tuple(x) for x in r.clinical_trials])
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == brute.graph(root)


def test_journal_counts_and_most_repeated(spark, root):
    got = {r.atccode: r.journal_count for r in catalog.journal_count_per_drug(spark, root).collect()}
    assert got == brute.journal_counts(root)
    rep = {r.atccode: (r.id, r.title, r.date, r.journal, r.occurrences)
           for r in catalog.most_repeated_mention_per_drug(spark, root).collect()}
    assert rep == brute.most_repeated(root)


def test_journal_of_widest_drug(spark, root):
    rows = catalog.journal_of_widest_drug(spark, root).collect()
    counts = brute.journal_counts(root)
    drugs = brute.effective_drugs(root)
    order = sorted(drugs, key=lambda c: drugs[c]["first_line"])
    best = max(counts.values(), default=0)
    if best == 0:
        assert rows == []
        return
    code = next(c for c in order if counts[c] == best)
    assert [(r.journal, r.atccode, r.width) for r in rows] == [
        (brute.most_repeated(root)[code][3], code, best)
    ]


def test_related_pairs(spark, root):
    got = {(r.atccode, r.related_atccode) for r in catalog.related_drug_pairs(spark, root).collect()}
    assert got == brute.related_pairs(root)
    only = {(r.atccode, r.related_atccode)
            for r in catalog.related_drug_pairs_pubmed_only(spark, root).collect()}
    assert only == brute.related_pairs(root, pubmed_only=True)
    assert only <= got


def test_related_for_target_matches_pairs(spark, root):
    target = next(r["atccode"] for r in brute.read(root, "drugs") if r["line_no"] == 1)
    got = {r.atccode for r in catalog.related_drugs_for_target(spark, root).collect()}
    assert got == {b for a, b in brute.related_pairs(root) if a == target}
    only = {r.atccode for r in catalog.related_drugs_pubmed_only_for_target(spark, root).collect()}
    assert only == {b for a, b in brute.related_pairs(root, pubmed_only=True) if a == target}


def test_clusters(spark, root):
    got = {r.atccode: (r.cluster, r.size) for r in catalog.drug_clusters_by_journal(spark, root).collect()}
    assert got == brute.clusters(root)


def test_shared_counts_and_cooccurrence(spark, root):
    shared = {(r.atccode_a, r.atccode_b): r.shared for r in catalog.shared_journal_counts(spark, root).collect()}
    want = Counter()
    for codes in brute.pubmed_edges(root).values():
        for a in codes:
            for b in codes:
                if a < b:
                    want[(a, b)] += 1
    assert shared == dict(want)
    co = {(r.atccode_a, r.atccode_b): (r.publications, r.pubmed)
          for r in catalog.drug_cooccurrence(spark, root).collect()}
    per_pub = {}
    for m in brute.mentions(root):
        per_pub.setdefault((m["origin"], m["line_no"]), (m["source"], set()))[1].add(m["atccode"])
    want_co = Counter()
    want_pm = Counter()
    for source, codes in per_pub.values():
        for a in codes:
            for b in codes:
                if a < b:
                    want_co[(a, b)] += 1
                    want_pm[(a, b)] += source == "pubmed"
    assert co == {k: (v, want_pm[k]) for k, v in want_co.items()}


def test_top_journals(spark, root):
    got = {(r.journal, r.drug_count) for r in catalog.top_journals(spark, root).collect()}
    per = {}
    for m in brute.mentions(root):
        per.setdefault(m["journal"], set()).add(m["atccode"])
    best = max((len(v) for v in per.values()), default=0)
    assert got == {(j, len(v)) for j, v in per.items() if len(v) == best}


def test_round_trips(spark, root):
    flat = rows_of(catalog.flatten_drug_graph(spark, root))
    assert rows_of(catalog.graph_json_round_trip(spark, root)) == flat
    assert rows_of(catalog.publications_csv_round_trip(spark, root)) == rows_of(
        catalog.clean_pubmed(spark, root)
    )


def test_cleaning_report_law(spark, root):
    for r in catalog.publication_cleaning_report(spark, root).collect():
        assert r.rows_in == r.malformed + r.empty_title + r.empty_journal + r.rows_out
    report = {r.table_name: r.rows_out for r in catalog.publication_cleaning_report(spark, root).collect()}
    pubs = brute.clean_pubmed(root)
    assert report["pubmed"] == sum(p["origin"] == "pubmed" for p in pubs)
    assert report["pubmed_json"] == sum(p["origin"] == "pubmed_json" for p in pubs)
    assert report["trials"] == len(brute.clean_trials(root))


def test_summary_counts_agree_with_mentions(spark, root):
    m = catalog.drug_mentions(spark, root)
    total = m.count()
    summary = catalog.drug_mention_summary(spark, root).agg(
        F.sum("pubmed_mentions"), F.sum("trial_mentions")
    ).first()
    assert summary[0] + summary[1] == total
    journals = catalog.journal_drug_counts(spark, root).agg(
        F.sum("pubmed_mentions"), F.sum("trial_mentions")
    ).first()
    assert journals[0] + journals[1] == total


def test_name_overlaps_and_journal_variants(spark, root):
    drugs = brute.effective_drugs(root)
    names = {c: d["drug"] for c, d in drugs.items() if d["drug"] is not None and d["drug"].strip()}
    want = {(a, b) for a, na in names.items() for b, nb in names.items() if a != b and na.lower() in nb.lower()}
    got = {(r.contained_atccode, r.containing_atccode) for r in catalog.drug_name_overlaps(spark, root).collect()}
    assert got == want
    import re

    pubs = brute.clean_pubmed(root) + brute.clean_trials(root)
    spell = Counter(p["journal"] for p in pubs)
    keys = {}
    for j in spell:
        keys.setdefault(re.sub(r"\s+", " ", j).lower(), set()).add(j)
    want_v = {(j, spell[j]) for k, js in keys.items() if len(js) > 1 for j in js}
    got_v = {(r.journal, r.rows) for r in catalog.journal_name_variants(spark, root).collect()}
    assert got_v == want_v
