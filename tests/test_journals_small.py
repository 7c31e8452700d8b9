"""Graph questions on small hand-built mention tables."""

import datetime as dt

from pyspark.sql import functions as F

from medgraph.operators import journals

SCHEMA = "atccode string, source string, origin string, line_no long, id string, title string, date date, journal string"


def mention_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def m(code, source, line, journal, rid=None, title="t", date=dt.date(2020, 1, 1)):
    origin = "pubmed" if source == "pubmed" else "trials"
    return (code, source, origin, line, rid or str(line), title, date, journal)


def test_clusters_long_chain_and_islands(spark):
    # A chain D00 - D01 - ... - D29 through journals J0..J28, plus two islands.
    rows = []
    for i in range(29):
        rows += [m(f"D{i:02d}", "pubmed", 2 * i, f"J{i}"), m(f"D{i + 1:02d}", "pubmed", 2 * i + 1, f"J{i}")]
    rows += [m("X1", "pubmed", 100, "K"), m("X2", "pubmed", 101, "K"), m("Y", "pubmed", 102, "L")]
    edges = journals.drug_pubmed_journals(mention_frame(spark, rows))
    got = {r.atccode: (r.cluster, r.size) for r in journals.drug_clusters(edges).collect()}
    assert got == {**{f"D{i:02d}": ("D00", 30) for i in range(30)},
                   "X1": ("X1", 2), "X2": ("X1", 2), "Y": ("Y", 1)}


def test_top_journals_keeps_ties(spark):
    rows = [m("A", "pubmed", 1, "J1"), m("B", "pubmed", 2, "J1"), m("A", "clinical_trials", 3, "J2"),
            m("C", "clinical_trials", 4, "J2"), m("A", "pubmed", 5, "J3")]
    got = {(r.journal, r.drug_count) for r in journals.top_journals(mention_frame(spark, rows)).collect()}
    assert got == {("J1", 2), ("J2", 2)}
    assert journals.top_journals(mention_frame(spark, [])).count() == 0


def test_most_repeated_mention_prefers_earliest(spark):
    rows = [
        m("A", "clinical_trials", 1, "J1", rid="x"),
        m("A", "pubmed", 9, "J2", rid="y"),
        m("A", "pubmed", 7, "J3", rid="z"),
        m("A", "pubmed", 8, "J3", rid="z"),
        m("B", "pubmed", 3, "J1", rid="w"),
        m("B", "clinical_trials", 2, "J1", rid="w"),
    ]
    frame = mention_frame(spark, rows).withColumn(
        "line_no", F.when(F.col("id") == "z", F.lit(7)).otherwise(F.col("line_no"))
    )
    got = {r.atccode: (r.id, r.journal, r.occurrences) for r in journals.most_repeated_mention(frame).collect()}
    # The two 'z' rows are the same record; pubmed comes before trials in the list.
    assert got["A"] == ("z", "J3", 2)
    assert got["B"] == ("w", "J1", 2)


def test_related_unknown_target_and_pubmed_only(spark):
    rows = [m("A", "pubmed", 1, "J1"), m("B", "pubmed", 2, "J1"), m("C", "pubmed", 3, "J2"),
            m("A", "pubmed", 4, "J2"), m("Z", "clinical_trials", 5, "J2")]
    mentions = mention_frame(spark, rows)
    edges = journals.drug_pubmed_journals(mentions)
    targets = spark.createDataFrame([("A",)], "target string")
    assert {r.atccode for r in journals.related_drugs_for_target(edges, targets).collect()} == {"B", "C"}
    only = journals.related_drugs_for_target(edges, targets, journals.trial_journals(mentions))
    assert {r.atccode for r in only.collect()} == {"B"}
    nobody = spark.createDataFrame([("NOPE",)], "target string")
    assert journals.related_drugs_for_target(edges, nobody).count() == 0
    pairs = {(r.atccode, r.related_atccode) for r in journals.related_drug_pairs(edges).collect()}
    assert pairs == {("A", "B"), ("B", "A"), ("A", "C"), ("C", "A")}
