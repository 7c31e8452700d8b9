"""Client reports, drug similarity, title positions and repaired trials on small hand-worked rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from medgraph.operators import cleaning, clients, journals, mentions
from medgraph.plans import catalog
from tests.conftest import rows_of

SALE = "date string, client_id long, prop_id long, price string, prod_qty int"


def sale_frame(spark, rows):
    return spark.createDataFrame(rows, SALE).selectExpr(
        "cast(date as date) date", "client_id", "prop_id", "cast(price as decimal(12,2)) prod_price", "prod_qty")


def product_frame(spark, rows):
    return spark.createDataFrame(rows, "product_id long, product_type string")


def test_cohorts(spark):
    tx = sale_frame(spark, [
        ("2019-01-05", 1, 1, "2.00", 1), ("2019-01-31", 1, 1, "3.00", 1), ("2019-03-01", 1, 1, None, 1),
        ("2019-01-09", 2, 1, "4.00", 1), ("2020-01-01", 2, 1, "5.00", 2), ("2019-03-02", 3, 1, "1.00", -1)])
    january, march = dt.date(2019, 1, 1), dt.date(2019, 3, 1)
    assert rows_of(clients.cohort_retention(tx)) == Counter([
        (january, 0, 2, 2, Decimal("9.00")), (january, 2, 1, 2, None), (january, 12, 1, 2, Decimal("10.00")),
        (march, 0, 1, 1, Decimal("-1.00"))])


def test_category_mix(spark):
    tx = sale_frame(spark, [
        ("2019-01-05", 1, 1, "3.00", 1), ("2019-01-06", 1, 2, "1.00", 1), ("2019-01-06", 1, 3, None, 1),
        ("2019-01-07", 1, 9, "50.00", 1), ("2019-02-01", 1, 1, "2.00", 1), ("2019-02-02", 1, 2, "-2.00", 1)])
    nom = product_frame(spark, [(1, "DECO"), (2, None), (3, "MEUBLE")])
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert rows_of(clients.monthly_category_mix(tx, nom)) == Counter([
        (1, january, "DECO", Decimal("3.00"), 0.75), (1, january, None, Decimal("1.00"), 0.25),
        (1, january, "MEUBLE", None, None), (1, february, "DECO", Decimal("2.00"), None),
        (1, february, None, Decimal("-2.00"), None)])


def test_reconciliation(spark, data_root):
    day = dt.date(2019, 1, 5)
    tx = sale_frame(spark, [
        ("2019-01-05", 1, 1, "3.00", 1), ("2019-01-05", 1, 1, "3.00", 1), ("2019-01-05", 1, 2, "1.00", 1),
        ("2019-01-05", 1, 3, "7.00", 1), ("2019-01-05", 1, 9, "50.00", 1), ("2019-01-06", 1, 1, None, 1)])
    nom = product_frame(spark, [(1, "DECO"), (2, "MEUBLE"), (2, "JARDIN"), (2, None), (3, "JARDIN")])
    zero = Decimal("0.00")
    got = clients.reconcile_reports(tx, nom, "2019-01-01", "2019-12-31")
    assert rows_of(got) == Counter([
        (day, Decimal("64.00"), Decimal("50.00"), Decimal("2.00"), Decimal("9.00"), Decimal("7.00"), Decimal("3.00")),
        (dt.date(2019, 1, 6), zero, zero, zero, zero, zero, zero)])
    for scale in ("sf0.001", "odd"):
        root = f"{data_root}/{scale}"
        report = catalog.revenue_reports_reconciliation_2019(spark, root)
        assert report.where("ventes - unknown_products + relisted - other_types <> reported").count() == 0
        per_client = catalog.client_category_revenue_2019(spark, root).agg(F.sum(F.col("ventes_meuble") + F.col("ventes_deco")))
        assert report.agg(F.sum("reported")).first()[0] == per_client.first()[0]


def test_closest_drugs(spark):
    edges = spark.createDataFrame(
        [("A", "J", 3), ("A", "K", 4), ("B", "J", 1), ("C", "K", 2), ("D", "L", 1)],
        "atccode string, journal string, articles long")
    assert rows_of(journals.closest_drugs(edges)) == Counter([
        ("A", 1, "C", 0.8), ("A", 2, "B", 0.6), ("B", 1, "A", 0.6), ("C", 1, "A", 0.8)])
    assert rows_of(journals.closest_drugs(edges, k=1).where("atccode = 'A'")) == Counter([("A", 1, "C", 0.8)])


def test_title_positions(spark, data_root):
    drugs = spark.createDataFrame([("X", "ANANA"), ("Y", "é")], "atccode string, drug string")
    titles = spark.createDataFrame(
        [("X", "pubmed", 1, "😀 AnanAna x"), ("X", "pubmed", 2, "anana"), ("Y", "pubmed", 3, "café É")],
        "atccode string, origin string, line_no long, title string")
    assert rows_of(mentions.title_positions(drugs, titles)) == Counter([
        ("X", "pubmed", 1, 2, "AnanA", True), ("X", "pubmed", 1, 4, "anAna", True), ("X", "pubmed", 2, 0, "anana", False),
        ("Y", "pubmed", 3, 3, "é", True), ("Y", "pubmed", 3, 5, "É", False)])
    root, key = f"{data_root}/odd", ["atccode", "origin", "line_no"]
    assert set(rows_of(catalog.mention_title_positions(spark, root), key)) == set(rows_of(catalog.drug_mentions(spark, root), key))


def test_stored_graph_gives_the_same_answers(spark, data_root):
    for scale in ("sf0.001", "odd"):
        root = f"{data_root}/{scale}"
        got = rows_of(catalog.stored_graph_questions(spark, root))
        want = Counter()
        for question, found in [
            ("widest_drug_journal", catalog.journal_of_widest_drug(spark, root).select("journal")),
            ("top_journal", catalog.top_journals(spark, root).select("journal")),
            ("related_drug", catalog.related_drugs_for_target(spark, root)),
        ]:
            want.update((question, r[0]) for r in found.collect())
        assert got == want


def test_split_trials(spark, data_root):
    rows = [
        (1, "n1", "T one", "2020-01-01", ""), (2, None, "T one", "1 January 2020", "J"), (3, "", "T one", "2020-01-01", "J"),
        (4, "n2", "T two", "2020-01-01", ""), (5, "n3", "T two", "2020-01-01", None), (6, None, "T two", "2020-01-01", "J"),
        (7, "n4", "T three", None, ""), (8, None, "T three", None, "J"), (9, "n5", "T four", "2020-01-01", "J")]
    trials = spark.createDataFrame(rows, "line_no long, id string, scientific_title string, date string, journal string")
    got = cleaning.recover_split_trials(trials)
    assert {r.line_no: r.id for r in got.where("recovered").collect()} == {2: "n1", 3: "n1"}
    plain = cleaning.clean_trials(trials)
    assert rows_of(got.where("not recovered"), plain.columns) == rows_of(plain.where("line_no not in (2, 3)"))
    root = f"{data_root}/odd"
    found = catalog.recovered_trials(spark, root)
    columns = ["origin", "line_no", "title", "date", "journal"]
    assert rows_of(found, columns) == rows_of(catalog.clean_trials(spark, root), columns)
