"""Looking up many names in texts, against plain Python."""

import pyarrow as pa
from pyspark.sql import functions as F

from medgraph.operators import mentions
from medgraph.operators.name_search import names_within, with_hash

# Made up for the test: short, nested, repeated, non-ASCII and very long names and titles.
NAMES = ["a", "ana", "banana", "bananas", "éta", "fenaprofen", "profen", "x" * 300, "n b", "never there"]
TITLES = ["", None, "banana banana", "fenaprofen and éta", "x" * 301, "anan bananas", "énaprofen", "b" * 5000 + "profen"]


def test_every_name_in_a_text_is_found_once(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    texts = spark.createDataFrame(list(enumerate(TITLES)), "k int, text string")
    hits = texts.select("k", F.explode(names_within(names, "name", F.col("text"))).alias("h")).join(
        with_hash(names, "name", "h"), "h")
    assert sorted((r.k, r.name) for r in hits.collect()) == sorted(
        (k, n) for k, t in enumerate(TITLES) for n in NAMES if n in (t or ""))


def test_titles_are_not_cut_into_rows_for_a_large_dictionary(spark):
    drugs = spark.createDataFrame([(f"C{k}", f"drug{k}x", k, k, 1) for k in range(60)],
                                  "atccode string, drug string, first_line long, last_line long, lines long")
    pubs = spark.createDataFrame([("pubmed", "pubmed", 1, "1", "a DRUG7X and drug7x", None, "j")],
                                 "source string, origin string, line_no long, id string, title string, date date, journal string")
    found = mentions.find_mentions(drugs, pubs)
    assert [r.atccode for r in found.collect()] == ["C7"]
    assert "posexplode" not in found._jdf.queryExecution().toString()


def test_title_places_overlap():
    titles = pa.array(["ananana é ana".encode(), b"none"])
    assert mentions._places(titles, pa.array([b"ana", b"ana"])).to_pylist() == [[1, 3, 5, 11], []]


def test_names_do_not_run_from_one_text_into_the_next(spark):
    names = spark.createDataFrame([("abc",), ("abcdefg",), ("c",)], "name string")
    texts = spark.createDataFrame([(0, "xab"), (1, "cdefg"), (2, ""), (3, "ab"), (4, "abc")], "k int, text string").coalesce(1)
    hits = texts.select("k", F.explode(names_within(names, "name", F.col("text"))).alias("h")).join(
        with_hash(names, "name", "h"), "h")
    assert sorted((r.k, r.name) for r in hits.collect()) == [(1, "c"), (4, "abc"), (4, "c")]


def test_special_capitals_are_lowered_one_by_one(spark):
    texts = spark.createDataFrame([(t,) for t in ("ABÉ", "ΟΔΟΣ", "İZ", None)], "text string")
    lowered = texts.select(mentions.lower_characters("text").alias("l"))
    assert [r.l for r in lowered.collect()] == ["abé", "οδοσ", "iz", None]
