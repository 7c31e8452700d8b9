"""Escape decoding, look-alike journals, graph exports and changes, strict dates and listed files."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from medgraph.functions.text import decode_hex_escapes
from medgraph.operators import cleaning, graph, merge, quality
from medgraph.plans import catalog, graph_job
from medgraph.sources.files import Source, SourceMissing, UnknownFormat, read_csv, with_file_order
from medgraph.sources.tables import RawTables
from tests.conftest import rows_of


def test_decode_escapes(spark):
    # Broken text made up for this test.
    cases = {
        r"a \xc3\xb1 b": "a ñ b", r"x\\xe2\\x84\\xa2": "x™", r"n \xc3\x28": "n (", r"k\xf0\x9f": "k",
        r"\xF0\x9f\x98\x80\x41": "😀A", r"\xed\xa0\x80z": "z", r"\\\x41": "\\A", r"\x5cx41": r"\x41",
        "line\n\\x41\n": "line\nA\n", r"plain \ text": r"plain \ text", "": "", r"\xc3 \xb1": " ", r"\Xc3": r"\Xc3",
        r"\xc3\xb1" * 5000: "ñ" * 5000,
    }
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in rows.select("t", decode_hex_escapes("t").alias("d")).collect()}
    assert got == cases | {None: None}


def test_journal_lookalikes(spark):
    names = ["Cell", "Сell", "Сell", "cell", "Ηeart", "Нeart", "Alone"]  # Cyrillic Es, Greek Eta, Cyrillic En
    got = quality.journal_lookalikes(spark.createDataFrame([(n,) for n in names], "journal string"))
    assert rows_of(got) == Counter([("Cell", "Cell", 1), ("Cell", "Сell", 2), ("Heart", "Ηeart", 1), ("Heart", "Нeart", 1)])


MENTION = "atccode string, source string, origin string, line_no long, id string, title string, date date, journal string"


def test_graph_database_tables(spark):
    found = spark.createDataFrame([
        ("A", "pubmed", "pubmed_json", 1, "1", "a b", None, "J"), ("B", "pubmed", "pubmed_json", 1, "1", "a b", None, "J"),
        ("A", "pubmed", "pubmed", 9, "1", "a b", None, "J"), ("B", "pubmed", "pubmed", 9, "1", "a b", None, "J"),
        ("A", "clinical_trials", "trials", 1, "1", "a", None, "K")], MENTION)
    drugs = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "atccode string, drug string")
    tables = graph.graph_database_tables(drugs, graph.publication_links(found))
    got = sum((rows_of(t) for t in tables.values()), Counter())
    assert got == Counter([
        ("drug", "A", "", "a"), ("drug", "B", "", "b"), ("drug", "C", "", "c"),
        ("publication", "pubmed:9", "", "a b"), ("publication", "trials:1", "", "a"),
        ("journal", "J", "", "J"), ("journal", "K", "", "K"),
        ("mentioned_in", "A", "pubmed:9", None), ("mentioned_in", "B", "pubmed:9", None),
        ("mentioned_in", "A", "trials:1", None),
        ("published_in", "pubmed:9", "J", None), ("published_in", "trials:1", "K", None)])


def test_graph_database_ends_are_nodes(spark, data_root):
    for scale in ("sf0.001", "odd"):
        rows = catalog.graph_database_export(spark, f"{data_root}/{scale}").collect()
        assert len({(r.kind, r.id, r.target) for r in rows}) == len(rows)
        nodes = {(r.kind, r.id) for r in rows if r.target == "" and r.kind in ("drug", "publication", "journal")}
        for r in rows:
            if r.kind == "mentioned_in":
                assert {("drug", r.id), ("publication", r.target)} <= nodes
            if r.kind == "published_in":
                assert {("publication", r.id), ("journal", r.target)} <= nodes


def test_graph_changes(spark):
    schema = graph.GRAPH_VALUE.simpleString().removeprefix("struct<").removesuffix(">")
    one, two = ("1", "t", None, "J"), ("2", "t", "2020-01-01", "J")
    old = spark.createDataFrame([("A", [one, one, two], []), ("B", [one], None)], f"atccode string, {schema}")
    new = spark.createDataFrame([("A", [two, one], [one]), ("C", None, None)], f"atccode string, {schema}")
    assert rows_of(graph.graph_changes(old, new)) == Counter([
        ("A", "pubmed", *one, 2, 1), ("A", "clinical_trials", *one, 0, 1), ("B", "pubmed", *one, 1, 0)])
    assert graph.graph_changes(old, old).count() == 0


def test_strict_dates_keep_the_target(spark, tmp_path):
    schema = "line_no long, id string, scientific_title string, date string, journal string"
    good = spark.createDataFrame([(1, "N1", "t", "2020-01-02", "J")], schema)
    target = str(tmp_path / "trials")
    graph_job.clean_trials_job(good, target, "overwrite", strict_dates=True)
    before = rows_of(spark.read.parquet(target))
    for date in (None, "2020-13"):  # the row would be dropped, for it has no title
        bad = good.unionByName(spark.createDataFrame([(2, "N2", "", date, "J")], schema))
        with pytest.raises(cleaning.UnreadableDate):
            graph_job.clean_trials_job(bad, target, "overwrite", strict_dates=True)
    assert rows_of(spark.read.parquet(target)) == before


def test_listed_files(spark, tmp_path):
    # Small files made up for this test; one is cut off on purpose.
    (tmp_path / "z.csv").write_text('line_no,id,title,date,journal\n2,7,"a, ""b""\nc",,J \n1,8,,2020,J\n')
    (tmp_path / "a.json").write_text('[{"line_no": 5, "id": "", "title": null, "date": "x", "journal": "é"}]')
    (tmp_path / "cut.json").write_text('[{"line_no": 5, "id": "1", "title": "t", "date": "x", "journal": "y"}')
    (tmp_path / "n.xml").write_text("<n/>")
    kinds = {"z.csv": "CSV", "cut.json": "json", "n.xml": "xml", "gone.csv": "csv", "a.json": "Json"}
    listed = [Source(name, str(tmp_path / name), kind) for name, kind in kinds.items()]
    got, skipped = merge.merge_listed_files(spark, listed, str(tmp_path / "out"), on_error="skip")
    assert skipped == {"cut.json": "broken", "n.xml": "unknown format", "gone.csv": "missing"}
    assert [tuple(r) for r in got.orderBy("position").collect()] == [
        (1, "z.csv", 1, "8", None, "2020", "J"), (2, "z.csv", 2, "7", 'a, "b"\nc', None, "J "),
        (3, "a.json", 5, "", None, "x", "é")]
    for k, error in ((2, UnknownFormat), (3, SourceMissing), (1, Exception)):
        with pytest.raises(error):
            merge.merge_listed_files(spark, listed[k:], str(tmp_path / f"fail-{k}"))


def test_positions_have_no_gaps(spark, tmp_path):
    rows = spark.range(0, 5000, numPartitions=7).select((F.lit(9999) - F.col("id")).alias("k"))
    got = merge.numbered(rows, ["k"], str(tmp_path / "rows"))
    assert [tuple(r) for r in got.orderBy("position").collect()] == [(i + 1, 5000 + i) for i in range(5000)]


def test_rows_follow_file_order(spark, tmp_path):
    folder = tmp_path / "dictionary é 1"
    folder.mkdir()
    (folder / "a.csv").write_text("code,name\nA1,old\nA2,x\n")
    (folder / "b.csv").write_text("code,name\nA1,new\n" + "".join(f"B{i},long name\n" for i in range(500)))
    rows = with_file_order(read_csv(spark, str(folder))).orderBy("line_no").collect()
    assert [r.code for r in rows] == ["A1", "A2", "A1", *[f"B{i}" for i in range(500)]]


def test_graph_job_reads_inputs_once(spark, data_root, tmp_path):
    raw = RawTables(spark, f"{data_root}/sf0.001")
    tables = {name: getattr(raw, name) for name in ("drugs", "pubmed", "pubmed_json", "trials")}
    seen = {name: spark.sparkContext.accumulator(0) for name in tables}

    def counted(df, rows_read):
        def run(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch
        return df.mapInArrow(run, df.schema)

    inputs = SimpleNamespace(**{name: counted(df, seen[name]) for name, df in tables.items()})
    graph_job.run_pipeline(spark, inputs, str(tmp_path / "graph"))
    assert {name: n.value for name, n in seen.items()} == {name: df.count() for name, df in tables.items()}
