"""CSV and JSON file sources and sinks on small files written by the test."""

import json

import pytest

from medgraph.operators import cleaning, merge
from medgraph.sources import files
from medgraph.sources.files import Source, SourceMissing

# A made-up PubMed export with the defects a real one carries: commas and doubled
# quotes inside quoted titles, a line break inside a title, an empty id and a
# last line holding only a tab.
CSV_TEXT = (
    'id,title,date,journal\n'
    '1,"A, b and ""c"" study",01/02/2019,Journal one\n'
    '2,"Two\nlines",2020-01-01,Journal two\n'
    ',Third title,25/05/2020,  Journal three  \n'
    '\t\n'
)

JSON_TEXT = """[
  {"id": 10, "title": "Ten", "date": "1 January 2020", "journal": "J"},
  {"id": "11", "title": "Eleven", "date": "2020-01-02", "journal": "J"},
  {"id": 12.0, "title": "Twelve", "date": "2020-01-03", "journal": "J"},
  {"id": "", "title": "Thirteen", "date": "2020-01-04", "journal": "J"}
]
"""


@pytest.fixture
def paths(tmp_path):
    csv_path = tmp_path / "pubmed.csv"
    csv_path.write_text(CSV_TEXT, encoding="utf-8")
    json_path = tmp_path / "pubmed.json"
    json_path.write_text(JSON_TEXT, encoding="utf-8")
    broken = tmp_path / "broken.json"
    broken.write_text('[{"id": 1, "title": "x"', encoding="utf-8")
    return {"csv": str(csv_path), "json": str(json_path), "broken": str(broken),
            "missing": str(tmp_path / "absent.csv"), "out": str(tmp_path / "out")}


def test_csv_read(spark, paths):
    rows = files.read_csv(spark, paths["csv"]).collect()
    assert [r.title for r in rows] == ['A, b and "c" study', "Two\nlines", "Third title"]
    assert rows[2].id is None


def test_json_read_keeps_number_text(spark, paths):
    rows = files.read_json(spark, paths["json"]).select("id", "title").collect()
    assert [r.id for r in rows] == ["10", "11", "12.0", ""]


def test_broken_and_missing(spark, paths):
    with pytest.raises(Exception):
        files.read_json(spark, paths["broken"]).collect()
    assert files.read_json(spark, paths["broken"], tolerant=True).count() == 0
    with pytest.raises(SourceMissing):
        files.read_csv(spark, paths["missing"])


def test_merge_files_and_clean(spark, paths):
    merged, missing = merge.merge_sources(
        spark,
        [Source("pubmed", paths["csv"], "csv"), Source("pubmed_json", paths["json"], "json"),
         Source("extra", paths["missing"], "csv")],
        on_missing="skip",
    )
    assert missing == ["extra"]
    clean = cleaning.clean_pubmed(merged)
    order = [r.title for r in clean.orderBy(*merge.merge_order(clean, ["pubmed", "pubmed_json"])).collect()]
    assert order == ['A, b and "c" study', "Two\nlines", "Third title", "Ten", "Eleven", "Twelve", "Thirteen"]
    rows = {r.title: r for r in clean.collect()}
    assert rows["Third title"].journal == "Journal three"
    assert rows["Third title"].id != "" and rows["Thirteen"].id != ""
    assert str(rows['A, b and "c" study'].date) == "2019-01-02"


def test_csv_round_trip_keeps_text(spark, paths):
    df = spark.createDataFrame(
        [("a", " lead", "tail ", "x,y"), ("b", "", None, 'q"uote'), ("c", "line\r\nbreak", "\ttab", "é™")],
        "k string, a string, b string, c string",
    )
    files.write_csv(df, paths["out"])
    back = files.read_csv(spark, paths["out"], files.string_schema(df.columns))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_file_pipeline(spark, paths, tmp_path):
    from medgraph.plans import graph_job

    drugs = tmp_path / "drugs.csv"
    # A made-up dictionary: an all-digit code, a repeated code and an unmatched name.
    drugs.write_text("atccode,drug\nA1,THIRD\n7410258,twelve\nA1,Ten\nZ9,NOWHERE\n", encoding="utf-8")
    trials = tmp_path / "trials.csv"
    trials.write_text(
        'id,scientific_title,date,journal\nNCT1,"Ten trial, phase 2",27 April 2020,J\n'
        ',Twelve again,2020-02-01,J\nNCT3,  ,2020-02-01,J\n',
        encoding="utf-8",
    )
    out = str(tmp_path / "graph_out")
    g = graph_job.run_pipeline_from_files(
        spark, str(drugs), [Source("pubmed", paths["csv"], "csv"), Source("pubmed_json", paths["json"], "json")],
        str(trials), out,
    )
    rows = {r.atccode: r for r in g.collect()}
    assert set(rows) == {"A1", "7410258", "Z9"}
    assert [m.title for m in rows["A1"].pubmed] == ["Ten"]
    assert [m.title for m in rows["A1"].clinical_trials] == ["Ten trial, phase 2"]
    assert [m.title for m in rows["7410258"].pubmed] == ["Twelve"]
    assert rows["7410258"].clinical_trials[0].id != ""
    assert rows["Z9"].pubmed == [] and rows["Z9"].clinical_trials == []
    assert rows["A1"].drug_line < rows["7410258"].drug_line


def test_json_lines_and_shared_csv_files(spark, tmp_path):
    lines = tmp_path / "lines.json"
    lines.write_text("\n" + "\n".join(f'{{"id": {k}, "title": "t{k}"}}' for k in range(2000)) + "\n", encoding="utf-8")
    assert files.read_json(spark, str(lines)).count() == 2000
    single = tmp_path / "single.json"
    single.write_text('{\n "id": 1,\n "title": "x"\n}\n', encoding="utf-8")
    assert [r.id for r in files.read_json(spark, str(single)).collect()] == ["1"]
    plain = tmp_path / "plain"
    plain.mkdir()
    for name, first in (("a.csv", 0), ("b.csv", 3000)):
        (plain / name).write_text("id,title\n" + "".join(f"{k},t\n" for k in range(first, first + 3000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = files.read_csv(spark, str(plain), multi_line=False)
        assert rows.rdd.getNumPartitions() > 4
        assert [int(r.id) + 1 for r in files.with_split_order(rows).orderBy("line_no").collect()] == list(range(1, 6001))
        ordered = files.load_source(spark, Source("l", str(lines), "json")).orderBy("line_no").collect()
        assert [(int(r.id) + 1, r.line_no) for r in ordered] == [(k, k) for k in range(1, 2001)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_pipeline_options(spark, paths, tmp_path):
    from medgraph.plans import graph_job

    drugs, trials = tmp_path / "drugs.csv", tmp_path / "trials.csv"
    drugs.write_text("atccode,drug\nA1,Ten\n", encoding="utf-8")
    trials.write_text("id,scientific_title,date,journal\nN1,Ten,2020-01-01,J\n", encoding="utf-8")
    out = str(tmp_path / "graph_out")
    listed = [Source("broken", paths["broken"], "json"), Source("pubmed_json", paths["json"], "json"),
              Source("absent", paths["missing"], "csv"), Source("notes", paths["csv"], "xml")]

    def run(**options):
        return graph_job.run_pipeline_from_files(spark, str(drugs), listed, str(trials), out, **options)

    def outputs():
        return sorted((str(f), f.stat().st_mtime_ns) for f in (tmp_path / "graph_out").rglob("*"))

    assert [m.title for m in run(on_error="skip", strict_dates=True).first().pubmed] == ["Ten"]
    skipped = {r.file: r.reason for r in spark.read.parquet(f"{out}/skipped_files").collect()}
    assert skipped == {"broken": "broken", "absent": "missing", "notes": "unknown format"}
    before = outputs()
    with pytest.raises(Exception):
        run()
    trials.write_text("id,scientific_title,date,journal\nN1,,someday,J\n", encoding="utf-8")
    with pytest.raises(cleaning.UnreadableDate):
        run(on_error="skip", strict_dates=True)
    assert outputs() == before


def test_json_arrays_are_staged_without_a_search_for_their_columns(spark, tmp_path, monkeypatch):
    rows = [{"id": 7, "title": "b", "date": "2020-01-01", "journal": "J", "more": {"x": 1}}, {"id": None, "title": "a"}]
    schemas = []
    load = merge.load_source

    def recorded(session, source, schema=None):
        schemas.append(schema)
        return load(session, source, schema)

    monkeypatch.setattr(merge, "load_source", recorded)
    for name, given, want in (("plain", {}, [1, 2]), ("numbered", {"line_no": 5}, [5, 5])):
        (tmp_path / f"{name}.json").write_text(json.dumps([r | given for r in rows], indent=1))
        source = merge.Source(name, str(tmp_path / f"{name}.json"), "json")
        parts, _ = merge.stage_files(spark, [source], str(tmp_path / f"staged-{name}"))
        got = parts[0].orderBy("line_no", "title").collect()
        assert [r.line_no for r in got] == want
        assert {(r.id, r.title, r.date, r.journal) for r in got} == {("7", "b", "2020-01-01", "J"), (None, "a", None, None)}
    assert schemas and None not in schemas
