"""Jobs that write tables: write modes, tolerant merge, reruns, upserts and streams."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medgraph.operators import cleaning, mentions, merge
from medgraph.plans import catalog, graph_job
from medgraph.plans.upserts import DailyRevenueTable, MentionTable
from medgraph.sources.files import Source, SourceMissing
from medgraph.sources.tables import RawTables, table_path
from medgraph.streaming import mentions as mention_stream
from tests.conftest import rows_of


@pytest.fixture
def root(data_root):
    return f"{data_root}/sf0.001"


def test_write_modes(spark, root, tmp_path):
    trials = RawTables(spark, root).trials
    target = str(tmp_path / "clean_trials")
    graph_job.clean_trials_job(trials.where("line_no > 30"), target)
    graph_job.clean_trials_job(trials, target, mode="ignore")
    partial = rows_of(spark.read.parquet(target))
    assert partial == rows_of(cleaning.clean_trials(trials.where("line_no > 30")))
    graph_job.clean_trials_job(trials, target, mode="overwrite")
    assert rows_of(spark.read.parquet(target)) == rows_of(cleaning.clean_trials(trials))


def test_tolerant_merge(spark, root, tmp_path):
    sources = [
        Source("pubmed", table_path(root, "pubmed")),
        Source("pubmed_json", str(tmp_path / "absent.parquet"), "json_records"),
    ]
    with pytest.raises(SourceMissing):
        merge.merge_sources(spark, sources)
    merged, missing = merge.merge_sources(spark, sources, on_missing="skip")
    assert missing == ["pubmed_json"]
    assert merged.count() == RawTables(spark, root).pubmed.count()


def test_pipeline_rerun_after_stop(spark, root, tmp_path):
    out = str(tmp_path / "graph")
    raw = RawTables(spark, root)

    class Stop(Exception):
        pass

    def stop(name):
        if name == "clean_pubmed":
            raise Stop

    with pytest.raises(Stop):
        graph_job.run_pipeline(spark, raw, out, after_write=stop)
    spark.range(3).write.parquet(out + "/graph/_temporary/0")
    first = rows_of(graph_job.run_pipeline(spark, raw, out).select("atccode", "drug_line"))
    expected = catalog.build_drug_graph(spark, root)
    assert first == rows_of(expected.select("atccode", "drug_line"))
    stored = {r.atccode: r for r in spark.read.parquet(out + "/graph").collect()}
    for r in expected.collect():
        assert stored[r.atccode].pubmed == r.pubmed
        assert stored[r.atccode].clinical_trials == r.clinical_trials
    again = rows_of(graph_job.run_pipeline(spark, raw, out).select("atccode", "drug_line"))
    assert again == first
    merged = spark.read.parquet(out + "/merged_pubmed")
    assert rows_of(merged) == rows_of(catalog.PublicationFlow(spark, root).merged)
    assert rows_of(spark.read.parquet(out + "/invalid_dates")) == rows_of(catalog.invalid_dates(spark, root))
    json_back = graph_job.read_graph_json(spark, out + "/graph_json")
    assert json_back.count() == len(stored)


def test_daily_revenue_nulls(spark, tmp_path):
    schema = "date date, client_id bigint, prop_id bigint, prod_price decimal(12,2), prod_qty int"
    day = dt.date(2019, 5, 1)
    first = spark.createDataFrame([(day, 1, 1, None, 2)], schema)
    second = spark.createDataFrame([(day, 1, 1, Decimal("2.50"), 2), (dt.date(2019, 5, 2), 1, 1, None, 1)], schema)
    table = DailyRevenueTable(spark, str(tmp_path / "daily"), "2019-01-01", "2019-12-31")
    table.apply("a", first)
    assert table.read().collect()[0].ventes is None
    table.apply("b", second)
    assert {r.date: r.ventes for r in table.read().collect()} == {day: Decimal("5.00"), dt.date(2019, 5, 2): None}


def test_mention_table(spark, root, tmp_path):
    flow = catalog.PublicationFlow(spark, root)
    raw = RawTables(spark, root)
    pubs = flow.publications
    table = MentionTable(spark, str(tmp_path / "mentions"))
    table.apply("1", drugs=raw.drugs.where("line_no < 20"), pubs=pubs.where("line_no % 2 = 0"))
    table.apply("2", pubs=pubs.where("line_no % 2 = 1"))
    renamed = raw.drugs.withColumn(
        "drug", F.when(F.col("line_no") == 2, F.lit("SOMETHING ELSE")).otherwise(F.col("drug"))
    )
    table.apply("3", drugs=renamed)
    want = mentions.find_mentions(mentions.effective_drugs(renamed), pubs)
    assert rows_of(table.read()) == rows_of(want)
    table.apply("4", drugs=raw.drugs)
    assert not table.apply("4", drugs=renamed)
    assert rows_of(table.read()) == rows_of(flow.mentions)


@pytest.mark.parametrize("method", ["broadcast", "qgram"])
def test_streaming_mentions(spark, root, tmp_path, method):
    raw = RawTables(spark, root)
    dirs = {}
    for name in ("pubmed", "pubmed_json", "trials"):
        staging = tmp_path / "staging" / name
        getattr(raw, name).write.parquet(str(staging))
        target = tmp_path / "landing" / name
        target.mkdir(parents=True)
        for f in staging.glob("*.parquet"):
            f.rename(target / f.name)
        dirs[name] = str(target)
    queries = mention_stream.start_mention_stream(
        spark, raw.drugs, dirs["pubmed"], dirs["pubmed_json"], dirs["trials"],
        str(tmp_path / "out"), str(tmp_path / "ckpt"), method=method,
    )
    for q in queries:
        q.awaitTermination()
    got = mention_stream.read_mentions(spark, str(tmp_path / "out"))
    assert rows_of(got) == rows_of(catalog.drug_mentions(spark, root))
    bad = spark.read.parquet(str(tmp_path / "out" / "malformed_pubmed_json"))
    assert rows_of(bad) == rows_of(catalog.malformed_json(spark, root))


def test_unfinished_target_is_written_again(spark, tmp_path):
    from medgraph.plans.graph_job import write_table

    target = f"{tmp_path}/table"
    spark.range(3).write.parquet(f"{target}/_temporary/0")
    write_table(spark.range(5), target, "ignore")
    write_table(spark.range(7), target, "ignore")
    assert spark.read.parquet(target).count() == 5
    write_table(spark.range(7), target, "overwrite")
    assert spark.read.parquet(target).count() == 7


def test_mentions_of_changed_publications_and_returning_names(spark, tmp_path):
    pub = "source string, origin string, line_no long, id string, title string, date date, journal string"

    def pubs(*titles):
        return spark.createDataFrame([("pubmed", "pubmed", k, "x", t, None, "J") for k, t in titles], pub)

    def drugs(*names):
        return spark.createDataFrame(list(names), "line_no long, atccode string, drug string")

    table = MentionTable(spark, str(tmp_path / "mentions"))
    assert table.read().count() == 0
    table.apply("a:1", drugs=drugs((1, "A", "alpha"), (2, "B", "beta")), pubs=pubs((1, "Alpha and beta"), (2, "gamma")))
    table.apply("a:2", drugs=drugs((1, "A", "gamma"), (2, "B", "beta")))
    assert {(r.atccode, r.line_no) for r in table.read().collect()} == {("A", 2), ("B", 1)}
    table.apply("a:3", drugs=drugs((1, "A", "alpha"), (2, "B", "beta")))
    assert sorted((r.atccode, r.line_no) for r in table.read().collect()) == [("A", 1), ("B", 1)]
    table.apply("a:4", pubs=pubs((1, "Only alpha now")))
    assert not table.apply("a:4", pubs=pubs((1, "beta")))
    assert [(r.atccode, r.title) for r in table.read().collect()] == [("A", "Only alpha now")]


def test_interrupted_exchange_is_finished(spark, tmp_path):
    # What a run leaves that stopped after setting the old table aside.
    spark.range(3).write.parquet(f"{tmp_path}/table.old-1")
    spark.range(5).write.parquet(f"{tmp_path}/table.new-1")
    spark.range(9).write.parquet(f"{tmp_path}/table.new-0")
    graph_job.write_table(spark.range(7), f"{tmp_path}/table", "ignore")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5
