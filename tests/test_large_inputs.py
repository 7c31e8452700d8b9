"""Work that has to stay in proportion to the input: no single task or batch per row, file or name."""

import json

import pytest
from pyspark.sql import functions as F

from medgraph.operators import graph, mentions
from medgraph.plans import catalog
from medgraph.plans.upserts import BatchTable
from medgraph.session import list_names
from medgraph.sources import files
from medgraph.streaming import revenue

PUBS = "source string, origin string, line_no long, id string, title string, date date, journal string"


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_large_batch_is_written_by_many_tasks(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "n long")
    table.write(spark.range(0, 100, 1, 4).select(F.col("id").alias("n"), F.lit("b").alias("batch")), ["b"])
    assert len([n for n in list_names(spark, str(tmp_path / "t/batch=b")) if n.endswith(".parquet")]) >= 4
    assert table.read().count() == 100


def test_json_arrays_in_any_encoding(spark, tmp_path):
    # Made-up records; the last file is deliberately corrupted.
    text = json.dumps([{"id": "1", "title": "é"}, {"id": "2", "title": "b"}], ensure_ascii=False)
    forms = {"plain": text.encode(), "mark": text.encode("utf-8-sig"), "wide": text.encode("utf-16-le"), "bad": text.encode("latin-1")}
    for name, data in forms.items():
        (tmp_path / f"{name}.json").write_bytes(data)
    for name in ("plain", "mark", "wide"):
        rows = files.read_json(spark, str(tmp_path / f"{name}.json"), files.string_schema(["id", "title"]), lines=False)
        assert [tuple(r) for r in rows.collect()] == [("1", "é"), ("2", "b")], name
    assert files._is_plain_utf8(spark, str(tmp_path / "plain.json"))
    assert not any(files._is_plain_utf8(spark, str(tmp_path / f"{name}.json")) for name in ("mark", "wide", "bad"))


def test_many_small_files_make_one_batch(spark, tmp_path):
    lines = spark.range(0, 40, 1, 8).selectExpr(
        "date'2020-01-01' AS date", "id AS client_id", "id AS prop_id", "CAST(1 AS decimal(12,2)) AS prod_price",
        "1 AS prod_qty", "timestamp'2020-01-01' AS loaded_at")
    lines.write.parquet(str(tmp_path / "in"))
    revenue.start_daily_revenue_stream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert list_names(spark, str(tmp_path / "out")) == ["batch_id=0"]
    assert revenue.read_daily_revenue(spark, str(tmp_path / "out")).first().lines == 40


def test_flattening_builds_the_graph_once(spark):
    drugs = spark.createDataFrame([("A", "x", 1)], "atccode string, drug string, first_line long")
    pubs = spark.createDataFrame([("pubmed", "pubmed", 1, "i", "x", None, "J")], PUBS)
    flat = graph.flatten_graph(graph.nest_graph(drugs, mentions.find_mentions(drugs, pubs)))
    assert plan_text(flat).count("collect_list") == plan_text(graph.nest_graph(drugs, mentions.find_mentions(drugs, pubs))).count("collect_list")
    assert [tuple(r) for r in flat.collect()] == [("A", "pubmed", 0, "i", "x", None, "J")]


JOURNAL_JOBS = [
    "related_drugs_for_target",
    "related_drugs_pubmed_only_for_target",
    "shared_journal_counts",
    "related_drug_pairs",
    "related_drug_pairs_pubmed_only",
    "closest_drugs",
    "drug_communities",
    "journal_importance",
]


@pytest.mark.parametrize("job", JOURNAL_JOBS)
def test_questions_on_journals_read_stored_mentions(spark, data_root, job):
    text = plan_text(getattr(catalog, job)(spark, f"{data_root}/sf0.001"))
    assert "scientific_title" not in text and "BroadcastNestedLoopJoin" not in text
