"""Plan properties: no Python evaluation, the intended join strategies, and
results that do not depend on partition counts or file splits."""

from collections import Counter

import pytest

from medgraph.plans import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    "drug_mentions", "build_drug_graph", "journal_of_widest_drug", "top_journals",
    "related_drug_pairs", "drug_cooccurrence", "most_repeated_mention_per_drug",
    "publication_cleaning_report", "normalized_dates", "parsed_pubmed_json",
    "daily_revenue_2019", "client_category_revenue_2019", "monthly_revenue",
    "late_loaded_sales", "top_clients_by_revenue_2019",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS)
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(getattr(catalog, job)(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_mention_join_broadcasts_the_dictionary(spark, data_root):
    text = plan_text(catalog.drug_mentions(spark, f"{data_root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" in text and "BroadcastExchange" in text


def test_qgram_join_is_an_equi_join(spark, data_root):
    text = plan_text(catalog.drug_mentions_qgram(spark, f"{data_root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_date_range_reaches_the_scan(spark, data_root):
    df = catalog.daily_revenue_2019(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2019-01-01)" in text and "LessThanOrEqual(date,2019-12-31)" in text


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/sf0.01"
    before = {j: _rows(getattr(catalog, j)(spark, root)) for j in ("drug_mentions", "most_repeated_mention_per_drug", "client_category_revenue_2019")}
    graph_before = {r.atccode: (r.pubmed, r.clinical_trials) for r in catalog.build_drug_graph(spark, root).collect()}
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        for job, rows in before.items():
            assert _rows(getattr(catalog, job)(spark, root)) == rows
        graph_after = {r.atccode: (r.pubmed, r.clinical_trials) for r in catalog.build_drug_graph(spark, root).collect()}
        assert graph_after == graph_before
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
