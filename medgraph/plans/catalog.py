"""Ready-made jobs over a folder of raw tables, one function per report.

Each function takes a session and the folder holding the raw tables
(``drugs``, ``pubmed``, ``pubmed_json``, ``trials``, ``retail_transactions``,
``product_nomenclature``) and returns a lazy DataFrame.  Jobs that write
tables put them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.functions.dates import free_text_shape, parse_date, parse_free_text_date
from medgraph.functions.text import WHITESPACE_CHARS, clean_text, decode_hex_escapes, strip_hex_escapes
from medgraph.operators import (
    activity,
    baskets,
    cleaning,
    clients,
    graph,
    journals,
    mentions,
    network,
    publication_links,
    quality,
    sales,
    spellings,
)
from medgraph.operators.merge import as_raw_text, json_export_rows
from medgraph.plans import graph_job
from medgraph.plans.publications import PublicationFlow
from medgraph.session import work_dir
from medgraph.sources import files
from medgraph.sources.records import flatten_struct, malformed_records, parse_records
from medgraph.sources.tables import RawTables

YEAR_2019 = ("2019-01-01", "2019-12-31")
FULL_HISTORY = ("2018-07-01", "2020-06-30")
CUSTOM_RANGE = ("2019-07-01", "2020-06-30")
CUSTOM_CATEGORIES = ("MEUBLE", "DECO", "LUMINAIRE")


# --- cleaning and validation -------------------------------------------------

# Reference SQL (DuckDB, raw tables registered under their names) for some of
# the jobs below, used by tests as an independent statement of their results.
_WS_SQL = "concat(" + ", ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"
_ESCAPES_SQL = r"'\\{1,2}x[0-9a-fA-F]{2} ?'"


def _clean_sql(column: str) -> str:
    return f"regexp_replace(trim(coalesce({column}, ''), {_WS_SQL}), {_ESCAPES_SQL}, '', 'g')"


STRIP_HEX_ESCAPES_SQL = (
    f"SELECT line_no, regexp_replace(title, {_ESCAPES_SQL}, '', 'g') AS title FROM pubmed"
)

CLEAN_TEXT_COLUMNS_SQL = (
    f"SELECT line_no, {_clean_sql('title')} AS title, {_clean_sql('journal')} AS journal FROM pubmed"
)

EFFECTIVE_DRUG_NAMES_SQL = """
SELECT atccode, arg_max_null(drug, line_no) AS drug, MIN(line_no) AS first_line,
       MAX(line_no) AS last_line, COUNT(*) AS lines
FROM drugs
GROUP BY atccode
"""

MALFORMED_JSON_RECORDS_SQL = """
SELECT line_no, record
FROM pubmed_json
WHERE NOT COALESCE(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, FALSE)
"""

def strip_hex_escapes_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw PubMed titles with literal byte escapes deleted."""
    return RawTables(spark, root).pubmed.select("line_no", strip_hex_escapes("title").alias("title"))


def decoded_titles(spark: SparkSession, root: str) -> DataFrame:
    """Raw publication titles with literal byte escapes turned back into characters."""
    flow = PublicationFlow(spark, root)
    trials = as_raw_text(flow.raw.trials.withColumnRenamed("scientific_title", "title"), "trials")
    return flow.merged.unionByName(trials).select("origin", "line_no", decode_hex_escapes("title").alias("title"))


def clean_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw PubMed titles and journals cleaned: null to '', edges stripped, escapes deleted."""
    return RawTables(spark, root).pubmed.select(
        "line_no", clean_text("title").alias("title"), clean_text("journal").alias("journal")
    )


def _raw_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    json_rows = parse_records(raw.pubmed_json, ["date"])
    return (
        raw.pubmed.select(F.lit("pubmed").alias("origin"), "line_no", "date")
        .unionByName(json_rows.select(F.lit("pubmed_json").alias("origin"), "line_no", "date"))
        .unionByName(raw.trials.select(F.lit("trials").alias("origin"), "line_no", "date"))
    )


def normalized_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw publication date parsed: ``origin, line_no, date``."""
    return _raw_dates(spark, root).select("origin", "line_no", parse_date("date").alias("date"))


def invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw publication rows whose date cannot be read, with the text as delivered."""
    return _raw_dates(spark, root).where(parse_date("date").isNull()).select(
        "origin", "line_no", F.col("date").alias("raw_date")
    )


def invalid_dates_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Clean the publications and write the rows with unreadable dates beside them; return those."""
    out, flow = work_dir(spark, "clean-publications"), PublicationFlow(spark, root)
    graph_job.clean_pubmed_job(flow.merged, f"{out}/clean_pubmed")
    graph_job.clean_trials_job(flow.raw.trials, f"{out}/clean_trials")
    graph_job.write_table(invalid_dates(spark, root), f"{out}/invalid_dates")
    return spark.read.parquet(f"{out}/invalid_dates")


def free_text_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw publication dates read by a free-text reader, with the strict reading beside it.

    ``date`` is the first real date found anywhere in the text, ``shape`` names
    the layout that produced it and ``strict_date`` is the whole-value reading
    of the cleaning step, so the two can be compared.
    """
    return _raw_dates(spark, root).select(
        "origin", "line_no", F.col("date").alias("raw_date"),
        parse_free_text_date("date").alias("date"),
        free_text_shape("date").alias("shape"),
        parse_date("date").alias("strict_date"),
    )


def backfilled_ids(spark: SparkSession, root: str) -> DataFrame:
    """Kept PubMed CSV rows with ids: existing ones as delivered, missing ones generated."""
    raw = RawTables(spark, root).pubmed
    cleaned = cleaning.clean_table(
        raw, text=["title", "journal"], dates=["date"], required=["title", "journal"],
        id_column="id", hash_columns=["date", "journal", "title"], generated_flag="generated",
    )
    return cleaned.select("line_no", "id", "generated")


def publication_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids labelling more than one different cleaned article."""
    return quality.id_conflicts(PublicationFlow(spark, root).clean_pubmed)


def duplicate_publications(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical cleaned PubMed records across both exports."""
    return quality.duplicate_records(PublicationFlow(spark, root).clean_pubmed)


def publication_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw publication table: rows read, malformed, dropped, unreadable dates, kept."""
    raw = RawTables(spark, root)
    return quality.cleaning_report(raw.pubmed, raw.pubmed_json, raw.trials)


def clean_trials(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned clinical trials, written to a fresh target and read back."""
    target = work_dir(spark, "clean-trials") + "/clean_trials"
    graph_job.clean_trials_job(RawTables(spark, root).trials, target, mode="ignore")
    return spark.read.parquet(target)


def merged_pubmed(spark: SparkSession, root: str) -> DataFrame:
    """Both PubMed exports merged as raw text, written with the malformed-record list."""
    raw = RawTables(spark, root)
    out = work_dir(spark, "merge-pubmed")
    graph_job.write_table(malformed_records(raw.pubmed_json), out + "/malformed_pubmed_json")
    graph_job.write_table(
        as_raw_text(raw.pubmed, "pubmed").unionByName(json_export_rows(raw.pubmed_json, "pubmed_json")),
        out + "/merged_pubmed",
    )
    return spark.read.parquet(out + "/merged_pubmed")


def clean_pubmed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned PubMed rows, written to a fresh target and read back."""
    target = work_dir(spark, "clean-pubmed") + "/clean_pubmed"
    graph_job.clean_pubmed_job(PublicationFlow(spark, root).merged, target, mode="ignore")
    return spark.read.parquet(target)


def parsed_pubmed_json(spark: SparkSession, root: str) -> DataFrame:
    """Valid JSON PubMed records as rows of text fields."""
    return parse_records(RawTables(spark, root).pubmed_json)


def malformed_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON PubMed records that are not valid JSON objects, written as a quarantine table."""
    target = work_dir(spark, "malformed-json") + "/quarantine"
    graph_job.write_table(malformed_records(RawTables(spark, root).pubmed_json), target)
    return spark.read.parquet(target)


def flattened_pubmed_json(spark: SparkSession, root: str) -> DataFrame:
    """Valid JSON PubMed records with nested ``meta`` flattened into dotted columns."""
    schema = (
        "id string, title string, date string, journal string, "
        "meta struct<lang: string, keywords: array<string>, "
        "source: struct<db: string, batch: string>>"
    )
    raw = RawTables(spark, root).pubmed_json
    exact = parse_records(raw, keep=("line_no", "record"))
    return flatten_struct(exact.withColumn("meta", F.from_json("record", schema)["meta"]).drop("record"))


def publications_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned PubMed rows written as CSV with a header and read back as text."""
    path = work_dir(spark, "csv-round-trip") + "/clean_pubmed_csv"
    clean = PublicationFlow(spark, root).clean_pubmed
    files.write_csv(clean.withColumn("date", F.date_format("date", "yyyy-MM-dd")), path)
    back = files.read_csv(spark, path, files.string_schema(cleaning.PUBLICATION_COLUMNS))
    return back.select(
        "origin", F.col("line_no").cast("bigint").alias("line_no"), "id", "title",
        F.to_date("date", "yyyy-MM-dd").alias("date"), "journal",
    )


# --- mentions and the graph ---------------------------------------------------

def drug_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Drug codes linked to the cleaned publications whose titles contain the name."""
    return PublicationFlow(spark, root).mentions


def drug_mentions_qgram(spark: SparkSession, root: str) -> DataFrame:
    """The same mentions computed with the q-gram blocking join used for large dictionaries."""
    return PublicationFlow(spark, root, method="qgram").mentions


def drug_mentions_regex(spark: SparkSession, root: str) -> DataFrame:
    """Mentions where each drug name is a case-insensitive regular expression."""
    return PublicationFlow(spark, root, match="regex").mentions


def effective_drug_names(spark: SparkSession, root: str) -> DataFrame:
    """One row per drug code with the name on its last line and its line span."""
    return PublicationFlow(spark, root).drugs.select(
        "atccode", "drug", "first_line", "last_line", "lines"
    )


def drug_name_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drug codes where one effective name contains the other."""
    return mentions.name_overlaps(PublicationFlow(spark, root).drugs)


def journal_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Journal spellings that differ only by case or spacing, over cleaned publications."""
    return quality.journal_name_variants(PublicationFlow(spark, root).publications)


def _clean_scans(flow: PublicationFlow) -> DataFrame:
    return cleaning.clean_pubmed(as_raw_text(flow.raw.pubmed_scans, "pubmed_scans"))


def unified_journals(spark: SparkSession, root: str) -> DataFrame:
    """All publications, scanned issues included, with one common spelling per journal."""
    flow = PublicationFlow(spark, root)
    return publication_links.unify_journals(
        flow.clean_pubmed.unionByName(flow.clean_trials).unionByName(_clean_scans(flow)))


def trial_articles(spark: SparkSession, root: str) -> DataFrame:
    """Per clinical trial, the article that most likely reports its results."""
    flow = PublicationFlow(spark, root)
    return publication_links.trial_articles(flow.clean_trials, flow.clean_pubmed, _stored_mentions(spark, root))


def journal_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    """Journal names that differ only by look-alike letters, over articles, trials and scanned issues."""
    flow = PublicationFlow(spark, root)
    pubs = [df.select("journal") for df in (flow.clean_pubmed, flow.clean_trials, _clean_scans(flow))]
    return quality.journal_lookalikes(pubs[0].unionByName(pubs[1]).unionByName(pubs[2]))


def drugs_without_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Drug codes that no cleaned publication title mentions."""
    flow = PublicationFlow(spark, root)
    return journals.drugs_without_mentions(flow.drugs, flow.mentions)


def journal_count_per_drug(spark: SparkSession, root: str) -> DataFrame:
    """Distinct journals per drug code, 0 for codes never mentioned."""
    flow = PublicationFlow(spark, root)
    return journals.journal_count_per_drug(flow.drugs, flow.mentions)


def most_repeated_mention_per_drug(spark: SparkSession, root: str) -> DataFrame:
    """Per drug, its most frequent mention record; the earliest wins ties."""
    return journals.most_repeated_mention(PublicationFlow(spark, root).mentions)


def journal_of_widest_drug(spark: SparkSession, root: str) -> DataFrame:
    """A journal of the first drug appearing in the most distinct journals."""
    return journals.journal_of_widest_drug(PublicationFlow(spark, root).drugs, _stored_mentions(spark, root))


def top_journals(spark: SparkSession, root: str) -> DataFrame:
    """Journals mentioning the most distinct drugs, ties kept."""
    return journals.top_journals(PublicationFlow(spark, root).mentions)


def drug_pubmed_journals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct PubMed journals per drug with article counts."""
    return journals.drug_pubmed_journals(PublicationFlow(spark, root).mentions)


def build_drug_graph(spark: SparkSession, root: str) -> DataFrame:
    """The drug graph: per code, its ordered PubMed and trial mention lists, stored also as JSON lines."""
    out = work_dir(spark, "drug-graph")
    graph_job.write_table(PublicationFlow(spark, root).graph, f"{out}/graph")
    stored = spark.read.parquet(f"{out}/graph")
    graph_job.write_graph_json(stored, f"{out}/graph_json")
    return stored


def raw_to_drug_graph(spark: SparkSession, root: str) -> DataFrame:
    """The whole graph job from raw tables, with every intermediate table written."""
    out = work_dir(spark, "drug-graph")
    return graph_job.run_pipeline(spark, RawTables(spark, root), out)


def graph_json_export(spark: SparkSession, root: str) -> DataFrame:
    """The graph as JSON lines keyed by drug code, written as text and returned."""
    out = work_dir(spark, "graph-json")
    graph_job.write_table(PublicationFlow(spark, root).graph, f"{out}/graph")
    stored = spark.read.parquet(f"{out}/graph")
    graph_job.write_graph_json(stored, f"{out}/graph_json")
    return graph.graph_json_lines(stored)


def graph_database_export(spark: SparkSession, root: str) -> DataFrame:
    """The graph as nodes and relationships for a graph database, one written table per kind."""
    flow = PublicationFlow(spark, root)
    out = work_dir(spark, "graph-database")
    graph_job.write_table(graph.publication_links(flow.mentions), f"{out}/links")
    tables = graph.graph_database_tables(flow.drugs, spark.read.parquet(f"{out}/links"))
    for kind, table in tables.items():
        graph_job.write_table(table, f"{out}/{kind}")
    return spark.read.schema("kind string, id string, target string, label string").parquet(
        *[f"{out}/{kind}" for kind in tables])


def flatten_drug_graph(spark: SparkSession, root: str) -> DataFrame:
    """The nested graph flattened back to one row per list element."""
    return graph.flatten_graph(PublicationFlow(spark, root).graph)


def graph_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Stored graph JSON read back and flattened to mentions."""
    path = work_dir(spark, "graph-json") + "/graph_json"
    graph_job.write_graph_json(PublicationFlow(spark, root).graph, path)
    return graph.flatten_graph(graph_job.read_graph_json(spark, path))


def _stored_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The mention table written once, for questions that read it several times."""
    path = work_dir(spark, "mentions") + "/mentions"
    graph_job.write_table(PublicationFlow(spark, root).mentions, path)
    return spark.read.parquet(path)


def _targets(spark: SparkSession, root: str) -> DataFrame:
    drugs = RawTables(spark, root).drugs
    return drugs.where(F.col("line_no") == 1).select(F.col("atccode").alias("target"))


def related_drugs_for_target(spark: SparkSession, root: str) -> DataFrame:
    """Drugs sharing a PubMed journal with the drug on the dictionary's first line."""
    edges = journals.drug_pubmed_journals(_stored_mentions(spark, root))
    return journals.related_drugs_for_target(edges, _targets(spark, root))


def related_drugs_pubmed_only_for_target(spark: SparkSession, root: str) -> DataFrame:
    """As above, through journals that carry no clinical-trial mention."""
    found = _stored_mentions(spark, root)
    return journals.related_drugs_for_target(
        journals.drug_pubmed_journals(found), _targets(spark, root), journals.trial_journals(found)
    )


def related_drug_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of drugs sharing a PubMed journal."""
    return journals.related_drug_pairs(journals.drug_pubmed_journals(_stored_mentions(spark, root)))


def related_drug_pairs_pubmed_only(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of drugs sharing a PubMed journal without trial mentions."""
    found = _stored_mentions(spark, root)
    return journals.related_drug_pairs(journals.drug_pubmed_journals(found), journals.trial_journals(found))


def drug_mention_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per drug code: mentions by source, journals and mention date span."""
    flow = PublicationFlow(spark, root)
    return journals.drug_mention_summary(flow.drugs, flow.mentions)


def journal_drug_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per journal: distinct drugs, mentions by source, distinct publications."""
    return journals.journal_drug_counts(PublicationFlow(spark, root).mentions)


def drug_monthly_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mention counts per drug code and source."""
    return journals.drug_monthly_mentions(PublicationFlow(spark, root).mentions)


def drug_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drugs named in the same publication title, with counts."""
    return journals.drug_cooccurrence(PublicationFlow(spark, root).mentions)


def shared_journal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drugs with the number of PubMed journals they share."""
    return journals.shared_journal_counts(journals.drug_pubmed_journals(_stored_mentions(spark, root)))


def drug_clusters_by_journal(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of drugs linked by shared PubMed journals."""
    flow = PublicationFlow(spark, root)
    return journals.drug_clusters(journals.drug_pubmed_journals(flow.mentions))


def approx_distinct_drugs_per_journal(spark: SparkSession, root: str) -> DataFrame:
    """Per journal: mention count and approximate distinct drugs."""
    return journals.approx_distinct_drugs_per_journal(PublicationFlow(spark, root).mentions)


def closest_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Per drug, the ten drugs written about in the most similar PubMed journals."""
    return journals.closest_drugs(journals.drug_pubmed_journals(_stored_mentions(spark, root)))


def drug_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of drugs written about in the same PubMed journals."""
    return network.drug_communities(journals.drug_pubmed_journals(_stored_mentions(spark, root)))


def journal_importance(spark: SparkSession, root: str) -> DataFrame:
    """Journals with an importance that grows with that of the journals sharing their drugs."""
    return network.journal_importance(_stored_mentions(spark, root))


def drug_chains(spark: SparkSession, root: str) -> DataFrame:
    """Shortest chains of co-mentioned drugs from the least mentioned one to all others."""
    found = _stored_mentions(spark, root)
    counts = found.groupBy("atccode").agg(F.count(F.lit(1)).alias("mentions"))
    return network.drug_chains(journals.drug_cooccurrence(found), counts)


def same_article_titles(spark: SparkSession, root: str) -> DataFrame:
    """Articles delivered under slightly different titles, within and across the two exports."""
    return spellings.similar_titles(PublicationFlow(spark, root).clean_pubmed)


def mention_title_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each mention's title names the drug, and whether inside a longer word."""
    flow = PublicationFlow(spark, root)
    return mentions.title_positions(flow.drugs, flow.mentions)


def stored_graph_questions(spark: SparkSession, root: str) -> DataFrame:
    """Top journals and related drugs answered from the stored graph's JSON lines alone."""
    out = work_dir(spark, "stored-graph")
    lines = graph.graph_json_lines(PublicationFlow(spark, root).graph, keep=("atccode", "drug_line"))
    graph_job.write_table(lines, f"{out}/graph_lines")
    stored = spark.read.parquet(f"{out}/graph_lines")
    graph_job.write_table(graph.mentions_of_graph(graph.parse_graph_json(stored, "line")), f"{out}/mentions")
    target = _targets(spark, root).first()
    return journals.answers(
        stored.select("atccode", F.col("drug_line").alias("first_line")), spark.read.parquet(f"{out}/mentions"),
        target and target["target"])


def recovered_trials(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trials whose id was found on the other half of a split delivery."""
    return cleaning.recover_split_trials(RawTables(spark, root).trials)


# --- sales ----------------------------------------------------------------------

def daily_revenue_2019(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue for 2019, ascending by date."""
    return sales.daily_revenue(RawTables(spark, root).transactions, *YEAR_2019)


def daily_revenue_full_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue over the whole transaction history."""
    return sales.daily_revenue(RawTables(spark, root).transactions, *FULL_HISTORY)


def client_category_revenue_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per client, 2019 revenue on MEUBLE and on DECO products."""
    raw = RawTables(spark, root)
    return sales.client_category_revenue(raw.transactions, raw.nomenclature, *YEAR_2019)


def client_category_revenue_custom(spark: SparkSession, root: str) -> DataFrame:
    """Per client revenue on three categories from July 2019 to June 2020."""
    raw = RawTables(spark, root)
    return sales.client_category_revenue(
        raw.transactions, raw.nomenclature, *CUSTOM_RANGE, categories=CUSTOM_CATEGORIES
    )


def line_revenue_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per 2019 sale line: client, product and revenue."""
    return sales.line_revenue_in_range(RawTables(spark, root).transactions, *YEAR_2019)


def _sales_2019(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return sales.sales_with_product_type(raw.transactions, raw.nomenclature, *YEAR_2019)


def sales_with_product_type_2019(spark: SparkSession, root: str) -> DataFrame:
    """2019 sale lines with their product category."""
    return _sales_2019(spark, root)


def revenue_by_product_type_2019(spark: SparkSession, root: str) -> DataFrame:
    """2019 revenue, lines and clients per product category."""
    return sales.revenue_by_product_type(_sales_2019(spark, root))


def daily_revenue_by_category_2019(spark: SparkSession, root: str) -> DataFrame:
    """2019 revenue per day and product category."""
    return sales.daily_revenue_by_category(_sales_2019(spark, root))


def client_revenue_by_type_2019(spark: SparkSession, root: str) -> DataFrame:
    """2019 revenue per client and product category."""
    return sales.client_revenue_by_type(_sales_2019(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, lines and distinct clients over the whole history."""
    return sales.monthly_revenue(RawTables(spark, root).transactions)


def top_clients_by_revenue_2019(spark: SparkSession, root: str) -> DataFrame:
    """The 100 clients with the highest 2019 revenue."""
    return sales.top_clients(RawTables(spark, root).transactions, *YEAR_2019, k=100)


def unknown_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of products missing from the nomenclature."""
    raw = RawTables(spark, root)
    return sales.unknown_product_sales(raw.transactions, raw.nomenclature)


def duplicate_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in the nomenclature."""
    return sales.duplicate_product_ids(RawTables(spark, root).nomenclature)


def days_without_sales_2019(spark: SparkSession, root: str) -> DataFrame:
    """2019 calendar days without any sale line."""
    return sales.days_without_sales(RawTables(spark, root).transactions, *YEAR_2019)


def late_loaded_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, lines loaded late and the revenue they restate."""
    return sales.late_loaded_sales(RawTables(spark, root).transactions)


def approx_distinct_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: exact lines and approximate distinct clients."""
    return sales.approx_distinct_clients_daily(RawTables(spark, root).transactions)


def approx_median_line_revenue_by_type_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per product category: approximate median 2019 line revenue."""
    return sales.approx_median_line_revenue(_sales_2019(spark, root))


def revenue_reports_reconciliation_2019(spark: SparkSession, root: str) -> DataFrame:
    """Per 2019 sale date, why daily revenue and the client category report differ."""
    raw = RawTables(spark, root)
    return clients.reconcile_reports(raw.transactions, raw.nomenclature, *YEAR_2019)


def client_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many clients of each first month buy again in later months, and for how much."""
    return clients.cohort_retention(RawTables(spark, root).transactions)


def client_monthly_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each product category's share of a client's monthly revenue."""
    raw = RawTables(spark, root)
    return clients.monthly_category_mix(raw.transactions, raw.nomenclature)


def active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients of the last week, month and year per day, from stored daily sketches."""
    path = work_dir(spark, "active-clients") + "/daily_clients"
    graph_job.write_table(activity.daily_clients(RawTables(spark, root).transactions), path)
    return activity.active_clients(spark.read.parquet(path))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products, and product categories, that clients often buy together."""
    raw = RawTables(spark, root)
    path = work_dir(spark, "bought-together") + "/baskets"
    graph_job.write_table(baskets.baskets(raw.transactions, raw.nomenclature), path)
    return baskets.bought_together(spark.read.parquet(path))
