"""Publication jobs against their reference SQL run by DuckDB on the same tables."""

from collections import Counter

import duckdb
import pytest

from medgraph.plans import catalog

TABLES = ["drugs", "pubmed", "pubmed_json", "trials"]

CASES = {
    "strip_hex_escapes": (catalog.strip_hex_escapes_report, catalog.STRIP_HEX_ESCAPES_SQL),
    "clean_text_columns": (catalog.clean_text_report, catalog.CLEAN_TEXT_COLUMNS_SQL),
    "effective_drug_names": (catalog.effective_drug_names, catalog.EFFECTIVE_DRUG_NAMES_SQL),
    "malformed_json_records": (catalog.malformed_json, catalog.MALFORMED_JSON_RECORDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    root = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = Counter(map(tuple, cur.fetchall()))
    df = job(spark, root)
    assert df.columns == cols
    assert Counter(tuple(r[c] for c in cols) for r in df.collect()) == want
