"""Sales reports against their reference SQL run by DuckDB on the same tables."""

import math
from decimal import Decimal

import duckdb
import pytest
from medgraph.plans import catalog

TABLES = ["retail_transactions", "product_nomenclature"]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    return value


def test_days_cover_the_year(spark, data_root):
    root = f"{data_root}/odd"
    sold = {r.date for r in catalog.daily_revenue_2019(spark, root).collect()}
    empty = {r.date for r in catalog.days_without_sales_2019(spark, root).collect()}
    assert not sold & empty and len(sold | empty) == 365


def test_client_category_revenue_by_hand(spark, tmp_path):
    """Three clients, a product listed twice, an unknown product and dates at both edges."""
    lines = [
        ("2019-01-01", 1, 10, "5.00", 2), ("2019-12-31", 1, 20, "3.50", 1), ("2018-12-31", 1, 10, "99.00", 1),
        ("2019-06-01", 2, 30, "4.00", 1), ("2019-06-01", 3, 99, "8.00", 1), ("2019-06-02", 2, 10, "1.00", -1),
    ]
    spark.createDataFrame(lines, "date string, client_id long, prop_id long, price string, prod_qty int").selectExpr(
        "cast(date as date) date", "client_id", "prop_id", "cast(price as decimal(12,2)) prod_price", "prod_qty",
        "timestamp '2020-01-01' loaded_at").write.parquet(f"{tmp_path}/retail_transactions.parquet")
    spark.createDataFrame(
        [(10, "MEUBLE"), (20, "DECO"), (20, "DECO"), (30, "JARDIN")], "product_id long, product_type string"
    ).write.parquet(f"{tmp_path}/product_nomenclature.parquet")
    got = {tuple(r) for r in catalog.client_category_revenue_2019(spark, str(tmp_path)).select(
        "client_id", "ventes_meuble", "ventes_deco").collect()}
    assert got == {(1, Decimal("10.00"), Decimal("7.00")), (2, Decimal("-1.00"), Decimal("0.00"))}
