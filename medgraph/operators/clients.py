"""How clients buy over time: retention by first month, and their mix of categories.

Sale lines are summed per client and month first, so later steps see at most one
row per client, month and category however much a client buys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.operators.sales import MONEY, in_range, line_revenue


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per first month of buying and months since: active clients, cohort size and revenue.

    A client is active in every month with a sale line, whatever its price or quantity.
    """
    monthly = tx.groupBy("client_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(line_revenue()).cast(MONEY).alias("ventes"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    since = F.months_between("month", "cohort").cast("int")
    active = placed.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("ventes").cast(MONEY).alias("ventes"))
    first_month = F.when(F.col("months_since") == 0, F.col("clients"))
    return active.withColumn("cohort_size", F.max(first_month).over(Window.partitionBy("cohort"))).select(
        "cohort", "months_since", "clients", "cohort_size", "ventes")


def monthly_category_mix(tx: DataFrame, nom: DataFrame) -> DataFrame:
    """Revenue per client, month and product category, and its share of the client's month.

    A product listed twice counts twice and unknown products are left out.  The share is
    null where the month's total is 0 or nothing in the category has a price.
    """
    products = nom.select(F.col("product_id").alias("prop_id"), "product_type")
    sums = tx.join(products, "prop_id").groupBy(
        "client_id", F.trunc("date", "month").alias("month"), "product_type"
    ).agg(F.sum(line_revenue()).cast(MONEY).alias("ventes"))
    total = F.sum("ventes").over(Window.partitionBy("client_id", "month"))
    return sums.withColumn("total", total).select(
        "client_id", "month", "product_type", "ventes",
        F.when(F.col("total") != 0, F.col("ventes").cast("double") / F.col("total").cast("double")).alias("share"))


def reconcile_reports(
    tx: DataFrame, nom: DataFrame, start: str, end: str, categories: tuple[str, ...] = ("MEUBLE", "DECO")
) -> DataFrame:
    """Per sale date, why daily revenue and revenue on ``categories`` differ.

    ``ventes - unknown_products + relisted - other_types = reported`` holds exactly:
    sales of unlisted products are lost by the category report, products listed more
    than once are counted again, and other categories are not reported.  ``reloaded``
    is the revenue of sale lines that repeat another one in every column.
    """
    lines = tx.where(in_range(start, end)).groupBy(*tx.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    reported = F.coalesce(F.col("product_type").isin(*categories), F.lit(False))
    listed = nom.groupBy(F.col("product_id").alias("prop_id")).agg(
        F.count(F.lit(1)).cast("int").alias("listings"), F.count_if(reported).cast("int").alias("reported"))
    joined = lines.join(listed, "prop_id", "left").withColumn("vente", line_revenue() * F.col("copies"))

    def total(times: Column) -> Column:
        return F.coalesce(F.sum(F.col("vente") * times), F.lit(0)).cast(MONEY)

    return joined.groupBy("date").agg(
        total(F.lit(1)).alias("ventes"),
        total(F.when(F.col("listings").isNull(), 1)).alias("unknown_products"),
        total(F.col("listings") - 1).alias("relisted"),
        total(F.col("listings") - F.col("reported")).alias("other_types"),
        total(F.col("reported")).alias("reported"),
        F.coalesce(F.sum(line_revenue() * (F.col("copies") - 1)), F.lit(0)).cast(MONEY).alias("reloaded"),
    )
