"""Active clients over any number of days, from one stored sketch a day.

A day's clients are summarised in a HyperLogLog sketch of at most 16 KB.  Sketches merge
without counting anyone twice, so a period is counted from its days' sketches alone, and a
batch that arrives late or twice is merged into its days without reading older sale lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# 2 ** 14 registers: a standard error of about 0.8 %.
SKETCH_SIZE = 14

# Exact distinct clients of the last 7, 30 and 365 days per date with sales.
ACTIVE_CLIENTS_SQL = """
WITH seen AS (SELECT DISTINCT date, client_id FROM retail_transactions), days AS (SELECT DISTINCT date FROM seen)
SELECT d.date, COUNT(DISTINCT CASE WHEN s.date > d.date - 7 THEN client_id END) AS clients_7,
       COUNT(DISTINCT CASE WHEN s.date > d.date - 30 THEN client_id END) AS clients_30,
       COUNT(DISTINCT client_id) AS clients_365
FROM days d JOIN seen s ON s.date <= d.date AND s.date > d.date - 365
GROUP BY d.date
"""


def daily_clients(tx: DataFrame) -> DataFrame:
    """One sketch of the buying clients per sale date: ``date, clients``."""
    return tx.groupBy("date").agg(F.hll_sketch_agg("client_id", SKETCH_SIZE).alias("clients"))


def _both(a: str | Column, b: str | Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_clients(days: DataFrame, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Approximate distinct clients in the periods that end with each date.

    ``days`` are stored rows of :func:`daily_clients`, any number per date.  Returns one row
    per date in ``days`` with a column ``clients_<n>`` for every period of n days; where the
    history is shorter, the days that exist count.

    Sketches are merged over 2, 4, 8, ... days; since days may be merged twice, any period is
    the union of two such stretches.  All days' sketches are in one task then: that is one
    row a day, however many lines were sold.
    """
    daily = days.groupBy("date").agg(F.hll_union_agg("clients").alias("clients"))
    ends = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("date"))
    merged = calendar.join(daily, "date", "left").withColumns({"sold": F.col("clients").isNotNull(), "over_1": F.col("clients")})
    in_order, width = Window.orderBy("date"), 1
    while 2 * width <= max(periods):
        span = f"over_{width}"
        merged = merged.withColumn(f"over_{2 * width}", _both(span, F.lag(span, width).over(in_order)))
        width *= 2
    for n in periods:
        width = 1 << (n.bit_length() - 1)
        span = f"over_{width}"
        whole = _both(span, F.lag(span, n - width).over(in_order)) if n > width else F.col(span)
        merged = merged.withColumn(f"clients_{n}", F.hll_sketch_estimate(whole))
    return merged.where("sold").select("date", *[f"clients_{n}" for n in periods])
