"""What clients buy together: frequent sets of products and of product categories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS = "level string, items array<string>, baskets bigint, lift double"


def baskets(tx: DataFrame, nom: DataFrame) -> DataFrame:
    """What each client took home on each date: distinct ``product`` and ``category`` items.

    Returned lines do not count.  A product missing from the nomenclature is an item without
    a category; one listed in several categories belongs to all of them.
    """
    lines = tx.where(F.col("prod_qty") > 0).select("client_id", "date", "prop_id").distinct()
    types = nom.select(F.col("product_id").alias("prop_id"), "product_type").distinct()
    return lines.join(types, "prop_id", "left").groupBy("client_id", "date").agg(
        F.collect_set(F.col("prop_id").cast("string")).alias("product"), F.collect_set("product_type").alias("category"))


def bought_together(stored_baskets: DataFrame, least_share: str = "0.001") -> DataFrame:
    """Sets of two or more items found together in at least ``least_share`` of all baskets.

    Returns ``level`` (``product`` or ``category``), ``items`` in character order,
    ``baskets`` holding them all, and ``lift``: how much more often that is than if the
    items were bought independently.  ``stored_baskets`` are rows of :func:`baskets` and are
    read several times, so they should be a written table.
    """
    spark, total = stored_baskets.sparkSession, stored_baskets.count()
    found = spark.createDataFrame([], SETS)
    if not total:
        return found
    least = max(1, -(-total * Fraction(least_share).numerator // Fraction(least_share).denominator))
    for level in ("product", "category"):
        # Half a basket less, so that rounding in the share cannot raise the least count.
        search = FPGrowth(itemsCol=level, minSupport=max(0.0, (least - 0.5) / total))
        sets = search.fit(stored_baskets.select(level)).freqItemsets.withColumn("items", F.sort_array("items"))
        single = sets.where(F.size("items") == 1).select(
            F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
        several = sets.where(F.size("items") > 1)
        expected = several.select("items", F.explode("items").alias("item")).join(single, "item").groupBy("items").agg(
            F.product("share").alias("expected"))
        found = found.unionByName(several.join(expected, "items").select(
            F.lit(level).alias("level"), "items", F.col("freq").alias("baskets"),
            (F.col("freq") / total / F.col("expected")).alias("lift")))
    return found
