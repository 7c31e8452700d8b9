"""Incrementally maintained tables: daily revenue and drug mentions.

Each is a Parquet table with one partition per delivered batch.  A batch writes its own
partition and nothing else, whatever the table's size; reading combines the partitions.
The last thing a batch writes marks it as applied, so a redelivered batch changes
nothing, and one that was stopped half-way is written again over its own remains.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medgraph.operators import mentions as mention_ops
from medgraph.operators import sales
from medgraph.session import list_names

MARK = "applied_mark"


class BatchTable:
    """A Parquet table partitioned by batch; each partition has one marking row of its own."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(f"{columns}, {MARK} boolean, batch string")

    def batches(self) -> set[str]:
        """Ids of the batches written so far, read from the partitions' names."""
        names = list_names(self.spark, self.path)
        return {unquote(name.split("=", 1)[1]) for name in names if name.startswith("batch=")}

    def write(self, rows: DataFrame, batch_ids: list[str]) -> None:
        """Write the rows of ``batch_ids``, named in column ``batch``, each to its own partition.

        Many batches are gathered first, to get one file each.  A single one may be large: every
        task writes what it has, and later batches can read it with as many tasks.
        """
        marks = self.spark.createDataFrame([(b, True) for b in batch_ids], f"batch string, {MARK} boolean")
        marked = rows.withColumn(MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)
        marked = marked.select(*self.schema.names)
        if len(batch_ids) > 1:
            marked = marked.repartition("batch")
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path)

    def read(self) -> DataFrame:
        """All batches' rows, with the column ``batch``."""
        if not self.batches():
            return self.spark.createDataFrame([], self.schema).drop(MARK)
        return self.spark.read.schema(self.schema).parquet(self.path).where(~F.col(MARK)).drop(MARK)


class DailyRevenueTable:
    """Stored revenue per sale date in a range, kept current batch by batch."""

    def __init__(self, spark: SparkSession, path: str, start: str, end: str):
        self.start, self.end = start, end
        self.stored = BatchTable(spark, path, "date date, ventes decimal(38,2)")

    def read(self) -> DataFrame:
        """Revenue per date over all batches; null where every line lacks a price or quantity."""
        return self.stored.read().groupBy("date").agg(F.sum("ventes").cast(sales.MONEY).alias("ventes"))

    def apply(self, batch_id: str, lines: DataFrame) -> bool:
        """Add one batch of sale lines; returns False when it was already applied."""
        return self.apply_each(lines.withColumn("batch", F.lit(batch_id)), [batch_id]) == [batch_id]

    def apply_each(self, lines: DataFrame, batch_ids: list[str]) -> list[str]:
        """Add the batches named in column ``batch``, summed per date, in one job.

        Returns the batches that were not applied before; the lines of others are ignored.
        """
        known = self.stored.batches()
        fresh = [b for b in batch_ids if b not in known]
        if fresh:
            daily = lines.where(F.col("batch").isin(fresh) & sales.in_range(self.start, self.end)).groupBy(
                "batch", "date").agg(F.sum(sales.line_revenue()).cast(sales.MONEY).alias("ventes"))
            self.stored.write(daily, fresh)
        return fresh


class MentionTable:
    """Stored drug mentions kept current as publications and the dictionary change.

    Every batch has a sequence number.  New publications are matched against the current
    names, and names that are new or changed against the publications stored before; both
    go to the batch's own partition.  A stored mention remembers the name it was found
    with and the publication's batch, so reading drops those of a former name or of a
    publication delivered again since.
    """

    def __init__(self, spark: SparkSession, path: str):
        names = "atccode string, drug string, seq bigint"
        pubs = ("source string, origin string, line_no bigint, id string, title string, "
                "date date, journal string")
        self.names = BatchTable(spark, f"{path}/names", names)
        self.publications = BatchTable(spark, f"{path}/publications", f"{pubs}, seq bigint")
        # Written last: a batch found here is complete.
        self.mentions = BatchTable(spark, f"{path}/mentions",
                                   f"atccode string, {pubs}, drug string, pub_seq bigint, seq bigint")

    def _names_before(self, seq: int) -> DataFrame:
        """The latest dictionary with a sequence number below ``seq``."""
        names = self.names.read().where(F.col("seq") < seq)
        latest = names.agg(F.max("seq").alias("seq"))
        return names.join(F.broadcast(latest), "seq").select("atccode", "drug")

    def read(self) -> DataFrame:
        """Mentions of the current names in the current publications."""
        following = len(self.mentions.batches()) + 1
        names = self._names_before(following)
        current = self.publications.read().groupBy("origin", "line_no").agg(F.max("seq").alias("pub_seq"))
        valid = self.mentions.read().join(names, ["atccode", "drug"], "left_semi").join(
            current, ["origin", "line_no", "pub_seq"], "left_semi")
        # A name that was dropped and came back has been searched for twice.
        again = Window.partitionBy("atccode", "origin", "line_no")
        return valid.withColumn("latest", F.max("seq").over(again)).where("seq = latest").select(
            *mention_ops.MENTION_COLUMNS)

    def apply(self, batch_id: str, drugs: DataFrame | None = None, pubs: DataFrame | None = None,
              method: str = "auto") -> bool:
        """Add one batch: a full raw dictionary and/or cleaned publications.

        Returns False when the batch was already applied.
        """
        applied = self.mentions.batches()
        if batch_id in applied:
            return False
        seq = len(applied) + 1
        batch, number = F.lit(batch_id).alias("batch"), F.lit(seq).cast("long")
        names = self._names_before(seq)
        found = None
        if drugs is not None:
            before = names.select("atccode", F.col("drug").alias("former"), F.lit(True).alias("known"))
            self.names.write(mention_ops.effective_drugs(drugs).select("atccode", "drug", number.alias("seq"), batch),
                             [batch_id])
            names = self._names_before(seq + 1)
            changed = names.join(before, "atccode", "left").where(
                F.col("known").isNull() | ~F.col("drug").eqNullSafe(F.col("former"))).select("atccode", "drug")
            earlier = self.publications.read().where(F.col("seq") < seq).withColumnRenamed("seq", "pub_seq")
            found = mention_ops.find_mentions(changed, earlier, method=method, extra=("drug", "pub_seq"))
        if pubs is not None:
            self.publications.write(pubs.select("*", number.alias("seq"), batch), [batch_id])
            arrived = self.publications.read().where(F.col("seq") == seq).withColumnRenamed("seq", "pub_seq")
            fresh = mention_ops.find_mentions(names, arrived, method=method, extra=("drug", "pub_seq"))
            found = fresh if found is None else found.unionByName(fresh)
        if found is None:
            raise ValueError("a batch needs a dictionary or publications")
        self.mentions.write(found.select("*", number.alias("seq"), batch), [batch_id])
        return True
