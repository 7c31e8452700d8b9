"""Daily revenue kept current while sale lines stream in.

A stateful streaming aggregation keeps one running total per sale date in the
checkpointed state store; there is no watermark, because a line may arrive
any time after its sale date and none may be dropped.  The state grows with
the number of distinct dates, not with the number of lines.  In ``update``
mode each micro-batch emits the dates it changed; ``foreachBatch`` writes them
under a folder named by the batch id with ``overwrite``, so a batch replayed
after a restart rewrites the same folder and nothing is counted twice.  The
current table is the latest emitted row of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medgraph.operators import sales
from medgraph.sources.files import stream_parquet

TRANSACTION_SCHEMA = (
    "date date, client_id bigint, prop_id bigint, prod_price decimal(12,2), "
    "prod_qty int, loaded_at timestamp"
)


def start_daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``source_dir``."""
    lines = stream_parquet(spark, source_dir, TRANSACTION_SCHEMA, files_per_batch)
    totals = sales.streaming_daily_totals(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current revenue per date: each date's row from its latest batch."""
    updates = spark.read.schema(
        "date date, ventes decimal(38,2), lines bigint, batch_id bigint"
    ).parquet(f"{output_dir}/batch_id=*")
    latest = updates.groupBy("date").agg(
        F.max_by(F.struct("ventes", "lines"), "batch_id").alias("r")
    )
    return latest.select("date", "r.ventes", "r.lines")
