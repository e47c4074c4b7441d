"""Continuous loading of arriving invoice files into the warehouse tables.

Each micro-batch holds all files that arrived since the last one, however many, so
that a day's files stay together; run it once a day's delivery is complete. Lines are
grouped by arrival day and loaded day after day, in date order, with the same
rules as a daily batch job (tillroll.plans.replay). A micro-batch replayed after
a stop inserts nothing twice, because every table load only adds rows that are
not yet stored, and ids continue from the stored maximum. The arrival date that
first stored each customer is logged once per micro-batch, before the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import nan_to_null
from tillroll.plans import replay as replay_plan
from tillroll.schemas import RAW_SCHEMA
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.sink import BatchLog

FIRST_BATCH_SCHEMA = "customer_id string, first_batch_date date"


def run(spark: SparkSession, source_dir: str, wh: Warehouse, out_dir: str, checkpoint_dir: str,
        load_ts: str) -> None:
    """Load every file that has arrived, resuming from the checkpoint."""
    log = BatchLog(spark, out_dir)
    source = spark.readStream.schema(RAW_SCHEMA).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = replay_plan.batch_lines(batch.withColumn("unit_price", nan_to_null("unit_price")))
        result = replay_plan.replay(lines, wh, load_ts)
        log.write(result.customers.select("customer_id", "first_batch_date"), batch_id, "customer_batches")
        replay_plan.load_replay(result, wh)

    q = (source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stored_customers(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Stored customers with the arrival date of the batch that inserted each one."""
    firsts = BatchLog(spark, out_dir).read("customer_batches", FIRST_BATCH_SCHEMA).groupBy("customer_id").agg(
        F.min("first_batch_date").alias("first_batch_date"))
    return wh.read("customers").join(firsts, "customer_id", "left").select(
        "customer_id", "country", "first_purchase", "first_batch_date")
