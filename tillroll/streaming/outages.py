"""Alerts for stores whose sales feed has gone silent.

The feed's own arrival times are the only clock: a store is silent once any line
arrives more than ``SILENCE`` after the store's last one.  Each micro-batch
writes the alerts that it raises or closes, and when every store was last heard
from, which is all that the next one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.text import clean_text
from tillroll.sources.files import path_exists

SILENCE = "72 hours"
HEARD = "store_id string, heard_at timestamp, raised boolean"
ALERTS = "store_id string, silent_since timestamp, raised_at timestamp, back_at timestamp"


def _last_heard(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    """What the newest micro-batch before ``epoch`` knew of the stores."""
    folder = f"{out_dir}/heard/epoch={epoch - 1}"
    if epoch and path_exists(spark, folder):
        return spark.read.schema(HEARD).parquet(folder)
    if not path_exists(spark, f"{out_dir}/heard"):
        return spark.createDataFrame([], HEARD)
    earlier = spark.read.schema(HEARD + ", epoch int").parquet(f"{out_dir}/heard").filter(F.col("epoch") < epoch)
    return earlier.filter(F.col("epoch") == F.lit(earlier.agg(F.max("epoch")).first()[0])).drop("epoch")


def outage_stream(lines: DataFrame, out_dir: str, checkpoint: str, silence: str = SILENCE,
                  available_now: bool = True) -> StreamingQuery:
    """Raise an alert when a store has been silent for longer than ``silence``,
    without waiting for its return, and close it when the store is back.

    ``lines`` are raw sales lines in order of arrival; a line that names a
    store counts whether it is valid or not.
    """
    spark = lines.sparkSession
    late = F.col("heard_at") + F.expr(f"interval {silence}")

    def watch(batch: DataFrame, epoch: int) -> None:
        # One row: the arrival times of a micro-batch, no more than it has files.
        clock = batch.agg(F.collect_set("loaded_at").alias("times"))
        heard = batch.select(clean_text("store_id").alias("store_id"), F.col("loaded_at").alias("heard_at"), F.lit(False).alias("raised"))
        times = (heard.filter("store_id is not null").unionByName(_last_heard(spark, out_dir, epoch))
                 .groupBy("store_id", "heard_at").agg(F.max("raised").alias("raised"))
                 .withColumn("back_at", F.lead("heard_at").over(Window.partitionBy("store_id").orderBy("heard_at")))
                 .crossJoin(F.broadcast(clock))
                 .withColumn("raised_at", F.when(~F.col("raised"), F.array_min(F.filter("times", lambda t: t > late)))).drop("times"))
        silent = times.filter((F.col("back_at").isNull() | (F.col("back_at") > late)) & (F.col("raised") | F.col("raised_at").isNotNull()))
        (silent.filter("raised_at is not null or back_at is not null")
         .select("store_id", F.col("heard_at").alias("silent_since"), "raised_at", "back_at")
         .write.mode("overwrite").parquet(f"{out_dir}/alerts/epoch={epoch}"))
        (times.filter("back_at is null").select("store_id", "heard_at", (F.col("raised") | F.col("raised_at").isNotNull()).alias("raised"))
         .write.mode("overwrite").parquet(f"{out_dir}/heard/epoch={epoch}"))

    writer = lines.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence; ``back_at`` is null while it lasts."""
    if not path_exists(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return (spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").groupBy("store_id", "silent_since")
            .agg(F.min("raised_at").alias("raised_at"), F.min("back_at").alias("back_at")))
