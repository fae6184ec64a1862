"""Streaming jobs over submitted reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans import catalog as catalog_plans
from kirana.sources.tables import path_exists


def _snapshot_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch IDs of the complete snapshots below ``folder`` (those with a success marker)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, base: DataFrame, folder: str, before: int | None = None) -> DataFrame:
    """The newest complete catalog snapshot (optionally older than batch ``before``), else ``base``."""
    ids = [i for i in _snapshot_ids(spark, folder) if before is None or i < before]
    if not ids:
        return base
    return spark.read.parquet(f"{folder}/batch_id={ids[-1]}").select(*base.columns)


def append_review_stream(review_stream: DataFrame, base_catalog: DataFrame, target: str, checkpoint: str):
    """Start a query that publishes a new catalog snapshot per batch of submitted reviews.

    Batch n reads the snapshot of the latest earlier batch (or the base catalog),
    appends the batch's reviews and writes ``snapshots/batch_id=n``. A replayed
    batch rebuilds the same snapshot from the same predecessor, so no review is
    appended twice; progress lives in the checkpoint.
    """
    spark = review_stream.sparkSession
    folder = f"{target}/snapshots"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        prev = latest_snapshot(spark, base_catalog, folder, before=batch_id)
        nxt = catalog_plans.append_reviews(prev, batch)
        nxt.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return (review_stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def review_counts_sliding(reviews: DataFrame, length: str = "24 hours", slide: str = "1 hour") -> DataFrame:
    """Reviews per product in windows of ``length`` starting on every ``slide`` boundary (UTC).

    Works on a batch or a streaming DataFrame (add a watermark on review_time for
    a stream). Each review falls in length/slide windows.
    """
    return (reviews.groupBy("product_id", F.window("review_time", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
            .select("product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reviews", "avg_rating"))
