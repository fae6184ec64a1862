"""As-of join: each row meets the latest earlier row of its key, without pairs of rows and without a task for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.ranking import materialize


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, values: list[str],
               partitions: int | None = None) -> DataFrame:
    """Every row of ``left`` with the ``values`` of the row of ``right`` that is the latest of its ``key`` at that time.

    A row of ``right`` counts from its own time on; of several at one time, the one with the largest values. Without any,
    and for a NULL key, the values are NULL. ``values`` are orderable and named unlike the columns of ``left``.

    Both tables become one, sorted by key and time in range partitions, which cut a key with very many rows into blocks
    of time. Within a block the last values are carried along. What a block starts with is the latest row of all blocks
    before it, one small row for each partition.
    """
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = F.struct(*values)
    timed = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(F.col(key).alias("_key"), F.col(right_time).alias("_at"), held.alias("_value"))
    asked = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.struct(*[F.col(c) for c in left.columns]).alias("_row"))
    both = timed.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    blocks = materialize(both.repartitionByRange(n, "_key", "_at", "_asks").withColumn("_block", F.spark_partition_id()))
    last = blocks.where(~F.col("_asks")).groupBy("_block").agg(F.max(F.struct("_key", "_at", "_value")).alias("_last"))
    # A block with no row of ``right`` has no entry here, but still starts with what came before.
    starts = (blocks.select("_block").distinct().join(last, "_block", "left")
              .select("_block", F.max("_last").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_last")))
    in_time = Window.partitionBy("_block", "_key").orderBy("_at", "_asks", "_value").rowsBetween(Window.unboundedPreceding, 0)
    carried = blocks.withColumn("_value", F.last("_value", ignorenulls=True).over(in_time)).where("_asks").join(F.broadcast(starts), "_block")
    found = F.coalesce(F.col("_value"), F.when(F.col("_last._key") == F.col("_key"), F.col("_last._value")))
    return carried.withColumn("_found", found).select("_row.*", *[F.col("_found")[v].alias(v) for v in values])
