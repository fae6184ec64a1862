"""Ordering operators that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task,
and a window per group moves a hot group into one task. These operators avoid
both:

* ``assign_dense_keys``: dense 1..n numbers from hash buckets plus bucket offsets.
* ``global_positions``: running counts over a total order, from range partitions
  materialized once (reliable checkpoint) plus per-partition offsets.
* ``exact_median``: exact medians per group from value counts and positions.
* ``top_k_with_ties``: per-group top k (ties kept) from salted local top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir, new_work_dir

# So many that a bucket of a table of 10^12 rows still suits one task; their offsets take a megabyte.
KEY_BUCKETS = 1 << 16
# Stored rows are written once and read a few times, so smaller files are worth their time.
STORED_COMPRESSION = "zstd"


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_key_buckets(df: DataFrame, by: list[str | Column], buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add the bucket ``_kb`` in which a row is numbered, from a hash of the columns ``by``."""
    return df.withColumn("_kb", F.pmod(F.xxhash64(*_cols(by)), F.lit(buckets)).cast("int"))


def gather_key_buckets(df: DataFrame, by: list[str | Column]) -> DataFrame:
    """Bring the rows of each bucket ``_kb`` together and add their hash ``_kh``, which is not worth shuffling."""
    return df.repartition("_kb").withColumn("_kh", F.xxhash64(*_cols(by)))


def add_bucket_offsets(numbered: DataFrame, id_col: str, start: int | Column = 1, counts: DataFrame | None = None) -> DataFrame:
    """Turn the row numbers ``_krn`` within buckets ``_kb`` into dense numbers ``id_col`` from ``start``.

    ``counts`` holds the rows ``_kn`` of each bucket; without it, ``numbered`` is read for them too.
    """
    if counts is None:
        counts = numbered.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    offsets = counts.select(
        "_kb",
        (F.sum("_kn").over(Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1))).alias("_koff"),
    ).fillna({"_koff": 0})
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(F.broadcast(offsets), "_kb")
            .withColumn(id_col, (start_col.cast("long") + F.col("_koff") + F.col("_krn") - 1).cast("long"))
            .drop("_kb", "_krn", "_koff"))


def assign_dense_keys(df: DataFrame, id_col: str, order_by: list[str], start: int | Column = 1,
                      buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``id_col`` numbering the rows densely from ``start``, independent of partitioning.

    Rows are hashed into ``buckets`` by the ``order_by`` columns, numbered within a
    bucket by hash (rows of one hash in ``order_by`` order), and shifted by the row
    count of all lower buckets. Sorting so compares one number for nearly all rows.
    ``order_by`` must be a total order over the rows (e.g. every column) for the
    numbering to be repeatable. The bucket offsets are one row per bucket, so their
    broadcast is bounded by ``buckets`` whatever the data size.
    """
    sized = with_key_buckets(df, order_by, buckets)
    counts = sized.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    numbered = gather_key_buckets(sized, order_by).withColumn("_krn", F.row_number().over(Window.partitionBy("_kb").orderBy("_kh", *_cols(order_by))))
    return add_bucket_offsets(numbered.drop("_kh"), id_col, start, counts)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder.

    Used where two branches must see the very same partitioning of a DataFrame.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write the rows to a fresh folder once and read them back, for a DataFrame that several steps read.

    Unlike a checkpoint, the files hold columns, so each step reads only those that it needs.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.option("compression", STORED_COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_positions(df: DataFrame, order_by: list[str | Column], weight: str | None = None,
                     out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running total of ``weight`` (or of 1 per row) in the global ``order_by`` order.

    The rows are range-partitioned on the order and materialized once, so the
    per-partition totals and the rows agree on partition membership. A
    partition's offset is the total of all lower partitions (one small row per
    partition, broadcast). Within a partition a window keyed by partition ID
    gives the local running total. No step holds more than one range partition.
    """
    keys = _cols(order_by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_gp", F.spark_partition_id()))
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    totals = ranged.groupBy("_gp").agg(F.sum(w).alias("_gt"))
    offsets = totals.select(
        "_gp", F.sum("_gt").over(Window.orderBy("_gp").rowsBetween(Window.unboundedPreceding, -1)).alias("_go")
    ).fillna({"_go": 0})
    local = ranged.withColumn(
        "_gl", F.sum(w).over(Window.partitionBy("_gp").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0))
    )
    return (local.join(F.broadcast(offsets), "_gp")
            .withColumn(out, (F.col("_go") + F.col("_gl")).cast("long"))
            .drop("_gp", "_gl", "_go"))


def exact_median_value(df: DataFrame, value: str):
    """The exact median of the non-null values of one column as a Python scalar (None if none)."""
    return exact_median(df.select(value), value, group_cols=[]).first()["median"]


def exact_median(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """Exact median of non-null ``value`` per group: ``group_cols..., n, median, least, most``.

    The middle value, or the mean of the two middle values for an even count,
    computed exactly in decimal for decimal input. Values are first counted per
    (group, value) with map-side combining, then running counts over the global
    (group, value) order locate the middle ranks; no group is gathered in one task.
    Groups without values give ``n = 0`` and a NULL median.
    """
    base = df.where(F.col(value).isNotNull())
    vc = base.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    pos = global_positions(vc, [*group_cols, value], weight="_c", out="_cum")
    # Positions are global; each group's first position is its running start.
    per_group = pos.groupBy(*group_cols).agg(
        F.sum("_c").alias("n"), F.min(F.col("_cum") - F.col("_c")).alias("_start"), F.min(value).alias("least"), F.max(value).alias("most")
    )
    lo = F.floor((F.col("n") + 1) / 2).cast("long")
    hi = (F.floor(F.col("n") / 2) + 1).cast("long")
    if group_cols:
        marked = pos.join(per_group, group_cols, "inner")
    else:
        # One group: its size and start are two scalars, fetched once and used as literals.
        row = per_group.first()
        marked = pos.withColumns({"n": F.lit(row["n"]).cast("long"), "_start": F.lit(row["_start"]).cast("long")} | {
            c: F.lit(row[c]).cast(df.schema[value].dataType) for c in ("least", "most")})
    first = F.col("_cum") - F.col("_c") - F.col("_start") + 1
    last = F.col("_cum") - F.col("_start")
    # A global aggregate (no group columns) yields one row even without values.
    picked = (marked
              .withColumn("_lo", F.when((first <= lo) & (lo <= last), F.col(value)))
              .withColumn("_hi", F.when((first <= hi) & (hi <= last), F.col(value)))
              .groupBy(*group_cols)
              .agg(*[F.max(c).alias(c) for c in ("n", "_lo", "_hi", "least", "most")]))
    dtype = df.schema[value].dataType
    if dtype.typeName() == "decimal":
        med = (F.col("_lo").cast("decimal(38,6)") + F.col("_hi").cast("decimal(38,6)")) / F.lit(2)
    else:
        med = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)
    return picked.select(*group_cols, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), med.alias("median"), "least", "most")


def top_k_with_ties(df: DataFrame, group_cols: list[str], value: str, k: int, rank_col: str = "rank",
                    tie_key: list[str] | None = None, salts: int = 32) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; rank = 1 + rows with a strictly higher value.

    Higher values rank first, NULL values rank last and tie with each other;
    ties at the boundary are all kept. The k-th value of each group is found
    without gathering the group: each group is split into ``salts`` parts by a
    hash of ``tie_key`` (default: all columns) and each part keeps its own top k,
    which together contain the group's top k. Without groups, Spark's
    ``orderBy().limit()`` keeps a top k per partition and merges them. Only rows
    at or above the k-th value reach the final ranking window.
    """
    order = [F.col(value).desc_nulls_last()]
    if group_cols:
        tie_cols = tie_key or df.columns
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in tie_cols]), F.lit(salts)))
        candidates = (salted
                      .withColumn("_lrn", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
                      .where(F.col("_lrn") <= k)
                      .select(*group_cols, value))
    else:
        candidates = df.select(value).orderBy(*order).limit(k)
    kth = (candidates.withColumn("_grn", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
           .where(F.col("_grn") == k)
           .select(*group_cols, F.col(value).alias("_kth"), F.lit(True).alias("_full")))
    if group_cols:
        # A group may be NULL, and only its best rows may reach the last window.
        kth = kth.select(*[F.col(c).alias(f"_k_{c}") for c in group_cols], "_kth", "_full")
        same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in group_cols]
        joined = df.join(kth, same, "left").drop(*[f"_k_{c}" for c in group_cols])
    else:
        # At most one row: the k-th value overall, used as a literal.
        row = kth.first()
        joined = df.withColumns({
            "_kth": F.lit(row["_kth"] if row else None).cast(df.schema[value].dataType),
            "_full": F.lit(True if row else None).cast("boolean"),
        })
    keep = F.col("_full").isNull() | F.col("_kth").isNull() | (F.col(value) >= F.col("_kth"))
    kept = joined.where(keep).drop("_kth", "_full")
    ranked = kept.withColumn(rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
