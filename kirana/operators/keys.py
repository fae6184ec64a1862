"""Key operators: natural-key lookups, foreign-key remapping, orphans and key audits.

Key maps grow with the data, so no join here forces a broadcast; adaptive
execution broadcasts a side only after measuring it small, and splits skewed
partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.ranking import assign_dense_keys

assign_surrogate_keys = assign_dense_keys


class DuplicateSourceKeyError(ValueError):
    """A source ID names two different cleaned rows, so it cannot map to one surrogate key."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail if a non-null ``key`` value appears on more than one row (runs one aggregation)."""
    bad = repeated_keys(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]} ({r['rows']} rows)" for r in bad)
        raise DuplicateSourceKeyError(f"{what}: source IDs on more than one cleaned row: {sample}")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One-row count: rows with a NULL key plus surplus rows of repeated keys."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))).cast("long").alias("violations")
    )


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str, null_ok: bool) -> DataFrame:
    """One-row count of child rows whose foreign key is absent from the parent (NULL per ``null_ok``)."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    missing = (child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull())
               .join(keys, F.col("_fk") == F.col("_pk"), "left_anti").agg(F.count(F.lit(1)).alias("n")))
    nulls = child.where(F.col(fk).isNull()).agg(F.count(F.lit(1)).alias("n"))
    parts = missing if null_ok else missing.unionByName(nulls)
    return parts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
