"""Find the rows in which two versions of a table differ, without shuffling what is equal.

Rows are dealt into the parts of a tree by a hash of their key. Both versions sum up each part in a checksum, and only
parts whose checksums differ are looked into: first at a coarse level, then at a finer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of the whole, and again of each part. The finest level has about a million, whose numbers take 8 MB.
FAN_OUT, LEVELS = 1024, 2


def _part(key: str, level: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FAN_OUT**level))


def _checksums(df: DataFrame, key: str, level: int) -> DataFrame:
    columns = sorted(df.columns)
    return df.groupBy(_part(key, level).alias("part")).agg(
        F.struct(F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.bit_xor(F.xxhash64(F.lit("again"), *columns))).alias("sum"))


def unequal_parts(before: DataFrame, after: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Those rows of two tables of the same columns that may differ: all that share a small part of the tree with a difference.

    Both tables are read once for each level, so they should be stored.
    """
    for level in range(1, LEVELS + 1):
        a, b = _checksums(before, key, level).alias("a"), _checksums(after, key, level).alias("b")
        unequal = (a.join(b, F.col("a.part") == F.col("b.part"), "full").where(~F.col("a.sum").eqNullSafe(F.col("b.sum")))
                   .select(F.coalesce("a.part", "b.part").alias("part")))
        before, after = [df.join(F.broadcast(unequal), _part(key, level) == F.col("part"), "left_semi") for df in (before, after)]
    return before, after


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_fields`` and the other columns as in ``after``, for each key on which two tables differ.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_fields`` names the columns that differ (NULL equals NULL), in the
    order of the table. Keys are unique in each table. A removed row has NULLs.
    """
    fields = [c for c in after.columns if c != key]
    old, new = [df.select(key, F.struct(*fields).alias(name)) for df, name in zip(unequal_parts(before, after, key), ("old", "new"))]
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in fields]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, key, "full").withColumn("change", change)
            .withColumn("changed_fields", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")))
            .where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
            .select(key, "change", "changed_fields", *[F.col("new")[c].alias(c) for c in fields]))


def apply_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table after ``changes``, which are rows of ``changed_rows``."""
    return before.join(changes.select(key), key, "left_anti").unionByName(changes.where(F.col("change") != "removed").select(*before.columns))
