"""Files clustered by two columns at once, so that a filter on either column reads few of them.

Sorting by one column scatters the other. Here each column is cut into strips of about equal numbers of rows, and rows
are stored by cell, the crossing of two strips. Cells follow a Z-order curve, so neighbours are written together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.ranking import global_positions

STRIP_BITS = 4


def strip_starts(df: DataFrame, column: str, bits: int = STRIP_BITS) -> list:
    """The smallest value of each of at most 2^``bits`` strips. All rows of one value lie in one strip."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    placed = global_positions(counts, [column], weight="_n", out="_position")
    rows = placed.agg(F.max("_position")).first()[0] or 1
    strip = F.floor((F.col("_position") - F.col("_n")) * (1 << bits) / rows)
    return sorted(r[0] for r in placed.groupBy(strip.alias("_strip")).agg(F.min(column).alias("_start")).select("_start").collect())


def _strip(column: str, starts: list, first: int = 0) -> Column:
    """The number of the strip that holds a value, by binary search."""
    if len(starts) < 2:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(F.col(column) < F.lit(starts[middle]), _strip(column, starts[:middle], first)).otherwise(_strip(column, starts[middle:], first + middle))


def write_clustered(df: DataFrame, path: str, columns: tuple[str, str], bits: int = STRIP_BITS) -> None:
    """Write ``df`` to ``path`` in files that each hold one cell or a part of it.

    ``df`` is read several times, so it should be a stored table. A cell with very many rows is cut into files by its
    first column, then its second.
    """
    strips = [_strip(c, strip_starts(df, c, bits)) for c in columns]
    bit = lambda strip, k, to: F.shiftleft(F.shiftright(strip, k).bitwiseAND(F.lit(1)), to)
    cell = reduce(lambda a, b: a.bitwiseOR(b), [bit(s, k, 2 * k + i) for i, s in enumerate(strips) for k in range(bits)])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.withColumn("cell", cell).repartitionByRange(n, "cell", *columns).sortWithinPartitions("cell", *columns)
     .write.partitionBy("cell").parquet(path))


def read_shares(stored: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, rows, read_share`` for each value of ``columns`` in a stored table: the share of all rows that
    lie in files whose range of the column includes the value. Values are compared as text.

    A file counts from its smallest value to its largest, so a running sum over sorted values adds up the files of each.
    """
    text = [F.col(c).cast("string").alias(c) for c in columns]
    rows = stored.select(F.col("_metadata.file_path").alias("file"), *text)
    files = rows.groupBy("file").agg(F.count("*").alias("n"), *[f(c).alias(f"{c}_{name}") for c in columns for name, f in (("low", F.min), ("high", F.max))])
    step = lambda c, value, turn, by, held: F.struct(F.lit(c).alias("column_name"), value.alias("value"), F.lit(turn).alias("turn"), by.alias("by"), held.alias("rows"))
    none = F.lit(0).cast("long")
    borders = files.select(F.explode(F.array(*[step(c, F.col(f"{c}_{end}"), turn, F.col("n") * sign, none) for c in columns for end, turn, sign in (("low", 0, 1), ("high", 2, -1))])).alias("s"))
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")) \
        .groupBy("v.column_name", "v.value").agg(F.count("*").alias("rows")) \
        .select("column_name", "value", F.lit(1).alias("turn"), none.alias("by"), "rows")
    total = stored.count()
    summed = global_positions(borders.select("s.*").unionByName(values), ["column_name", "value", "turn"], weight="by", out="read")
    return summed.where(F.col("turn") == 1).select("column_name", "value", "rows", (F.col("read") / total).alias("read_share"))
