"""Table cleaning operators: repeats, missing values and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import null_missing_tokens
from kirana.operators.ranking import exact_median_value


def null_tokens_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns (default: all string columns)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: null_missing_tokens(c) for c in columns})


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column; NULL equals NULL.

    Runs as a hash aggregate on all columns, so exact repeats collapse map-side
    before the shuffle even when one row is repeated very often.
    """
    return df.dropDuplicates()


def count_duplicates(df: DataFrame) -> Column:
    """Aggregate: surplus copies of repeated rows (three equal rows count 2).

    The columns are wrapped in one struct because a bare multi-column
    ``count(DISTINCT a, b)`` skips rows holding a NULL.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))


def impute_median(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    """Fill NULLs of ``column`` with the exact median of its non-null values.

    The median is global (all rows), the mean of the middle two for an even count,
    rounded half up to ``scale`` decimals; with no values the column stays NULL.
    The median is found by a distributed rank search and applied as a literal.
    """
    median = exact_median_value(df, column)
    if median is None:
        return df
    dtype = df.schema[column].dataType.simpleString()
    fill = F.round(F.lit(median).cast("decimal(38,6)"), scale).cast(dtype)
    return df.withColumn(column, F.coalesce(F.col(column), fill))
