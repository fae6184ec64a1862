"""Readers for the raw feeds and the product catalog.

A feed lies below its source folder as ``<name>.parquet``, ``<name>.csv``, ``<name>.json`` or ``<name>.jsonl``, a file or
a folder of files, and every job reads whichever is there. Feeds have fixed schemas in which every business column is text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.schemas import FEED_SCHEMAS
from kirana.sources.tables import path_exists


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (timestamps to session-zone UTC)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header line, every field as written; quoted fields may hold line breaks and doubled quotes.

    Columns may stand in any order, but in the same one in every file. One task reads a whole file, so export large feeds
    to many files.
    """
    return conform(spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                   .option("enforceSchema", False).option("mode", "FAILFAST").csv(path), schema)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Nested documents: one JSON array in each file (``multi_line``) or JSON Lines.

    An array whose documents each end on the line on which they begin is read by many tasks. One task reads a whole array
    of any other layout.
    """
    if multi_line:
        # Without the array's own brackets and commas, such a line is a list of whole documents.
        line = F.concat(F.lit("["), F.regexp_replace("value", r"^\s*[\[,]|[\],]\s*$", ""), F.lit("]"))
        lines = spark.read.text(path).select(line.alias("documents"))
        # A document that goes on over the next line leaves a bracket open here.
        if lines.where(F.from_json("documents", "array<string>").isNull()).isEmpty():
            documents = F.from_json("documents", T.ArrayType(schema), {"mode": "FAILFAST"})
            return lines.select(F.explode(documents).alias("document")).select("document.*")
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "FAILFAST").json(path)


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a feed stored as ``<source_dir>/<name>.<fmt>``."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the known feeds (``customers_raw`` ... ``catalog_revisions``) in the format in which it is stored."""
    schema = FEED_SCHEMAS[name]
    if path_exists(spark, feed_path(source_dir, name, "csv")):
        return scan_csv(spark, feed_path(source_dir, name, "csv"), schema)
    for fmt in ("json", "jsonl"):
        if path_exists(spark, feed_path(source_dir, name, fmt)):
            return scan_json_documents(spark, feed_path(source_dir, name, fmt), schema, multi_line=fmt == "json")
    return conform(spark.read.parquet(feed_path(source_dir, name)), schema)


@dataclass(frozen=True)
class Feeds:
    """The three relational feeds of one load."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def load_feeds(spark: SparkSession, source_dir: str) -> Feeds:
    """The customer, product and sales feeds below ``source_dir``."""
    return Feeds(*[read_feed(spark, source_dir, name) for name in ("customers_raw", "products_raw", "sales_raw")])


def load_catalog_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product documents below ``source_dir``."""
    return read_feed(spark, source_dir, "catalog_docs")


def load_new_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The submitted reviews below ``source_dir``."""
    return read_feed(spark, source_dir, "new_reviews")
