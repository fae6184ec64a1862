"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before kept; ``folder`` holds the tables
``labels`` and ``benchmark``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.decontaminate import remove_benchmark_passages
from kirana.llm.line_dedup import remove_repeated_lines
from kirana.llm.near_dedup import keep_first_of_groups
from kirana.llm.packing import pack_documents
from kirana.llm.quality import fit_quality, quality_score
from kirana.llm.queries import GOOD, learning_fold
from kirana.llm.tokens import tokenizer_path
from kirana.session import new_work_dir


#: A document with a larger share of its words in benchmark passages loses its whole text.
MOST_COVERED = 0.5


def _with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, the number of characters counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null texts are judged like empty ones, and repeated rows alike.
    """
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(learning_fold()))
    return docs.where(quality_score(model, F.col("text")) >= GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut blocks of three or more lines that occurred earlier.

    Null and empty texts stay; rows equal in id and text are one document and both stay.
    """
    return _with_text_of(docs, remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Null and empty texts are in no group and stay; of rows equal in id and text, one stays.
    """
    return keep_first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in benchmark items; a text that mostly consists of them is left empty.

    Null and empty texts stay, and repeated rows are cut alike.
    """
    return _with_text_of(docs, remove_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), most_covered=MOST_COVERED))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in full sequences, one row for each piece.

    A null or empty text gives its end token alone; repeated rows are packed one by one.
    """
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written to the shared folder before the next one reads it."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
