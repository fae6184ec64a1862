"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes ``(spark, folder)``, reads ``documents`` (and what else it needs) as Parquet and returns one row
for each document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.decontaminate import remove_benchmark_passages
from kirana.llm.html_text import main_text
from kirana.llm.language_model import language_model_scores
from kirana.llm.line_dedup import remove_repeated_lines
from kirana.llm.near_dedup import near_duplicate_groups
from kirana.llm.packing import pack_documents
from kirana.llm.quality import fit_quality, quality_score
from kirana.llm.ranked_search import rank_documents
from kirana.llm.substring_dedup import remove_repeated_passages
from kirana.llm.token_counts import context_limits, length_histogram
from kirana.llm.tokens import tokenizer_path
from kirana.llm.toxicity import fit_toxicity, toxicity_score
from kirana.llm.vector_search import top_matches


#: A document is kept from this probability of being good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int):
    """Splits documents into repeatable folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def learning_fold():
    """The four fifths of the labels that classifiers may learn from."""
    return _remainder(5) != 0


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, at a similarity of 0.85."""
    return near_duplicate_groups(_table(spark, folder, "documents"), similarity=0.85) \
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the labels of a fifth of them, the held-out ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(learning_fold()))
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity_score(spark.sparkContext.broadcast(model), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a model that never saw the labels of a fifth of them, the held-out ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, _table(spark, folder, "labels").where(learning_fold()))
    scored = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item, and which items those are."""
    found = remove_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens: one row for each piece."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path()) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokens_by_context_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that each context limit holds: one row for each encoded length."""
    return context_limits(length_histogram(_table(spark, folder, "documents"), tokenizer_path()))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because a document of smaller id holds the same fifty in a row."""
    return remove_repeated_passages(_table(spark, folder, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without blocks of three or more lines that occurred earlier."""
    return remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches among all embeddings for every one whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model of nine tenths of them; the rest is held out."""
    scored = language_model_scores(_table(spark, folder, "documents"), _remainder(10) != 0)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page without all that surrounds it: one row for each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
