"""Bounded samples of labelled documents for classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``weight`` of at most ``rows`` labelled documents, half of them of each label if
    there are as many.

    The choice goes by a hash of the id, so it is random but repeatable; the weights give each label the share that it
    has in the table. Rows of ``labels`` without id or label are left out; several labels of one id are averaged, and
    rounded up at one half. Of several documents with one id, one is taken. Texts are whole, so compute what a classifier
    learns from them before anything goes to the driver.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(F.col(id_column).alias("labelled")).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    each = [known.where(F.col("label") == k).orderBy(F.xxhash64("labelled"), "labelled").limit(rows // 2)
            .withColumn("weight", F.lit(max(1.0, counts.get(k, 0) / (rows // 2)))) for k in (0, 1)]
    return documents.select(F.col(id_column).alias("labelled"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")) \
        .join(F.broadcast(each[0].unionByName(each[1])), "labelled") \
        .groupBy("labelled", "label", "weight").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("text", "label", "weight")
