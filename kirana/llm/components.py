"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns ``a`` and ``b``), the component being its smallest node.

    Nodes may have any type with an order. Each round hangs every node's larger neighbours below its smallest one, then
    its smaller ones, which turns each component into a star in a number of rounds that grows with the logarithm of its
    size. Sums per node are built before the shuffle, so a node with very many links does not burden one task, and each
    round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).unionByName(roots)
