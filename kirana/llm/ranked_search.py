"""Documents that match a text best by their words, with NRA (no random access).

One pass over the documents counts how common the terms of the searched texts are. In a second pass each task keeps, for
a shard of documents, a list for each term: the documents that have it, by falling impact on the score. A search reads its lists
downwards. What it has read of a document is the least that the document scores; the impacts at which the lists stand
tell how much the unread ones can still add. It reads on until no other document can come in and the scores of all that
can are final. The best of each shard are then merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.words import NOT_ALPHANUMERIC, hashed_words, parts

#: Text of queries searched in one pass over the documents; more take more passes.
QUERY_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
#: Documents and postings in one shard, some 100 MB at most.
SHARD_DOCUMENTS, SHARD_POSTINGS = 16_384, 2_000_000
#: Postings read first from each list; each further step reads as many as all before.
FIRST_READ = 256
MERGE_PARTS = 64


@dataclass
class Queries:
    """Some queries and their terms."""

    ids: pa.Array
    terms: np.ndarray  #: distinct hashes in ascending order
    wanted: list[np.ndarray]  #: places in ``terms`` of each query's terms


def _queries(rows: pa.Table) -> Queries:
    """Texts of one id are searched together."""
    hashes, first = hashed_words(pa.RecordBatch.from_arrays([rows["text"].combine_chunks()], names=["text"]), "text", NOT_ALPHANUMERIC, True) \
        if len(rows) else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    ids = rows["id"].combine_chunks().dictionary_encode("encode")
    of_word = np.repeat(ids.indices.to_numpy(), np.diff(first)) if len(rows) else np.zeros(0, np.int64)
    terms = np.unique(hashes)
    return Queries(ids.dictionary, terms, [np.searchsorted(terms, np.unique(hashes[of_word == i])) for i in range(len(ids.dictionary))])


def _term_counts(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each document, and the documents, terms and numbers of occurrences of all terms found."""
    hashes, first = hashed_words(batch, "text", NOT_ALPHANUMERIC, True)
    place = np.searchsorted(terms, hashes)
    place[place == len(terms)] = 0
    known = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, np.int64)
    document = np.searchsorted(first, known, "right") - 1
    pairs, times = np.unique(document * max(1, len(terms)) + place[known], return_counts=True)
    return np.diff(first), pairs // max(1, len(terms)), pairs % max(1, len(terms)), times


def _count(queries):
    """For each term the documents that have it; under -1 all documents with words, and their words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        having, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in parts(batches, "text", BATCH_BYTES):
            sizes, _, term, _ = _term_counts(batch, terms)
            having += np.bincount(term, minlength=len(terms))
            documents, words = documents + int((sizes > 0).sum()), words + int(sizes.sum())
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(having[some], documents)), pa.array(np.append(having[some] * 0, words))],
                                         names=["term", "documents", "words"])

    return count


class ImpactLists:
    """For each term the documents of a shard that have it, by falling impact."""

    def __init__(self, documents: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((-impact, term))
        self.documents, self.document, self.impact = documents, document[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the ``k`` best or score ``least``, which is above 0."""
        at, end = self.bounds[terms], self.bounds[terms + 1]
        at, end = at[at < end], end[at < end]
        score = np.zeros(self.documents, np.int64)  # as far as read
        read = np.zeros((len(at), self.documents), bool)
        step = FIRST_READ
        while True:
            to = np.minimum(at + step, end)
            for i, (a, b) in enumerate(zip(at.tolist(), to.tolist())):
                if a < b:
                    some = self.document[a:b]
                    score[some] += self.impact[a:b]
                    read[i, some] = True
            at, step = to, 2 * step
            next_impact = np.where(at < end, self.impact[np.minimum(at, len(self.impact) - 1)], 0) if len(at) else np.zeros(0, np.int64)
            if self.documents > k:
                least = max(least, int(np.partition(score, self.documents - k)[self.documents - k]))
            unseen = int(next_impact.sum())
            if unseen < least:  # no document that was never met can come in
                able = np.flatnonzero(score + unseen >= least)
                more = next_impact @ ~read[:, able]
                able, more = able[score[able] + more >= least], more[score[able] + more >= least]
                if not more.any():
                    return able, score[able]


def _search(queries, weight, average, k: int, schema: pa.Schema):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, (documents, words) = queries.value, weight.value, average
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.ids)
        shard: list[tuple[np.ndarray, ...]] = []
        held = postings = 0

        def settle() -> None:
            lists = ImpactLists(held, *(np.concatenate(x) for x in list(zip(*shard))[1:]), len(asked.terms))
            ids = np.concatenate([s[0] for s in shard])
            for i, terms in enumerate(asked.wanted):
                scores, of = best[i]
                found, new = lists.search(terms, k, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    scores, of = np.concatenate([scores, new]), np.concatenate([of, ids[found]])
                    top = np.lexsort((of, -scores))[:k]
                    best[i] = scores[top], of[top]

        for batch in parts(batches, "text", BATCH_BYTES):
            for low in range(0, batch.num_rows, SHARD_DOCUMENTS):
                some = batch.slice(low, SHARD_DOCUMENTS)
                sizes, document, term, times = _term_counts(some, asked.terms)
                m = 50 + 50 * sizes[document] * documents // max(1, words)
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m))
                keep = impact > 0
                if shard and (held + some.num_rows > SHARD_DOCUMENTS or postings + len(times) > SHARD_POSTINGS):
                    settle()
                    shard, held, postings = [], 0, 0
                shard.append((some["id"].to_numpy(zero_copy_only=False).astype(np.int64), document[keep] + held, term[keep], impact[keep]))
                held, postings = held + some.num_rows, postings + len(times)
        if shard:
            settle()
        sizes = [len(s) for s, _ in best]
        yield pa.RecordBatch.from_arrays([asked.ids.take(pa.array(np.repeat(np.arange(len(best)), sizes))).cast(schema.field(0).type),
                                          *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in ([of for _, of in best], [s for s, _ in best]))], schema=schema)

    return search


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """``<query id>, rank, <document id>, score``: the ``k`` documents that score highest for each query, ties to smaller ids.

    Terms are runs of letters, digits and anything beyond ASCII, with A to Z in lower case. A term weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))) for df of the N documents with terms. It adds w (10^9 tf div (1000 tf + 20 m))
    to a document that has it tf times, m being 50 + 50 x the document's number of terms div the mean. Documents without
    a score above 0 are not returned, nor are null or empty texts. Document ids are integers; a document without id counts
    for the statistics only. Documents that are there twice are found twice; several texts of one query id
    are one query, and queries without terms find nothing. Other columns are not read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).cast("string").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = -(-size // QUERY_BYTES) or 1, None
    id_type = asked.schema["id"].dataType.simpleString()
    for block in range(blocks):
        some = _queries(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        sent = spark.sparkContext.broadcast(some)
        counts = docs.select("text").mapInArrow(_count(sent), "term long, documents long, words long") \
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).toArrow().to_pydict()
        having = np.zeros(len(some.terms) + 1, np.int64)  # the last one: all documents
        having[counts["term"]] = counts["documents"]
        words = int(sum(counts["words"]))
        weight = np.floor(1000 * np.log((2 * having[-1] + 2) / (2 * having[:-1] + 1))).astype(np.int64)
        schema = pa.schema([("query", some.ids.type), ("document", pa.int64()), ("score", pa.int64())])
        found = docs.where(F.col("id").isNotNull()).mapInArrow(_search(sent, spark.sparkContext.broadcast(weight), (int(having[-1]), words), k, schema),
                                                               f"query {id_type}, document long, score long")
        out = found if out is None else out.unionByName(found)
    best = F.row_number().over(Window.partitionBy("query", "part").orderBy(F.desc("score"), "document"))
    some = out.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS))).withColumn("rank", best).where(F.col("rank") <= k)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "document"))
    return some.withColumn("rank", best).where(F.col("rank") <= k) \
        .select(F.col("query").alias(query_id_column), "rank", F.col("document").alias(id_column), "score")
