"""Group near-duplicate documents with an LSH forest of MinHash signatures.

Each tree orders all documents by its own sequence of MinHash values. Similar documents share long prefixes, so they
stand next to each other in most orders: those that share a prefix form a region, whose members are compared on their
full sets of shingles. A region that is too large for one task is a crowd. It is cut at longer prefixes first, which
links most of its members cheaply; then each member that this left outside the crowd's main group is compared with all
others, block by block, so that no similar pair in a crowd is left to chance.

Copies with equal sets are one entry of the forest, and a region links each member to one it is similar to, not all
pairs, so a group of thousands of copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.components import components
from kirana.llm.repeats import identified
from kirana.llm.words import BLANKS, WINDOW_BASES, hashed_words, mixed, parts, stretch_hashes, window_hashes
from kirana.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at a similarity of 0.8 shares three values in one of sixteen trees but for one case in 90,000; at 0.85, but
#: for one in four million.
TREES, FIRST_DEPTH, LAST_DEPTH = 16, 3, 6
#: Shingles of one region that one task compares, 8 MB.
REGION_SHINGLES = 1_000_000
BATCH_BYTES = 4 << 20
#: Sets turned into Python objects at once.
SLICE_ROWS = 256
_COUNT = TREES * LAST_DEPTH
_FACTORS = (mixed(np.arange(1, _COUNT + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_TURNS = (mixed(np.arange(1001, _COUNT + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None]


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text: runs of five words, or all words if there are fewer."""
    words, first = hashed_words(batch, "text", BLANKS, True)
    shingles, at = window_hashes(words, first, SHINGLE_WORDS)
    bounds = np.searchsorted(at, first)
    short = np.diff(first) < SHINGLE_WORDS
    whole = stretch_hashes(words, first[:-1][short], first[1:][short], WINDOW_BASES[0]) if short.any() else None
    k = 0
    for i, count in enumerate(np.diff(first).tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(shingles[bounds[i] : bounds[i + 1]])
        else:
            yield whole[k : k + 1] if count else shingles[:0]
            k += 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``TREES`` x ``LAST_DEPTH`` hash functions."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(_COUNT, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, ((short[None, k : k + 2048] ^ _TURNS) * _FACTORS).min(axis=1), out=least)
    return least


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches, "text", BATCH_BYTES):
        sizes, sums, mixes, keys = [], [], [], []
        for shingles in shingle_sets(batch):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            mixes.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
            keys.append(signature(shingles).astype(">u4").tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), pa.array(keys, pa.binary())],
                                         names=["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "keys"])


def _regions(entries: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node, region`` for every region with several members, from ``node, n_shingles, keys``; and ``node, component``
    for the members of crowds, if there are any. Crowds of several trees that share a member are one."""
    trees = entries.select("node", "n_shingles", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("keys", t * 4 * LAST_DEPTH + 1, F.lit(4 * LAST_DEPTH)))).alias("tree", "key"))
    found, waiting, crowded = [], trees, None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        rows = waiting.withColumn("region", F.xxhash64("tree", F.lit(depth), F.substring("key", 1, 4 * depth)))
        crowds = rows.groupBy("region").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("hub")) \
            .where(F.col("members") > 1).checkpoint()
        small, large = crowds.where(F.col("size") <= REGION_SHINGLES), crowds.where(F.col("size") > REGION_SHINGLES)
        # Trees mostly agree on a group of similar documents; one region of the same members is enough.
        once = small.groupBy("who", "members").agg(F.min("region").alias("region"))
        found.append(rows.join(once.select("region"), "region").select("node", "region"))
        if large.isEmpty():
            break
        waiting = rows.join(large, "region")
        if depth == FIRST_DEPTH:
            crowded = components(waiting.select(F.col("hub").alias("a"), F.col("node").alias("b")))
        if depth < LAST_DEPTH:
            waiting = waiting.select("node", "n_shingles", "tree", "key")
        else:
            # As alike as the signature can tell: blocks of the crowd, other ones in each tree, joined by one member of all.
            blocks = F.ceil(F.col("size") / REGION_SHINGLES).cast("int")
            dealt = waiting.select("node", F.xxhash64("region", F.pmod(F.xxhash64("node", "tree"), blocks)).alias("region"))
            hubs = large.select(F.col("hub").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))).alias("block"), "region") \
                .select("node", F.xxhash64("region", "block").alias("region"))
            found.append(dealt.unionByName(hubs))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out, crowded


def _crowd_regions(entries: DataFrame, crowded: DataFrame, linked: DataFrame) -> DataFrame:
    """``doc_id, text_hash, known, regions`` that let all members of a crowd meet but those of its main group.

    Members outside the main group, the largest that ``linked`` has in the crowd, are dealt into blocks, and so is the
    main group. Two blocks fill one region. The blocks outside meet every block; those of the main group, whose members
    are linked already, do not meet each other.
    """
    members = entries.select("node", "n_shingles").join(crowded.select("node", F.col("component").alias("crowd")), "node") \
        .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("crowd", "component").agg(F.sum("n_shingles").alias("size"))
    blocks = lambda size: F.ceil(2 * size / REGION_SHINGLES).cast("int")
    # A crowd has more shingles than a region may have, so there are few.
    crowds = groups.groupBy("crowd").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size")) \
        .where(F.col("size") > F.col("main.size")) \
        .select("crowd", F.col("main.component").alias("main"), blocks(F.col("main.size")).alias("inner"), blocks(F.col("size") - F.col("main.size")).alias("outer"))
    outside = F.col("component") != F.col("main")
    dealt = members.join(F.broadcast(crowds), "crowd") \
        .withColumn("block", F.pmod(F.xxhash64("node"), F.when(outside, F.col("outer")).otherwise(F.col("inner"))).cast("int"))
    each = lambda count, region, asks: F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda k: F.struct(F.xxhash64("crowd", *region(k)).alias("region"), asks(k).alias("asks")))
    own = F.col("block")
    among = each("outer", lambda k: (F.least(own, k), F.greatest(own, k)), lambda k: own <= k)
    to_main = each("inner", lambda k: (own, -1 - k), lambda k: F.lit(True))
    from_main = each("outer", lambda k: (k, -1 - own), lambda k: F.lit(False))
    return dealt.select("node.doc_id", "node.text_hash", F.xxhash64("component").alias("known"), F.when(outside, F.concat(among, to_main)).otherwise(from_main).alias("regions"))


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the whole set for each region of a document."""
    for batch in parts(batches, "text", BATCH_BYTES):
        regions = batch["regions"]
        rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(regions.offsets.to_numpy())))
        sets = pa.array([s.tobytes() for s in shingle_sets(batch)], pa.binary())
        region, asks = (pc.struct_field(regions.flatten(), k) for k in (0, 1))
        for k in range(0, len(rows), SLICE_ROWS):
            some = rows.slice(k, SLICE_ROWS)
            yield pa.RecordBatch.from_arrays([region.slice(k, SLICE_ROWS), asks.slice(k, SLICE_ROWS), *(batch[c].take(some) for c in ("known", "doc_id", "text_hash")), sets.take(some)],
                                             names=["region", "asks", "known", "doc_id", "text_hash", "shingles"])


def joining_pairs(sets: list[np.ndarray], known: np.ndarray, asks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of at least this similarity that join all groups which such pairs can join.

    Sets with equal ``known`` are one group from the start. Each set that ``asks`` is compared with all others.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    marked = np.zeros(int(element.max()) + 1, bool)
    _, group = np.unique(known, return_inverse=True)
    percent, out = round(similarity * 100), []
    for i in np.flatnonzero(asks).tolist():
        others = group != group[i]
        if not others.any():
            if (group == group[0]).all():
                break
            continue
        own = element[first[i] : first[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[element], first, dtype=np.int64)
        marked[own] = False
        similar = np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[i] - common)))
        joined, one = np.unique(group[similar], return_index=True)
        out += [(i, k) for k in similar[one].tolist()]
        group[np.isin(group, joined)] = group[i]
    return out


def _links(similarity: float):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: list[tuple[bool, int, int, int, bytes]]) -> list[tuple[int, int, int, int]]:
            asks, known, *_, sets = zip(*rows)
            pairs = joining_pairs([np.frombuffer(s, np.uint64) for s in sets], np.array(known), np.array(asks), similarity)
            return [(*rows[i][2:4], *rows[k][2:4]) for i, k in pairs]

        def batch_of(out: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)], names=["a_id", "a_hash", "b_id", "b_hash"])

        now, rows = None, []
        for batch in (b.slice(k, SLICE_ROWS) for b in batches for k in range(0, b.num_rows, SLICE_ROWS)):
            out = []
            for region, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if region != now:
                    out += linked(rows) if len(rows) > 1 else []
                    now, rows = region, []
                rows.append(row)
            yield batch_of(out)
        if len(rows) > 1:
            yield batch_of(linked(rows))

    return link


def _similar(documents: DataFrame, regions: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between documents that meet in a region, from ``doc_id, text_hash, known, regions``."""
    sets = documents.join(regions, ["doc_id", "text_hash"]).mapInArrow(_sets, "region long, asks boolean, known long, doc_id long, text_hash long, shingles binary")
    links = sets.repartition("region").sortWithinPartitions("region").mapInArrow(_links(similarity), "a_id long, a_hash long, b_id long, b_hash long")
    pair = lambda x: F.struct(F.col(f"{x}_id").alias("doc_id"), F.col(f"{x}_hash").alias("text_hash")).alias(x)
    return links.select(pair("a"), pair("b"))


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, first`` for each row given.

    Two documents are linked if their sets of five-word shingles have at least this Jaccard similarity, in whole
    percent; links are confirmed on the full sets. ``component_id`` is the smallest id that links lead to, and ``first``
    is true for the one row of each component that stands for it. Words are runs of anything but ASCII white space, with
    A to Z in lower case. A text without words, or null, is linked with nothing. A row with a null id takes no part, and
    stands for itself. Rows that share an id are told apart by ``text_hash``; of rows equal in both, all are ``first``
    or none. Other columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = identified(documents, id_column, text_column)
    profiles = documents.mapInArrow(_profiles, "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, keys binary").checkpoint()
    node = F.struct("doc_id", "text_hash")
    entries = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("print_a", "print_b") \
        .agg(F.min(node).alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    regions, crowded = _regions(entries)
    regions = regions.groupBy("node.doc_id", "node.text_hash").agg(F.collect_set(F.struct("region", F.lit(True).alias("asks"))).alias("regions")) \
        .withColumn("known", F.xxhash64("doc_id", "text_hash"))
    linked = components(_similar(documents, regions, similarity))
    if crowded is not None:
        more = _similar(documents, _crowd_regions(entries, crowded, linked), similarity).checkpoint()
        if not more.isEmpty():
            linked = components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    groups = entries.select("print_a", "print_b", "node").join(linked, "node", "left") \
        .select("print_a", "print_b", F.coalesce("component", "node").alias("component"))
    empty = F.col("n_shingles") == 0
    alone = empty | F.col("doc_id").isNull()
    # Only what can be linked meets the groups; the rest stands for itself.
    found = profiles.drop("keys").where(~alone).join(groups, ["print_a", "print_b"]) \
        .select("doc_id", "text_hash", "n_shingles", F.col("component.doc_id").alias("component_id"), (F.col("component") == node).alias("first"))
    return found.unionByName(profiles.where(alone).select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first")))


def keep_first_of_groups(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Groups are those of ``near_duplicate_groups``. Of rows equal in id and text, one stays.
    """
    others = near_duplicate_groups(documents, similarity, id_column, text_column).where(~F.col("first")).select("doc_id", "text_hash")
    given = identified(documents, id_column, text_column, row=True)
    return given.join(others, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"]) \
        .select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns])
