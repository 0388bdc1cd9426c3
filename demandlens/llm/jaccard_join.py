"""Join documents whose sets of word n-grams overlap strongly (Jaccard similarity).

The join is exact and never compares all pairs:

1. Each document becomes a set of hashed shingles, a bitmap signature and a short list
   of keys. Two sets above the threshold always share a key (prefix filter: the sets'
   first elements in one global order, widespread shingles last).
2. Documents that share a key meet in a tile, in bands of similar size. There the bit
   count of two signatures bounds the overlap from above and removes unrelated pairs.
3. What is left forms small neighbourhoods. Their members' whole sorted arrays are
   intersected, and the links that hold are followed to classes.

Equal sets are one node throughout, so copies never multiply. Inside a tile, two
documents already connected are not compared again, so a large group of near copies
costs little more than its size. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.components import components
from demandlens.llm.store import apart, grouped_rows, keep, partitions, small_batches
from demandlens.llm.words import NOT_SPACE, mix, slices, word_hashes

TILE = 2048  # documents that one tile should hold
COMMON = 400_000  # widespread shingles put last in the global order; affects speed only
LOCALLY_COMMON = 3  # holders among a few thousand documents that make a shingle widespread
FILTER_BITS = 1 << 21


def shingle_sets(texts: pa.Array, n: int):
    """The sorted distinct shingle hashes of each text.

    A shingle is n consecutive words, a text of fewer words is one shingle, and a text
    without words has none.
    """
    words, rows = word_hashes(texts, NOT_SPACE)
    joined = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(joined)]
    joined = mix(joined)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= n:
            yield np.unique(joined[a : b - n + 1])
        elif b > a:
            yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def set_name(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)


def signature_bits(size: int) -> int:
    """Bits of a signature: a power of two, at least half the set's size."""
    return max(64, 1 << max(0, (size - 1) // 2).bit_length())


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap in which each shingle flips one bit.

    Two bitmaps differ in at most as many bits as their sets differ in elements.
    """
    bits = signature_bits(len(shingles))
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_overlap(a: int, b: int, percent: int) -> int:
    """Fewest common elements with 100 * common >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def may_link(a: tuple[int, int], b: tuple[int, int], percent: int) -> bool:
    """Whether the bit counts of two (size, signature) leave room for enough overlap."""
    (n, x), (m, y) = a, b
    if 100 * min(n, m) < percent * max(n, m):
        return False
    p, q = signature_bits(n), signature_bits(m)
    while p > q:  # fold the longer bitmap
        p //= 2
        x = (x >> p) ^ (x & ((1 << p) - 1))
    while q > p:
        q //= 2
        y = (y >> q) ^ (y & ((1 << q) - 1))
    return (n + m - (x ^ y).bit_count()) // 2 >= least_overlap(n, m, percent)


def link(names: list[int], linked) -> list[tuple[int, int]]:
    """Edges that connect what ``linked(i, j)`` connects, one for each member but the first.

    Pairs within one class are not tested.
    """
    classes: list[list[int]] = []
    for i in range(len(names)):
        own, rest = [i], []
        for members in classes:
            if any(linked(j, i) for j in members):
                own = members + own
            else:
                rest.append(members)
        classes = [*rest, own]
    return [(names[i], names[c[0]]) for c in classes for i in c[1:]]


def _tiles(key: int, name: int, count: int) -> list[int]:
    """The tiles a document enters for one key.

    A widespread key is cut into blocks, and each pair of blocks has a tile.
    """
    blocks = -(-count // TILE)
    if blocks <= 1:
        return [key]
    own = name % blocks
    pairs = [(min(own, k) << 32) + max(own, k) for k in range(blocks)]
    return mix(np.uint64(key % (1 << 64)) ^ mix(np.array(pairs, np.uint64) + np.uint64(1))).view(np.int64).tolist()


def _widespread(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, with rough counts, at most ``COMMON`` of them."""
    def tally(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
        often = times >= LOCALLY_COMMON
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    def count(batches):
        sets: dict[int, np.ndarray] = {}
        size = 0
        for whole in batches:
            for batch in slices(whole, "text"):
                for s in shingle_sets(batch.column("text"), n):
                    sets[set_name(s)] = s
                    size += len(s)
                if size > 4_000_000:
                    yield tally(sets)
                    sets, size = {}, 0
        yield tally(sets)

    top = (
        docs.select("text").mapInArrow(count, "shingle long, times long")
        .groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    )
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["times"].to_numpy()[order]


def _describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size and name; keys and signature once for equal sets in a task."""
    common = docs.sparkSession.sparkContext.broadcast(_widespread(docs, n))

    def run(batches):
        often, times = common.value
        seen: set[int] = set()
        for whole in batches:
            for batch in slices(whole, "text"):
                sizes, names, keys, marks = [], [], [], []
                for s in shingle_sets(batch.column("text"), n):
                    name, tiles = set_name(s), None
                    if len(s) and name not in seen:
                        seen.add(name)
                        length = len(s) - -(-percent * len(s) // 100) + 1
                        at = np.searchsorted(often, s)
                        at[at == len(often)] = 0
                        wide = often[at] == s if len(often) else np.zeros(len(s), bool)
                        tiles = s[~wide][:length].view(np.int64).tolist()
                        for k in np.flatnonzero(wide)[: length - len(tiles)]:
                            tiles += _tiles(int(s[k].view(np.int64)), name, int(times[at[k]]))
                    sizes.append(len(s))
                    names.append(name)
                    keys.append(tiles)
                    marks.append(signature(s) if tiles else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                    ["doc_id", "text_key", "size", "name", "keys", "mark"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keep(
        rows.mapInArrow(run, f"doc_id {kind}, text_key long, size long, name long, keys array<long>, mark binary"), "sets"
    )


def _edges(batches, columns, linked) -> pa.RecordBatch:
    """Run ``link`` in every group and return the distinct edges in bounded batches."""
    out: set[tuple[int, int]] = set()

    def batch():
        a, b = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for _, rows in grouped_rows(batches, *columns):
        members = {row[1]: row[2:] for row in rows}  # equal sets from several tasks are one
        if len(members) > 1:
            own = list(members.values())
            out.update(link(list(members), linked(own)))
            if len(out) > 200_000:
                yield batch()
                out.clear()
    yield batch()


def _neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) over set names that connect every pair which may reach the threshold."""
    spark = sets.sparkSession
    marked = sets.where("mark IS NOT NULL")
    entries = marked.select(F.explode("keys").alias("tile"), "name", "size")
    # A tile is sorted by size and cut into bands wherever the next larger set is too large for a
    # link: no pair links across a cut. A set with any partner of fitting size has one next to it.
    by_size = "PARTITION BY tile ORDER BY size"
    above = F.expr(f"coalesce({percent} * size <= 100 * lag(size) OVER ({by_size}), false)")
    below = F.expr(f"coalesce({percent} * lead(size) OVER ({by_size}) <= 100 * size, false)")
    several = F.expr("min(name) OVER (PARTITION BY tile) <> max(name) OVER (PARTITION BY tile)")
    placed = entries.withColumns({"above": above, "below": below, "several": several}).withColumn("band", F.expr(f"count_if(NOT above) OVER ({by_size})"))
    shared = placed.where("several AND (above OR below)").select(F.xxhash64("tile", "band").alias("tile"), "name")

    def run(batches):
        def linked(own):
            known = [(size, int.from_bytes(mark, "little")) for size, mark in own]
            return lambda i, j: may_link(known[i], known[j], percent)

        yield from _edges(batches, ("tile", "name", "size", "mark"), linked)

    marks = marked.groupBy("name").agg(F.first("size").alias("size"), F.first("mark").alias("mark"))
    tiles = shared.join(marks, "name").repartition(partitions(spark), "tile").sortWithinPartitions("tile", "size", "name")
    return tiles.select("tile", "name", "size", "mark").mapInArrow(run, "a long, b long")


def _verified(docs: DataFrame, near: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges that connect exactly the pairs at the threshold, within (node, component)."""
    spark = docs.sparkSession
    # A filter of fixed size: whatever it lets through too much goes in the join below.
    bits = np.zeros(FILTER_BITS, bool)
    bits[near.select(F.expr(f"pmod(node, {FILTER_BITS})").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    wanted = spark.sparkContext.broadcast(np.packbits(bits))

    def arrays(batches):
        bits = np.unpackbits(wanted.value).astype(bool)
        seen: set[int] = set()
        for whole in batches:
            for batch in slices(whole, "text"):
                found = {name: s for s in shingle_sets(batch.column("text"), n) if len(s) and bits[(name := set_name(s)) % FILTER_BITS] and name not in seen}
                seen |= set(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())], ["node", "shingles"]
                )

    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("long").alias("blocks"))
    near = near.join(blocks, "component").withColumn("own", F.expr("pmod(node, blocks)"))
    near = near.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    tiles = near.select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))

    def run(batches):
        def linked(own):
            sets = [np.frombuffer(s, np.uint64) for s, in own]

            def test(i, j):
                a, b = sets[i], sets[j]
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    return False
                return len(np.intersect1d(a, b, assume_unique=True)) >= least_overlap(len(a), len(b), percent)

            return test

        yield from _edges(batches, ("tile", "node", "shingles"), linked)

    members = docs.select("text").mapInArrow(arrays, "node long, shingles binary").join(tiles, "node")
    members = members.repartition(partitions(spark), "tile").sortWithinPartitions("tile", "node")
    return members.select("tile", "node", "shingles").mapInArrow(run, "a long, b long")


def similarity_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of ``docs`` (doc_id, text) under links of ``percent`` Jaccard similarity.

    Two documents link when 100 * common shingles >= percent * shingles in either, over
    their distinct runs of ``words`` words (split at ASCII white space, A-Z lowered). A
    text of fewer words is one shingle.

    Returns one row per document: doc_id, text_key (xxhash64 of the text), n_shingles,
    component_id (the smallest doc_id reachable by links, itself included) and first
    (whether the row carries its class's smallest doc_id and, for that id, text_key).

    A null text or one without words has no shingles, links with nothing and is its own
    class. Repeated rows are members like any other; several rows may then be ``first``.
    A null doc_id is never the smallest unless its whole class has none. Other columns
    are ignored. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    sets = _describe(docs, words, percent)
    near = keep(components(keep(_neighbours(sets, percent), "neighbours")), "near")
    classes = keep(components(keep(_verified(docs, near, words, percent), "verified")), "classes")
    members = sets.select("doc_id", "text_key", "size", "name").join(classes, F.col("name") == F.col("node"), "left")
    members = members.withColumn("class", F.coalesce("component", "name"))
    linked = members.where("size > 0")
    lowest = linked.groupBy("class").agg(
        F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))), F.min(F.struct("doc_id", "text_key"))).alias("low")
    )
    result = ("doc_id", "text_key", F.col("size").alias("n_shingles"))
    alone = members.where("size = 0").select(*result, F.col("doc_id").alias("component_id"), F.lit(True).alias("first"))
    return alone.union(
        linked.join(lowest, "class").select(
            *result, F.col("low.doc_id").alias("component_id"), F.struct("doc_id", "text_key").eqNullSafe(F.col("low")).alias("first")
        )
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns and one document of each similarity class.

    The smallest doc_id stays. Of repeated rows one stays. Documents without words have no
    class and all stay.
    """
    return apart(docs, ["doc_id", "text"], lambda rows: _representatives(rows, words, percent))


def _representatives(docs: DataFrame, words: int, percent: int) -> DataFrame:
    classes = similarity_classes(docs, words, percent)
    gone = classes.where("NOT first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    again = classes.where("first AND n_shingles > 0").groupBy("doc_id", "text_key").count().where("count > 1")
    again = again.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.xxhash64("text") == F.col("_key"))
    left = docs.join(gone, same, "left_anti")
    once = docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, same, "left_anti").unionByName(once)
