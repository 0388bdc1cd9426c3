"""Interleave sources so that every stretch of the result keeps target weights.

Each source is cut into blocks. With weight w its i-th block (from 0) may not come before
slot i / w and must come by slot (i + 1) / w. Slots are filled with the released block of
the earliest deadline. At any point a source is then less than one block ahead of or
behind its share (proportionate fair scheduling). When a source runs out, the others share
its slots by their weights.

Release times and deadlines are exact fractions of the whole table's slots, so no rounding
adds up. The driver only decides the order of blocks, from the number of rows of each source.
The rows are placed by DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import batched
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import apart
from demandlens.session import scratch_path

PERIOD = 1_000_000


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) in proportion to each source's rows to ``power``.

    A power below 1 gives small sources more room than their size, 1 keeps the sizes.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def block_order(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """For each slot, the source (its place in the lists) and the number of its block.

    ``weights`` are positive, and ``blocks`` has the number of blocks of each source, at least one.
    """
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    rates = [int(w * scale) for w in exact]
    shared = gcd(*rates)
    rates = [r // shared for r in rates]
    # Sources in the order in which they run out. When e of them have, they hold spent[e]
    # blocks, and the others have the weight left[e] together.
    ends = sorted(range(len(rates)), key=lambda s: Fraction(blocks[s], rates[s]))
    spent, left = [0], [sum(rates)]
    for s in ends:
        spent.append(spent[-1] + blocks[s])
        left.append(left[-1] - rates[s])
    phase = [0] * len(rates)

    def due(s: int, n: int) -> tuple[int, int]:
        """The time, in slots, at which the share of ``s`` reaches ``n`` blocks: rounded down and up."""
        e, rate = phase[s], rates[s]
        if blocks[ends[e]] * rate < n * rates[ends[e]]:
            e = phase[s] = bisect_left(ends, True, e, key=lambda x: blocks[x] * rate >= n * rates[x])
        whole, rest = divmod(left[e] * n, rate)
        return spent[e] + whole, spent[e] + whole + (rest > 0)

    done = [0] * len(rates)
    released = [(due(s, 1)[1], s) for s in range(len(rates))]
    heapify(released)
    waiting: list[tuple[int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and waiting[0][0] <= slot:
            s = heappop(waiting)[1]
            heappush(released, (due(s, done[s] + 1)[1], s))
        s = heappop(released)[1]
        yield s, done[s]
        done[s] += 1
        if done[s] < blocks[s]:
            heappush(waiting, (due(s, done[s])[0], s))


def _schedule(sizes: DataFrame, block_rows: int, period: int) -> DataFrame:
    """The slot of every block as (_source, _block, slot), from (source, weight, rows)."""
    spark = sizes.sparkSession
    found = sizes.toArrow()
    path = scratch_path(spark, "llm", "mixture")
    order = block_order(found["weight"].to_pylist(), [-(-n // block_rows) for n in found["rows"].to_pylist()])
    names, slot = found["source"].combine_chunks(), 0
    kind = f"_source {sizes.schema['source'].dataType.simpleString()}, _block long, slot long"
    spark.createDataFrame([], kind).write.parquet(path)
    for some in batched(order, period):
        sources, blocks = zip(*some)
        columns = [names.take(pa.array(sources)), pa.array(blocks, pa.int64()), pa.array(range(slot, slot + len(some)), pa.int64())]
        spark.createDataFrame(pa.table(columns, ["_source", "_block", "slot"])).write.mode("append").parquet(path)
        slot += len(some)
    return spark.read.schema(kind).parquet(path)


def mix(docs: DataFrame, weights: DataFrame, block_rows: int = 16, period: int = PERIOD) -> DataFrame:
    """``docs`` with the place of each row in the mixture: slot and place.

    Ordered by (slot, place), any prefix holds less than one block more or less of a source
    than its weight asks for among the sources that have rows left. Slots have no gaps. No
    row is dropped or repeated.

    ``docs`` needs doc_id, text and source; other columns pass through, except slot and
    place, which are replaced. ``weights`` has (source, weight). A source without a positive
    finite weight counts as the smallest given one (1 if there is none). A null source is a
    source. The order within a source depends only on doc_id and text. Equal rows are
    interchangeable. The schedule is written every ``period`` slots, which bounds the
    driver's memory and changes nothing in the result.
    """
    return apart(docs, ["doc_id", "text", "source", "slot", "place"], lambda rows: _placed(rows, weights, block_rows, period))


def _placed(docs: DataFrame, weights: DataFrame, block_rows: int, period: int) -> DataFrame:
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = docs.groupBy("source").agg(F.count("*").alias("rows"))
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    given = given.where("weight > 0 AND weight < double('Infinity')").groupBy("_source").agg(F.max("weight").alias("weight"))
    wanted = present.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", F.expr("coalesce(weight, min(weight) OVER (), 1D)").alias("weight"), "rows"
    )
    plan = _schedule(wanted, block_rows, period)

    # Number the rows of a source bucket by bucket, so that no task sees a whole source.
    order = F.xxhash64("doc_id", "text")
    rows = docs.drop("slot", "place").withColumn("_hash", order).withColumn("_bucket", F.pmod(F.shiftrightunsigned("_hash", 8), F.lit(buckets)))
    sizes = rows.groupBy(F.col("source").alias("_s"), F.col("_bucket").alias("_b")).agg(F.count("*").alias("_n"))
    before = F.expr("coalesce(sum(_n) OVER (PARTITION BY _s ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    # Each bucket gets the slots of the blocks that its rows fall into.
    first, last = F.floor(F.col("_before") / block_rows), F.floor((F.col("_before") + F.col("_n") - 1) / block_rows)
    sizes = sizes.withColumn("_before", before).withColumn("_own_block", F.explode(F.sequence(first, last)))
    sizes = sizes.join(plan, F.col("_s").eqNullSafe(F.col("_source")) & (F.col("_own_block") == F.col("_block")))
    sizes = sizes.groupBy("_s", "_b", "_before").agg(F.sort_array(F.collect_list("slot")).alias("_slots"))
    own = F.expr("row_number() OVER (PARTITION BY source, _bucket ORDER BY _hash) - 1")
    number = F.col("_before") + F.col("_own")
    return (
        rows.withColumn("_own", own)
        .join(sizes, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("slot", F.get("_slots", (F.floor(number / block_rows) - first).cast("int")))
        .withColumn("place", (number % block_rows).cast("int"))
        .select(*docs.drop("slot", "place").columns, "slot", "place")
    )


def in_mixed_order(docs: DataFrame, weights: DataFrame, block_rows: int = 16) -> DataFrame:
    """``docs`` with its own columns, sorted into the order of the mixture."""
    own = {c: f"_own_{c}" for c in ("slot", "place") if c in docs.columns}
    placed = mix(docs.withColumnsRenamed(own), weights, block_rows).orderBy("slot", "place").drop("slot", "place")
    return placed.withColumnsRenamed({new: c for c, new in own.items()}).select(*docs.columns)
