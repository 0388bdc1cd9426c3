"""Exact search for the vectors with the highest inner products.

A score is the sum of partial scores over a few blocks of dimensions. Three passes
find the best vectors of each query without ranking everything (a three-phase uniform
threshold):

1. Every task lists, for each block of dimensions, its vectors of highest partial score, and
   adds up the whole scores of these alone. The k-th best of all lists is a cutoff that the true k-th best
   can only reach or exceed.
2. The cutoff goes to all tasks. A vector that reaches it must reach the cutoff's even
   share in some block. The partial scores of all others are never added up.
3. The whole scores of what is left are computed and ranked.

Queries are handled in blocks of bounded size against all vectors.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep

QUERY_BLOCK = 2048
ROWS = 2048
SCALE = 1024


def whole_numbers(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and floor(1024 * x) of their vectors as float64.

    Rows that are null or hold a null, NaN or infinite component are left out. Shorter
    vectors count as padded with zeros.
    """
    lists = column.to_pylist()
    good, rows = [], []
    for i, v in enumerate(lists):
        if v is not None and None not in v:
            x = np.array(v, np.float64)
            if np.isfinite(x).all():
                good.append(i)
                rows.append(x)
    width = max([width or 0, *map(len, rows)])
    out = np.zeros((len(rows), width))
    for i, x in enumerate(rows):
        out[i, : len(x)] = np.floor(SCALE * x)
    return np.array(good, np.int64), out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(vectors: DataFrame, queries: list, k: int, parts: int) -> DataFrame:
    """The k nearest vectors for one block of queries (vec_id, embedding)."""
    spark = vectors.sparkSession
    good, wanted = whole_numbers(pa.array([q[1] for q in queries], pa.list_(pa.float64())))
    ids = [queries[i][0] for i in good]
    edges = np.linspace(0, wanted.shape[1], parts + 1).astype(int)
    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    at = spark.sparkContext.broadcast(wanted)

    def scan(cutoffs):
        """List candidates; without cutoffs by rank in each block, else by the cutoffs' share."""
        def run(batches):
            held = [(np.zeros(0), np.zeros(0, np.int64)) for _ in at.value]
            for batch in batches:
                own, x = whole_numbers(batch.column("embedding"), at.value.shape[1])
                names = batch.column("vec_id").to_numpy(zero_copy_only=False)[own]
                partial = [x[:, : at.value.shape[1]][:, c] @ at.value[:, c].T for c in cuts]
                for q in range(len(at.value)) if len(own) else ():
                    if cutoffs is None:
                        chosen = np.unique(np.concatenate([_best(p[:, q], names, k + 1) for p in partial]))
                    else:
                        share = cutoffs.value[q] / parts
                        chosen = np.flatnonzero(np.logical_or.reduce([p[:, q] >= share for p in partial]))
                    if len(chosen):
                        whole = sum(p[chosen, q] for p in partial)
                        if cutoffs is not None:
                            chosen, whole = chosen[whole >= cutoffs.value[q]], whole[whole >= cutoffs.value[q]]
                        score = np.concatenate([held[q][0], whole])
                        name = np.concatenate([held[q][1], names[chosen]])
                        top = _best(score, name, k + 1)
                        held[q] = score[top], name[top]
            size = [len(s) for s, _ in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(held)), size)), pa.array(np.concatenate([n for _, n in held]), pa.int64()),
                 pa.array(np.concatenate([s for s, _ in held]).astype(np.int64))],
                ["query", "vec_id", "score"],
            )

        return vectors.mapInArrow(run, "query long, vec_id long, score long")

    # One more than k, since the query's own row is among the vectors.
    ranked = scan(None).withColumn("n", F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC)"))
    cutoffs = np.full(len(wanted), -np.inf)
    for q, score in ranked.where(F.col("n") == k + 1).select("query", "score").collect():
        cutoffs[q] = score
    found = scan(spark.sparkContext.broadcast(cutoffs))
    names = spark.createDataFrame(
        [(i, int(v), int(s)) for i, (v, s) in enumerate(zip(ids, (wanted**2).sum(1)))], "query long, query_id long, own_score long"
    )
    place = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
    own = "min(CASE WHEN vec_id = query_id AND score = own_score THEN place END) OVER (PARTITION BY query)"
    return keep(
        found.join(F.broadcast(names), "query").withColumn("place", F.expr(place)).withColumn("own", F.coalesce(F.expr(own), F.lit(k + 2)))
        .where("place <> own").withColumn("rank", F.expr("CAST(place - CAST(place > own AS int) AS int)")).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"),
        "nearest",
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int = 4) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` of highest score.

    Both have (vec_id, embedding), and every query is itself a row of ``vectors``; one such
    row is left out of its results. The score is the inner product of floor(1024 * x), exact
    while it stays below 2**53. Ties go to the smaller vec_id.

    Returns query_id, rank (from 1), vec_id, score; fewer rows where there are fewer vectors.
    Vectors that are null or hold null or non-finite components take no part, neither do rows
    without vec_id. Shorter vectors count as padded with zeros. Repeated rows are rows of
    their own, as candidates and as queries. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL")
    asked = queries.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    found = [_search(vectors, list(block), k, parts) for block in batched(asked.toLocalIterator(), QUERY_BLOCK)]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, found) if found else empty
