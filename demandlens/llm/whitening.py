"""Whiten embeddings: uncorrelated components of equal variance, from exact sums.

Only variances are summed, those of every dimension and of the sum of every two
dimensions. As var(a + b) = var(a) + var(b) + 2 cov(a, b), they give all covariances
(polarisation). Entries are whole numbers, centred before they are squared, so the sums are
exact and do not depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep

SCALE = 256
ROWS = 1024  # squared at a time
SAFE = 1 << 62


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, floor(256 * entry) as long, of the vectors without null or non-finite entries."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform(entries, lambda c: F.floor(c * SCALE))
    return vectors.where(finite).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, padded with zeros to ``width``."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    size = np.diff(offsets)
    out = np.zeros((len(size), width), np.int64)
    out[np.repeat(np.arange(len(size)), size), np.concatenate([np.arange(n) for n in size] or [[]]).astype(int)] = values[offsets[0] : offsets[-1]]
    return out


def _exact(x: np.ndarray, most: int) -> np.ndarray:
    """``x`` as Python integers if sums up to ``most`` could leave 64 bits."""
    return x if most < SAFE else x.astype(object)


def _sums(x: np.ndarray) -> list[int]:
    x = _exact(x, int(np.abs(x).max(initial=0)) * len(x))
    return [int(v) for v in x.sum(0)]


def _pair_squares(y: np.ndarray) -> list[int]:
    """For each dimension i, the summed squares of y_i + y_j for j = i and all later j.

    With j = i that is (2 y_i)**2.
    """
    y = _exact(y, (2 * int(np.abs(y).max(initial=0))) ** 2 * len(y))
    return [int(s) for i in range(y.shape[1]) for s in ((y[:, i, None] + y[:, i:]) ** 2).sum(0)]


def _total(rows: DataFrame, width: int, count: int, summed) -> list[int]:
    """``summed`` of all vectors, a list of ``count`` exact sums, added up by Spark."""
    def run(batches):
        own = [0] * count
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            for a in range(0, len(x), ROWS):
                own = [s + t for s, t in zip(own, summed(x[a : a + ROWS]))]
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(own, pa.decimal128(38))], ["place", "part"])

    parts = rows.select("x").mapInArrow(run, "place int, part decimal(38,0)")
    found = parts.groupBy("place").agg(F.sum("part").alias("part")).collect()
    total = [0] * count
    for row in found:
        total[row["place"]] = int(row["part"])
    return total


def covariance(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors ``x``, their sum in every dimension, and their covariance matrix (divisor n)."""
    n = fit.count()
    sums = _total(fit, width, width, _sums)
    centre = np.array([round(s / n) for s in sums] if n else [0] * width, np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what rounding the means leaves
    squares = iter(_total(fit, width, width * (width + 1) // 2, lambda x: _pair_squares(x - centre)))
    spread = [[n * next(squares) - (rest[i] + rest[j]) ** 2 for j in range(i, width)] for i in range(width)]
    own = [row[0] // 4 for row in spread]
    matrix = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            both = own[i] if i == j else spread[i][j - i] - own[i] - own[j]
            matrix[i, j] = matrix[j, i] = both / ((1 if i == j else 2) * n * n) if n else 0.0
    return n, sums, matrix


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project every vector on the strongest ``components``, each scaled to variance 1.

    ``vectors`` has (vec_id, embedding). Vectors that are null or hold null or non-finite
    entries are left out. Mean and covariance are those of the distinct whole-number vectors
    x = floor(256 * entry), so copies do not count. Shorter vectors count as padded with zeros.
    Every row is projected, repeated ones too. Other columns are ignored.

    Returns vec_id; component, from 1, by falling variance; n, the distinct vectors; deviation,
    the summed squares of n * x - sum(x), exact; whitened (null for a component without
    variance); explained, its share of the variance (null if there is none); identity_error, by
    how much the covariance of the whitened values misses the identity at most (null if no
    component has variance).
    """
    rows = keep(whole_vectors(vectors), "vectors")
    fit = keep(rows.select("x").distinct(), "distinct_vectors")
    width = fit.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    n, sums, matrix = covariance(fit, width)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > 1e-12 * max(values.max(initial=0), 1e-300)
    scaled = axes / np.sqrt(np.where(real, values, np.nan))
    good, trace = scaled[:, real], float(np.trace(matrix))
    error = float(np.abs(good.T @ matrix @ good - np.eye(good.shape[1])).max()) if real.any() else None
    explained = [float(v) / trace if trace else None for v in values]

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            most = (n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)) ** 2 * width
            exact = _exact(x, most)
            far = ((exact * n - np.array(sums, exact.dtype)) ** 2).sum(1)
            white = (x - np.array(sums, float) / max(n, 1)) @ scaled
            for c in range(len(values)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([int(f) for f in far], pa.decimal128(38)), pa.array(white[:, c], from_pandas=True)],
                    ["vec_id", "deviation", "whitened"],
                ).append_column("component", pa.array([c + 1] * len(x), pa.int32()))

    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened double, component int"
    share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("component") - 1)
    return rows.mapInArrow(run, kind).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
