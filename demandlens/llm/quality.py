"""Score how well a document reads, from statistics of its text alone.

Random Fourier features of the statistics approximate a Gaussian kernel. Tasks sum the
normal equations of their rows, the driver adds up and solves one small system (ridge
regression), and an isotonic fit on rows left out of it turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep, small_batches
from demandlens.llm.words import NOT_NEWLINE, NOT_SPACE, byte_set, hash_runs, row_numbers, slices, split, text_buffer

FEATURES = 384
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1e-3
SAMPLE = 200_000  # labelled rows used to fit
FIT_TASKS = 16

_CLASSES = [
    byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A)), byte_set((0x30, 0x39)), byte_set((0x80, 0xFF)),
    byte_set((0x2C, 0x2C), (0x2E, 0x2E)),
    byte_set((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
]


def _by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _longest(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    out = np.zeros(count)
    np.maximum.at(out, rows, values)
    return out


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; zeros for null or empty ones.

    Shares of letter cases, digits and signs; lengths of words and lines; how often words
    follow themselves or recur; and the worst line's share of signs, capitals and repeats,
    since a document may be broken in one place only.
    """
    data, offsets = text_buffer(texts)
    count = len(offsets) - 1
    starts, ends, words = split(data, offsets, NOT_SPACE)
    n = np.diff(words)
    rows = row_numbers(words)
    hashes = hash_runs(data, starts, ends)
    size = np.maximum(np.diff(offsets), 1)
    shares = [_by_row(c[data], offsets) / size for c in _CLASSES]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    order = np.lexsort((hashes, rows))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    distinct = np.bincount(rows[order][new], minlength=count)
    some = np.maximum(n, 1)
    # Lines.
    first, last, lines = split(data, offsets, NOT_NEWLINE)
    line_row = row_numbers(lines)
    edges = np.searchsorted(starts, np.append(first, len(data)))
    in_line = np.maximum(np.diff(edges), 1)
    signs = np.concatenate([[0.0], np.cumsum(_CLASSES[5][data])])
    upper = np.concatenate([[0.0], np.cumsum(_CLASSES[0][data])])
    repeats = np.concatenate([[0.0], np.cumsum(again)])
    length = np.maximum(last - first, 1)
    worst = [
        _longest((signs[last] - signs[first]) / length, line_row, count),
        _longest(np.where(in_line > 4, (upper[last] - upper[first]) / length, 0), line_row, count),
        _longest(np.where(in_line > 4, (repeats[edges[1:]] - repeats[edges[:-1]]) / in_line, 0), line_row, count),
    ]
    return np.stack(
        [np.log1p(n), np.log1p(np.diff(lines)), np.diff(offsets) / some / 10, *(np.sqrt(s) for s in shares),
         np.sqrt(np.bincount(rows[again], minlength=count) / some), distinct / some ** 0.9, *(np.sqrt(w) for w in worst)],
        axis=1,
    ).astype(np.float64)


@dataclass
class QualityModel:
    """Everything needed to score statistics."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -5, 5)
        waves = np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.steps), 0, 1)


def isotonic(x: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing rates of hits at the increasing places ``x``.

    Returns each level's mean place and rate. In between, rates are interpolated.
    """
    levels: list[list[float]] = []
    for place, h, n in zip(x, hits, rows):
        levels.append([place * n, h, n])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            top = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], top)]
    places, hit, n = np.array(levels).T
    return places / n, hit / n


def _sums(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``of(statistics, labels)`` over all rows; a task sends one array of fixed size."""
    def run(batches):
        total = None
        for b in batches:
            if b.num_rows:
                x = np.array(b.column("stats").to_pylist())
                part = of(x, b.column("label").to_numpy(zero_copy_only=False).astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    found = [np.frombuffer(bytes(r[0])) for r in rows.mapInArrow(run, "total binary").collect()]
    return sum(found) if found else np.zeros(0)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows (stats, label 0 or 1); one row in five only calibrates.

    Without rows, every score is 0.5.
    """
    fifth = F.pmod(F.xxhash64("stats"), F.lit(5)) == 0
    labelled = keep(labelled.select("stats", "label").repartition(FIT_TASKS), "labelled")
    moments = _sums(labelled, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    if not len(moments):
        d = statistics(pa.array([""])).shape[1]
        return QualityModel(np.zeros(d), np.ones(d), np.zeros((d, 1)), np.zeros(1), np.zeros(2), (np.zeros(1), np.full(1, 0.5)))
    d = (len(moments) - 1) // 2
    mean = moments[1 : d + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[d + 1 :] / moments[0] - mean**2, 1e-6))
    random = np.random.default_rng(7)
    model = QualityModel(
        mean, scale, random.normal(size=(d, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
        (np.zeros(1), np.zeros(1)),
    )

    def equations(x, y):
        f = model.features(x)
        return np.concatenate([f.T @ f, (f.T @ y)[:, None]], axis=1).ravel()

    system = _sums(labelled.where(~fifth), equations)
    if not len(system):
        system = _sums(labelled, equations)
    system = system.reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * np.eye(FEATURES + 1), system[:, -1])

    def histogram(x, y):
        at = np.clip(np.round((model.raw(x) + 1) * 300), 0, 900).astype(int)
        return np.concatenate([np.bincount(at, y, 901), np.bincount(at, minlength=901)]).astype(float)

    counts = _sums(labelled.where(fifth), histogram)
    if not len(counts) or counts[901:].sum() < 50:  # too few to calibrate on their own
        counts = _sums(labelled, histogram)
    seen = np.flatnonzero(counts[901:])
    model.steps = isotonic(seen / 300 - 1, counts[:901][seen], counts[901:][seen])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) as ``labels`` (doc_id, label) teaches.

    Returns doc_id and score (0 to 1, higher: label 1 is likelier). Only the text decides a
    score. Null and empty texts get the score of an empty text. At most ``SAMPLE`` labelled
    rows, chosen by a hash of the id, are used to fit. Labels other than 0 and 1 are ignored;
    of several labels for one id the smallest counts. Repeated documents are scored row by
    row. Other columns are ignored.
    """
    small_batches(docs.sparkSession)

    def describe(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                stats = statistics(batch.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1) * stats.shape[1], pa.int32()), pa.array(stats.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    stats = keep(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, stats array<double>"), "statistics")
    known = labels.where("label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    model = fit(stats.join(known, "doc_id"))

    def score(batches):
        for b in batches:
            x = np.array(b.column("stats").to_pylist()).reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return stats.mapInArrow(score, f"doc_id {kind}, score double")
