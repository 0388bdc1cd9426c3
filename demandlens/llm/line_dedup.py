"""Remove passages that a document shares with an earlier one, line by line.

A passage is a run of lines without a gap that has enough words. Each line begins one
shortest such run and ends another. Every longer passage is a union of these, so comparing
their hashes finds all passages that two documents share, however their other lines are
spread over the corpus. Each run belongs to the earliest document that holds it, its owner.
Later documents lose the run's lines; the owner keeps them. No pairs of documents are formed,
so the work grows with the number of lines, however many documents share one.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import apart, grouped_rows, keep, partitions, small_batches
from demandlens.llm.words import NOT_NEWLINE, NOT_SPACE, hash_runs, row_numbers, slices, split, text_buffer

LEAST_WORDS = 10


def shortest_runs(passage: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs of at least ``least_words`` words.

    One run begins and one ends at each line, where the lines around it suffice. ``passage``
    numbers the stretches of lines without a gap, and no run leaves its stretch.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.arange(len(words))
    last = np.maximum(np.searchsorted(total, total[:-1] + least_words) - 1, line)
    first = np.minimum(np.searchsorted(total, total[1:] - least_words, "right") - 1, line)
    begins = last < len(words)
    begins[begins] = passage[last[begins]] == passage[begins]
    ends = first >= 0
    ends[ends] = passage[first[ends]] == passage[ends]
    ends[ends] = last[first[ends]] != line[ends]  # found from its first line already
    return np.concatenate([line[begins], first[ends]]), np.concatenate([last[begins], line[ends]])


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Shortest runs of all documents: doc_id, text_key, first and last line (from 0), hash."""
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                data, offsets = text_buffer(batch.column("text"))
                starts, ends, rows = split(data, offsets, NOT_NEWLINE)
                row = row_numbers(rows)
                breaks = np.concatenate([[0], np.cumsum(data == 10)])
                line = breaks[starts] - breaks[offsets[row]]
                word = split(data, offsets, NOT_SPACE)[0]
                words = np.searchsorted(word, ends) - np.searchsorted(word, starts)
                gap = (np.diff(row) != 0) | (np.diff(line) != 1)
                first, last = shortest_runs(np.concatenate([[0], np.cumsum(gap)])[: len(row)], words, least_words)
                order = np.lexsort((last, first))
                first, last = first[order], last[order]
                of = pa.array(row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(line[first], pa.int32()),
                     pa.array(line[last], pa.int32()), pa.array(hash_runs(data, starts[first], ends[last]).view(np.int64))],
                    ["doc_id", "text_key", "first", "last", "hash"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, first int, last int, hash long")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Which lines of which documents to delete: doc_id, text_key (xxhash64 of the text), gone."""
    spark = small_batches(docs.sparkSession)
    runs = keep(_runs(docs, least_words).withColumn("doc", F.struct("doc_id", "text_key")).drop("doc_id", "text_key"), "runs")
    owners = runs.groupBy("hash").agg(F.min("doc").alias("owner"), F.max("doc").alias("latest")).where("owner <> latest")
    shared = runs.join(owners.select("hash", "owner"), "hash").where("doc <> owner")
    shared = shared.select(F.xxhash64("doc").alias("part"), "doc.doc_id", "doc.text_key", "first", "last")

    def found(batches):
        for _, rows in grouped_rows(batches, "part", "doc_id", "text_key", "first", "last"):
            gone: list[int] = []
            for _, doc_id, text_key, first, last in rows:
                gone.extend(range(max(first, gone[-1] + 1) if gone else first, last + 1))
            yield doc_id, text_key, gone

    def run(batches):
        for some in batched(found(batches), 5000):
            ids, keys, gone = zip(*some)
            columns = [pa.array(ids), pa.array(keys, pa.int64()), pa.array(gone, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "gone"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spread = shared.repartition(partitions(spark), "part").sortWithinPartitions("part", "first", "last")
    return spread.mapInArrow(run, f"doc_id {kind}, text_key long, gone array<int>")


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with all its columns, its texts without passages that an earlier document holds.

    A passage has at least ``least_words`` words in lines that follow each other. Adds
    n_removed, the number of deleted lines. Earlier means a smaller doc_id. Lines must agree
    except for the case of A-Z; an empty line ends a passage. Every deleted passage is still
    held by the earliest document that has it.

    Documents without id or text stay as they are. Rows of the same id and text are one
    document, and are changed alike. A document may lose all its text; no row is dropped.
    """
    return apart(docs, ["doc_id", "text", "n_removed"], lambda rows: _deleted(rows, least_words))


def _deleted(docs: DataFrame, least_words: int) -> DataFrame:
    gone = keep(repeated_lines(docs, least_words), "repeated_lines").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    found = docs.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    # As the element of an array, the lines are split once and not for each line that stays.
    left = F.expr(
        "transform(array(split(text, '\\n')), lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\\n'))[0]"
    )
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    return found.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
