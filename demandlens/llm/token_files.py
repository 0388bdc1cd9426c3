"""Token ids in Arrow files of equal-length sequences.

A file is in the Arrow IPC file format. Its rows are sequences of ``length`` tokens:

* ``tokens``: fixed-size list of uint16 (uint32 for vocabularies above 65,536),
* ``mask``: fixed-size list of booleans, false only for the padding of a file's last row,
* ``ends``: fixed-size list of booleans, true at the last token of each document,
* ``docs``: ids of the documents that end in the row.

Since all rows of a file have one size and nothing is compressed, row i of a
memory-mapped file is found by arithmetic and read without a copy (``TokenFile``).
Documents follow each other in the given order, within and across files.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.store import keep, partitions, small_batches
from demandlens.llm.words import slices
from demandlens.session import scratch_path

ROWS_PER_BATCH = 256
CACHED_WORDS = 700_000
_SIGNS = b".,;:!?&%$#*|()\"+-=/"  # ASCII signs that never join the letters before them
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordEncoder:
    """Encodes texts word by word, for BPE tokenizers that drop white space and letter case.

    Such a tokenizer encodes each white-space separated word on its own, so the ids of
    words seen before are reused. It also splits letters from the signs that follow them,
    so new words are learned without their trailing signs. New words of letters only are
    encoded together by a copy of the tokenizer without normalising; each ends with the one
    token that carries the end-of-word mark.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        mark = self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str, tokenizer=None) -> np.ndarray:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _learn(self, words: set[bytes]) -> None:
        plain, other, signed = set(), set(), []
        for word in words:
            stem = word.rstrip(_SIGNS)
            if stem.isalpha() and stem.islower():  # ASCII letters
                plain.add(stem)
            else:
                text = stem.decode()
                # Some letters end in a mark once normalised, which takes the signs that follow.
                if not (text and unicodedata.normalize("NFC", text[-1].lower())[-1].isalpha()):
                    stem = word
                if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                    plain.add(stem)
                else:
                    other.add(stem)
            if len(stem) < len(word):
                signed.append((word, stem))
        known = self.known
        other.update({word[len(stem) :] for word, stem in signed})
        new = [word for word in plain if word not in known]
        for a in range(0, len(new), 5000):
            some = new[a : a + 5000]
            ids = self._ids(b" ".join(some).decode(), self.letters)
            ends = ((np.flatnonzero(self.last[ids]) + 1) * self.dtype.itemsize).tolist()
            raw = ids.tobytes()
            known.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        for word in other:
            if word not in known:
                known[word] = self._ids(word.decode()).tobytes()
        for word, stem in signed:
            known[word] = known[stem] + known[word[len(stem) :]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed; null counts as empty."""
        split = []
        for text in texts:
            raw = (text or "").encode()
            if b"<|" in raw:  # may hold a special token
                split.append(None)
            elif b"\xcc" in raw or b"\xcd" in raw:  # accents may combine differently with capitals
                split.append(raw.split())
            else:
                split.append(raw.translate(_LOWER).split())
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        self._learn({w for words in split if words for w in words if w not in known})
        return [
            self._ids(text).tobytes() if words is None else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, split)
        ]


_ENCODERS: dict[str, WordEncoder] = {}


def _rows(tokens: np.ndarray, ends: np.ndarray, docs: list, real: int, length: int, schema: pa.Schema):
    """Record batches for whole sequences. docs: ids of the documents that end in them."""
    counts = np.add.reduceat(ends, np.arange(0, len(ends), length), dtype=np.int64) if len(ends) else np.zeros(0, np.int64)
    mask = np.arange(len(tokens)) < real
    offsets = np.concatenate([[0], np.cumsum(counts)])
    whole = pa.RecordBatch.from_arrays(
        [*(pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (tokens, mask, ends)),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(docs, schema.field("docs").type.value_type))],
        schema=schema,
    )
    for a in range(0, whole.num_rows, ROWS_PER_BATCH):
        yield whole.slice(a, ROWS_PER_BATCH)


def write_token_files(docs: DataFrame, tokenizer: str, order: list[str], end_id: int = 1, length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files, and return the list of files.

    ``tokenizer`` is the path of a tokenizers JSON file on every executor; it must drop white
    space and letter case. Documents come in the order of the columns ``order``; rows that
    tie keep some fixed order. Each ends with ``end_id``. A null or empty text is only that
    id. Columns other than doc_id, text and ``order`` are ignored.

    Returns part, path, n_docs, n_tokens, in the order of part. Files lie in the shared
    working folder. A task that is repeated writes a file of a new name, and only files of
    finished tasks are listed.
    """
    spark = small_batches(docs.sparkSession)
    folder = scratch_path(spark, "llm", "tokens")
    rows = docs.select("doc_id", "text", *(F.col(c).alias(f"_order{i}") for i, c in enumerate(order)))
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    keys = [*(f"_order{i}" for i in range(len(order))), "_row"]
    rows = rows.repartitionByRange(partitions(spark), *keys).sortWithinPartitions(*keys).select("doc_id", "text")

    def run(batches):
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
        end = np.array([end_id], encoder.dtype).tobytes()
        files, place = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        left, left_ends, left_docs, n_docs, n_tokens, sink = np.zeros(0, encoder.dtype), np.zeros(0, bool), [], 0, 0, None
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                if sink is None:
                    flags = pa.list_(pa.bool_(), length)
                    schema = pa.schema({
                        "tokens": pa.list_(pa.from_numpy_dtype(encoder.dtype), length), "mask": flags, "ends": flags,
                        "docs": pa.list_(batch.column("doc_id").type),
                    })
                    stream = files.open_output_stream(f"{place}/{name}")
                    sink = pa.ipc.new_file(stream, schema)
                ids = encoder.encode(batch.column("text").to_pylist())
                sizes = np.array([len(x) for x in ids]) // encoder.dtype.itemsize + 1
                tokens = np.concatenate([left, np.frombuffer(end.join([*ids, b""]), encoder.dtype)])
                ends = np.zeros(len(tokens), bool)
                ends[: len(left)] = left_ends
                ends[len(left) + np.cumsum(sizes) - 1] = True
                names = left_docs + batch.column("doc_id").to_pylist()
                full = len(tokens) // length * length
                done = int(ends[:full].sum())
                for b in _rows(tokens[:full], ends[:full], names[:done], full, length, schema):
                    sink.write_batch(b)
                left, left_ends, left_docs = tokens[full:].copy(), ends[full:].copy(), names[done:]
                n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + int(sizes.sum())
        if sink is not None:
            if len(left):
                pad = length - len(left)
                for b in _rows(np.pad(left, (0, pad)), np.pad(left_ends, (0, pad)), left_docs, len(left), length, schema):
                    sink.write_batch(b)
            sink.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_docs": n_docs, "n_tokens": n_tokens}])

    return keep(rows.mapInArrow(run, "part long, path string, n_docs long, n_tokens long"), "token_files").orderBy("part")


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped."""

    def __init__(self, path: str):
        files, place = pyarrow.fs.FileSystem.from_uri(path)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else files.open_input_file(place))

    def batches(self):
        for i in range(self.reader.num_record_batches):
            yield self.reader.get_batch(i)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of the i-th sequence, without a copy.

        Batches hold ``ROWS_PER_BATCH`` sequences except where a file was flushed earlier, so
        the batch is found from the row counts.
        """
        starts = self._starts()
        b = int(np.searchsorted(starts, i, "right")) - 1
        batch, row = self.reader.get_batch(b), int(i - starts[b])
        size = batch.column("tokens").type.list_size
        tokens, mask = (batch.column(c).flatten()[row * size : (row + 1) * size] for c in ("tokens", "mask"))
        return tokens.to_numpy(), mask

    def _starts(self) -> np.ndarray:
        if not hasattr(self, "_first"):
            self._first = np.cumsum([0, *(b.num_rows for b in self.batches())])
        return self._first


def read_documents(files: DataFrame, kind: str = "bigint") -> DataFrame:
    """Every document of the token files, read back from them, one file a task at a time.

    ``files`` is what ``write_token_files`` returned, ``kind`` the type of doc_id. Returns
    doc_id; start, the number of ids of all documents before it; n_tokens with the end id;
    ids_crc32, the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    spark: SparkSession = files.sparkSession
    listed = files.select("path", "n_tokens").collect()  # one row a file
    starts = accumulate((n for _, n in listed), initial=0)
    todo = spark.createDataFrame([(p, s) for (p, _), s in zip(listed, starts)], "path string, start long")

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                crc, size = 0, 0  # of the document that goes on in the next batch
                for rows in TokenFile(path).batches():
                    ids = rows.column("tokens").flatten().to_numpy()
                    ends = np.flatnonzero(rows.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                    real = int(rows.column("mask").flatten().true_count)
                    raw, out, a = ids.astype("<u4").view(np.uint8).data, [], 0
                    for e in ends.tolist():
                        n = size + e - a
                        out.append((start, n, zlib.crc32(raw[4 * a : 4 * e], crc)))
                        start, a, crc, size = start + n, e, 0, 0
                    crc, size = zlib.crc32(raw[4 * a : 4 * real], crc), size + real - a
                    at, n, sums = zip(*out) if out else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("docs").flatten(), *(pa.array(x, pa.int64()) for x in (at, n, sums))],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = todo.repartition(max(1, min(len(listed), 10 * partitions(spark))))
    return spread.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
