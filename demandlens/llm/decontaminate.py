"""Find benchmark passages in a training corpus with suffix arrays.

Every task builds suffix arrays over the words of its share of the corpus and looks up
all suffixes of the benchmark items in them by binary search. The corpus is never
shuffled; the benchmark, which is small, travels to the tasks in blocks of bounded
size. Each item found this way is then compared with the document word by word, which gives
their longest verbatim match and its place in both.

A window is ``window`` consecutive words of an item. An item of fewer words, but not
none, is one window. Words are runs of digits, ASCII letters and non-ASCII characters,
with A-Z lowered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import small_batches
from demandlens.llm.words import ALNUM, SequenceHashes, row_numbers, slices, word_hashes

BLOCK_BYTES = 32 << 20
RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, longest_match long, match_at long, match_item string, item_at long"


class TestSuffixes:
    """The distinct windows of some items, ready for binary search.

    Attributes: ``words`` sorted hashes of all item words; ``keys[n]`` sorted windows of n
    words, each as the words' numbers (from 1) in big-endian bytes; ``owners[n]`` offsets
    and item numbers for each of those windows; ``names`` the items' ids as strings; ``texts``
    the hashes of all words in their order, and ``rows`` where each item begins among them.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        hashes, rows = word_hashes(pa.array(texts, pa.string()), ALNUM)
        self.window = window
        self.words = np.unique(hashes)
        self.names = ids
        self.texts, self.rows = hashes, rows
        self.keys: dict[int, np.ndarray] = {}
        self.owners: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        numbers = np.searchsorted(self.words, hashes) + 1
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
            if b > a:
                n = min(window, b - a)
                own = np.lib.stride_tricks.sliding_window_view(numbers[a:b], n)
                found.setdefault(int(n), []).append((as_keys(own), np.full(len(own), i)))
        for n, parts in found.items():
            keys, items = (np.concatenate(x) for x in zip(*parts))
            self.keys[n], which = np.unique(keys, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), items]), axis=1)
            self.owners[n] = np.searchsorted(pairs[0], np.arange(len(self.keys[n]) + 1)), pairs[1]


def as_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def find(hashes: np.ndarray, rows: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the tests' windows: word position, window length, window number.

    Only suffixes that begin with enough benchmark words to hold a whole window enter the
    suffix array; no other suffix can match.
    """
    none = np.zeros(0, np.int64)
    if not tests.keys or not len(hashes):
        return none, none, none
    number = np.searchsorted(tests.words, hashes)
    number[number == len(tests.words)] = 0
    number = np.where(tests.words[number] == hashes, number + 1, 0)
    # How many benchmark words follow without a gap, within the document.
    stop = np.append(number == 0, True)
    stop[rows] = True
    stops = np.flatnonzero(stop)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = np.flatnonzero(number)
    follow = stops[np.searchsorted(stops, at, "right")] - at
    at, follow = at[follow >= min(tests.keys)], follow[follow >= min(tests.keys)]
    if not len(at):
        return none, none, none
    depth = max(tests.keys)
    padded = np.concatenate([number, np.zeros(depth, number.dtype)])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[at]
    suffixes = as_keys(np.where(np.arange(depth) < follow[:, None], suffixes, 0))
    order = np.argsort(suffixes, kind="stable")
    suffix_array, suffixes = at[order], suffixes[order]
    for n, keys in tests.keys.items():
        low = np.searchsorted(suffixes, keys, "left")
        after = keys.view(">u4").reshape(-1, n).astype(np.int64)
        after[:, -1] += 1
        high = np.searchsorted(suffixes, as_keys(after), "left")
        count = high - low
        which = np.repeat(np.arange(len(keys)), count)
        place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        out.append((suffix_array[place], np.full(len(which), n), which))
    return tuple(np.concatenate(x) for x in zip(*out))


def _items(rows: np.ndarray, length: np.ndarray, which: np.ndarray, tests: TestSuffixes) -> dict[int, set[int]]:
    """Per row with hits, the numbers of the items whose windows occur in it."""
    found: dict[int, set[int]] = {}
    for n, (offsets, items) in tests.owners.items():
        own = length == n
        for row, w in np.unique(np.stack([rows[own], which[own]]), axis=1).T:
            found.setdefault(int(row), set()).update(items[offsets[w] : offsets[w + 1]].tolist())
    return found


def longest_match(words: np.ndarray, items: list[np.ndarray]) -> tuple[int, int, int, int]:
    """The longest run of words that a text shares with one of ``items``, all given as hashes.

    Returns its length, its place in the text, the item's number in the list and the place in
    the item. Ties go to the first place in the text, then to the first item and place in it.
    """
    text = SequenceHashes(words)
    # A number that is no word's hash, except by a chance of 2**-64, keeps the items apart.
    apart = np.full(1, 0x5851F42D4C957F2D, np.uint64)
    joined = SequenceHashes(np.concatenate([part for item in items for part in (item, apart)]))
    # If they share a run, they share all shorter ones too.
    least, most = 0, min(len(words), max(map(len, items)))
    while least < most:
        middle = (least + most + 1) // 2
        if np.isin(text.runs(middle), joined.runs(middle)).any():
            least = middle
        else:
            most = middle - 1
    runs, own = text.runs(least), joined.runs(least)
    at = int(np.isin(runs, own).argmax())
    place = int((own == runs[at]).argmax())
    begins = np.cumsum([0, *(len(item) + 1 for item in items)])
    number = int(np.searchsorted(begins, place, "right")) - 1
    return least, at, number, place - int(begins[number])


def scan(texts: pa.Array, blocks: list[TestSuffixes]) -> pa.StructArray:
    """The result columns for a column of texts."""
    hashes, rows = word_hashes(texts, ALNUM)
    count = len(rows) - 1
    row_of = row_numbers(rows)
    depth = np.zeros(len(hashes) + 1, np.int64)
    names: dict[int, set[str]] = {}
    best: dict[int, tuple[int, int, str | None, int]] = {}
    for tests in blocks:
        at, length, which = find(hashes, rows, tests)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + length, -1)
        for row, own in _items(row_of[at], length, which, tests).items():
            numbers = sorted(own)
            names.setdefault(row, set()).update(tests.names[i] for i in numbers if tests.names[i] is not None)
            n, place, i, inside = longest_match(
                hashes[rows[row] : rows[row + 1]], [tests.texts[tests.rows[i] : tests.rows[i + 1]] for i in numbers]
            )
            if row not in best or (-n, place) < (-best[row][0], best[row][1]):
                best[row] = n, place, tests.names[numbers[i]], inside
    n_hit = np.bincount(row_of[np.cumsum(depth[:-1]) > 0], minlength=count)
    own = [names.get(row, ()) for row in range(count)]
    digests = [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in own]
    size, place, item, inside = zip(*(best.get(row, (0, None, None, None)) for row in range(count))) if count else ((),) * 4
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(rows)), pa.array(n_hit), pa.array([len(x) for x in own], pa.int64()), pa.array(digests, pa.string()),
         pa.array(n_hit > 0), pa.array(size, pa.int64()), pa.array(place, pa.int64()), pa.array(item, pa.string()), pa.array(inside, pa.int64())],
        ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match", "match_at", "match_item", "item_at"],
    )


def _blocks(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The benchmark's windows, read to the driver in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES // 4:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield TestSuffixes(ids, texts, window)


def _apply(docs: DataFrame, benchmark: DataFrame, window: int, make, schema) -> DataFrame:
    """Run ``make(batch, result)`` over ``docs`` with the benchmark at hand in every task.

    Each block is a broadcast of its own, so no single object exceeds the bound.
    """
    spark = small_batches(docs.sparkSession)
    shared = [spark.sparkContext.broadcast(x) for x in _blocks(benchmark, window)]

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                yield make(batch, scan(batch.column("text"), [x.value for x in shared]))

    return docs.mapInArrow(run, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how much of it occurs in ``benchmark`` (item_id, text).

    Returns doc_id; n_words; n_hit, the words inside any occurrence of a window; n_items,
    the distinct ids of items with occurring windows; items_sha256 over those ids, sorted
    as strings and joined by commas; contaminated (n_hit > 0); longest_match, the words of
    the longest run that the document shares with one of those items; match_at and item_at,
    the words before it in the document and in the item match_item. On ties the first run in
    the document and the first item count. Without hits the length is 0, the rest null.

    A null or empty text has no words and no hits. Repeated documents are scored row by
    row; other columns are ignored. Items without an id count for hits, not for n_items.
    An empty benchmark hits nothing.
    """
    def make(batch, result):
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *result.flatten()], ["doc_id", *(f.name for f in result.type)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _apply(docs.select("doc_id", "text"), benchmark, window, make, f"doc_id {kind}, {RESULT}")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a benchmark window."""
    def make(batch, result):
        return batch.filter(pa.array(~np.asarray(result.field("contaminated"))))

    return _apply(docs, benchmark, window, make, docs.schema)
