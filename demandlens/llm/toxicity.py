"""Score how toxic a document is with a small convolutional network.

Words are looked up by hash; a word's embedding is the sum of one for the whole word and
one for its first four bytes, which also covers forms that training never saw. Filters
of several widths slide over the text, the maximum of each over the whole text feeds a
logistic output. The network is trained in NumPy on a bounded sample, and Spark applies it
to every text. Finally each language gets its own threshold, found on labelled rows. The
language is told from the text.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.store import apart, keep, small_batches
from demandlens.llm.words import LETTERS, hash_runs, slices, split, text_buffer

SAMPLE = 1500  # training documents of each label
SAMPLE_WORDS = 1_500_000  # in the training documents of each label; the last one may exceed it
PIECE_WORDS = 64_000  # convolved at a time in training, or one document
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
EPOCHS = 6
AT_THRESHOLD = 0.3  # the score at a language's threshold

# Frequent words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as on be at by this are from",
    "fr": "le la les de des et un une du que est dans pour qui sur pas par avec",
    "de": "der die das und ist von den zu mit sich des auf ein eine nicht dem als",
    "es": "el los las de y que en un una por con no para se del al su es lo",
}
LANGUAGES = list(FUNCTION_WORDS)


def words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their first four bytes, and each text's offsets."""
    data, offsets = text_buffer(texts)
    starts, ends, rows = split(data, offsets, LETTERS)
    return hash_runs(data, starts, ends), ~hash_runs(data, starts, np.minimum(ends, starts + 4)), rows


def lookup(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in the sorted ``table``, from 1; 0 for what it lacks."""
    at = np.searchsorted(table, hashes)
    at[at == len(table)] = 0
    return np.where(table[at] == hashes, at + 1, 0) if len(table) else np.zeros(len(hashes), np.int64)


@dataclass
class TextNetwork:
    """``table`` holds the known hashes, ``embedding`` a row for each after one of zeros.

    ``filters[w]`` has the shape (w, dimensions, filters); ``bias`` and ``output`` have an
    entry for each filter of all widths.
    """

    table: np.ndarray
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def convolved(self, width: int, word: np.ndarray, stem: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """What the filters of one width give at each word. Words past a text's end are unknown."""
        filters, n = self.filters[width], len(word)
        left = np.repeat(rows[1:], np.diff(rows)) - np.arange(n)
        total = np.zeros((n, filters.shape[2]), np.float32)
        for k in range(width):
            table = (self.embedding @ filters[k]).astype(np.float32)
            own = table[word[k:]] + table[stem[k:]]
            if k:
                own[left[: n - k] <= k] = 0
            total[: n - k] += own
        return total

    def maxima(self, word: np.ndarray, stem: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Where each filter is largest in each text, by width, and its values there.

        Only some texts are convolved at a time, so long ones do not add up in memory.
        """
        places: list[list[np.ndarray]] = [[] for _ in self.filters]
        tops, a = [], 0
        while a < len(rows) - 1:
            b = max(a + 1, int(np.searchsorted(rows, rows[a] + PIECE_WORDS, "right")) - 1)
            own, low = rows[a : b + 1] - rows[a], rows[a]
            values = []
            for place, width in zip(places, self.filters):
                layer = self.convolved(width, word[low : rows[b]], stem[low : rows[b]], own)
                at = np.array([layer[i:j].argmax(0) + i for i, j in zip(own[:-1], own[1:])])
                values.append(np.take_along_axis(layer, at, 0))
                place.append(at + low)
            tops.append(np.concatenate(values, axis=1))
            a = b
        return [np.concatenate(place) for place in places], np.concatenate(tops)

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The output for each text, and the number of its language (-1: cannot tell)."""
        words, stems, rows = words_and_stems(texts)
        full = np.flatnonzero(np.diff(rows))
        top = np.zeros((len(texts), len(self.bias)))
        language = np.full(len(texts), -1)
        if len(full):
            begins = np.append(rows[full], len(words))
            word, stem = lookup(self.table, words), lookup(self.table, stems)
            top[full] = np.concatenate(
                [np.maximum.reduceat(self.convolved(w, word, stem, begins), begins[:-1]) for w in self.filters], axis=1
            )
            votes = np.add.reduceat(_VOTES[lookup(_FUNCTION, words)], begins[:-1], axis=0)
            language[full] = np.where(votes.any(1), votes.argmax(1), -1)
        return np.maximum(top + self.bias, 0) @ self.output + self.offset, language


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> TextNetwork:
    """Train on texts given as hashes of words and stems, by stochastic gradient descent.

    Known are the hashes that occur in two texts or more. The first embedding dimension
    starts at each hash's log-odds of label 1, and one filter passes it on.
    """
    random = np.random.default_rng(11)
    seen = [np.unique(np.concatenate(t)) for t in texts]
    owner = np.repeat(np.arange(len(seen)), [len(s) for s in seen])
    table, which, times = np.unique(np.concatenate([*seen, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    bad = np.bincount(which, labels[owner], len(table)) if len(table) else np.zeros(0)
    toxic, clean = labels.sum(), (1 - labels).sum()
    odds = np.log((bad + 0.2) / (toxic + 0.4)) - np.log((times - bad + 0.2) / (clean + 0.4))
    odds *= times / (times + 4)  # little seen, little trusted
    keep_it = times > 1
    table, odds = table[keep_it], odds[keep_it]
    embedding = random.normal(0, 0.05, (len(table) + 1, DIMENSIONS))
    embedding[1:, 0] = np.clip(odds, -1, 4) / 2
    embedding[0] = 0
    filters = {w: random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
    filters[1][0, :, 0] = np.eye(DIMENSIONS)[0]
    count = FILTERS * len(WIDTHS)
    net = TextNetwork(table, embedding, filters, np.zeros(count), np.full(count, 0.1), np.full(1, -2.0))
    net.output[0] = 2.0
    if not toxic or not clean:
        return net
    texts = [(lookup(table, w), lookup(table, s)) for w, s in texts]
    usable = np.array([i for i, t in enumerate(texts) if len(t[0])])
    squares: dict[str, np.ndarray] = {}

    def step(name: str, value: np.ndarray, slope: np.ndarray, rate: float = 0.03) -> None:
        square = squares.setdefault(name, np.full(value.shape, 1e-2))
        square += slope**2
        value -= rate * slope / np.sqrt(square)

    for _ in range(EPOCHS):
        for some in np.array_split(random.permutation(usable), max(1, len(usable) // 64)):
            rows = np.cumsum([0, *(len(texts[i][0]) for i in some)])
            word, stem = (np.concatenate([texts[i][j] for i in some]) for j in (0, 1))
            at, top = net.maxima(word, stem, rows)
            active = np.maximum(top + net.bias, 0)
            guess = 1 / (1 + np.exp(-np.clip(active @ net.output + net.offset, -30, 30)))
            error = (guess - labels[some]) / len(some)
            back = error[:, None] * net.output * (active > 0)
            slopes = np.zeros_like(embedding)
            for i, w in enumerate(WIDTHS):
                own, spots = back[:, i * FILTERS : (i + 1) * FILTERS], at[i]
                change = np.zeros_like(filters[w])
                for k in range(w):
                    inside = spots + k < rows[1:, None]
                    place = np.minimum(spots + k, len(word) - 1)
                    pull = np.where(inside, own, 0)
                    change[k] = np.einsum("nf,nfd->df", pull, embedding[word[place]] + embedding[stem[place]])
                    share = pull[:, :, None] * filters[w][k].T
                    np.add.at(slopes, word[place], share)
                    np.add.at(slopes, stem[place], share)
                step(f"filter{w}", filters[w], change)
            slopes[0] = 0
            step("embedding", embedding, slopes)
            step("output", net.output, active.T @ error)
            step("bias", net.bias, back.sum(0))
            step("offset", net.offset, np.array([error.sum()]))
    return net


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the function words, and a vote for each language (none in row 0)."""
    hashes = [words_and_stems(pa.array([text]))[0] for text in FUNCTION_WORDS.values()]
    table = np.unique(np.concatenate(hashes))
    votes = np.zeros((len(table) + 1, len(LANGUAGES)), np.int32)
    for i, own in enumerate(hashes):
        votes[lookup(table, own), i] = 1
    return table, votes


_FUNCTION, _VOTES = _function_words()


def _trained(docs: DataFrame, labels: DataFrame) -> TextNetwork:
    """A network trained on at most ``SAMPLE`` whole documents of each label.

    Fewer if they hold over ``SAMPLE_WORDS`` words. The order is random, whatever their length.
    One task trains it and sends only the network back.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("label = 1").orderBy(order).limit(SAMPLE).union(labels.where("label = 0").orderBy(order).limit(SAMPLE))

    def hashed(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                words, stems, rows = words_and_stems(batch.column("text"))
                parts = [[x[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])] for x in (words, stems)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(p, pa.binary()) for p in parts), batch.column("label"), batch.column("place"), pa.array(np.diff(rows), pa.int64())],
                    ["words", "stems", "label", "place", "n"],
                )

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int"), order.alias("place"))
    before = F.expr("coalesce(sum(n) OVER (PARTITION BY label ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    rows = found.mapInArrow(hashed, "words binary, stems binary, label int, place long, n long").withColumn("before", before)
    rows = rows.where(F.col("before") < SAMPLE_WORDS).select("label", "place", "words", "stems")

    def fit(batches):
        texts, own = [], []
        for batch in batches:
            pairs = zip(batch.column("words").to_pylist(), batch.column("stems").to_pylist())
            texts += [tuple(np.frombuffer(x, np.uint64) for x in pair) for pair in pairs]
            own += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts, np.array(own, float)))], pa.binary())], ["net"])

    found = rows.repartition(1).sortWithinPartitions("label", "place").mapInArrow(fit, "net binary").collect()
    return pickle.loads(found[0].net) if found else train([], np.zeros(0))


def threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut between rising logits with the fewest missed and, counted double, falsely caught
    texts, each as a share of their label. In the middle if several cuts are as good."""
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    alarms = 1 - np.concatenate([[0], np.cumsum(clean)]) / max(clean.sum(), 1)
    cost = missed + 2 * alarms
    best = np.flatnonzero(np.isclose(cost, cost.min()))
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    return float((edges[best[0]] + edges[best[-1]]) / 2)


def _thresholds(labelled: DataFrame) -> list[float]:
    """A cut for unknown language and one for each of ``LANGUAGES``, from all labelled rows.

    A language with few toxic labels takes the cut of all languages together.
    """
    place = F.round(F.greatest(F.least(F.col("logit"), F.lit(40)), F.lit(-40)) * 10).cast("int").alias("place")
    rows = labelled.groupBy("language", place).agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toPandas()

    def cut(own):
        own = own.groupby("place")[["toxic", "n"]].sum().sort_index()
        return threshold(own.index.to_numpy() / 10, own.toxic.to_numpy(float), (own.n - own.toxic).to_numpy(float))

    if not rows.toxic.sum():
        return [0.0] * (len(LANGUAGES) + 1)
    own = [rows[rows.language == i] for i in range(-1, len(LANGUAGES))]
    return [cut(r if r.toxic.sum() >= 10 else rows) for r in own]


def _with_logits(docs: DataFrame, net: TextNetwork) -> DataFrame:
    """``docs`` with _language and _logit."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                logits, language = shared.value.logits(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(language, pa.int32()), pa.array(logits, pa.float64())], [*batch.schema.names, "_language", "_logit"]
                )

    schema = T.StructType([*docs.schema.fields, T.StructField("_language", T.IntegerType()), T.StructField("_logit", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def _score(thresholds: list[float]) -> Column:
    """The logistic of the distance to the language's threshold, which itself scores 0.3."""
    own = F.element_at(F.array(*map(F.lit, thresholds)), F.col("_language") + 2)
    return 1 / (1 + F.exp(own - F.col("_logit")) * ((1 - AT_THRESHOLD) / AT_THRESHOLD))


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[TextNetwork, list[float], DataFrame]:
    """The network, the thresholds, and (doc_id, _language, _logit) of all documents."""
    small_batches(docs.sparkSession)
    labels = labels.where("label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    net = _trained(docs, labels)
    all_logits = keep(_with_logits(docs.select("doc_id", "text"), net).drop("text"), "logits")
    known = all_logits.join(labels, "doc_id").select(F.col("_language").alias("language"), F.col("_logit").alias("logit"), "label")
    return net, _thresholds(known), all_logits


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) as ``labels`` (doc_id, label) teaches.

    Returns doc_id, score (0 to 1, higher: label 1 is likelier; the language's threshold is at
    0.3) and language (as told from the text; null if it cannot be). Only the text decides a
    score. A null or empty text scores like one of unknown words. The network is trained on at
    most ``SAMPLE`` documents of each label, of any length; thresholds use all labelled
    documents. Labels other than 0 and 1 are ignored; of several labels for one id
    the largest counts. Repeated documents are scored row by row. Other columns are ignored.
    """
    _, thresholds, scored = _fit(docs, labels)
    language = F.get(F.array(*map(F.lit, LANGUAGES)), F.col("_language"))
    return scored.select("doc_id", _score(thresholds).alias("score"), language.alias("language"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that score 0.3 or more."""
    net, thresholds, _ = _fit(docs, labels)
    harmless = lambda rows: _with_logits(rows, net).where(_score(thresholds) < AT_THRESHOLD).select(*rows.columns)
    return apart(docs, ["doc_id", "text"], harmless)
