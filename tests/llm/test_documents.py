"""Corpus operators on small documents, against brute force. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import decontaminate, jaccard_join, line_dedup, mixing, quality, sharding, token_files, toxicity

SCHEMA = "doc_id long, text string, source string, size int"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, source(i), 7) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, vocabulary=2000):
    return [f"w{k}" for k in rng.integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts, near copies, equal texts, and odd rows."""
    rng = np.random.default_rng(1)
    out = []
    for i in range(60):
        base = words(rng, int(rng.integers(3, 120)))
        out.append(" ".join(base))
        if i % 3 == 0:
            base[len(base) // 2] = "changed"
            out.append(" ".join(base).upper())
        if i % 7 == 0:
            out += [out[-1]] * 3
    return [*out, None, "", " \n\t", "one", "One", "a b", "very " * 5000, "é ß 中文   x"]


def test_similarity_classes_match_brute_force(spark, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()} for w in split]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    got = jaccard_join.similarity_classes(documents(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}
    left = jaccard_join.without_near_copies(documents(spark, texts).union(documents(spark, texts)), 4, 85)
    ids = [r.doc_id for r in left.collect()]
    assert {i for i in ids if sets[i]} == {lowest[i] for i, s in enumerate(sets) if s}
    assert sum(1 for i in ids if sets[i]) == len({lowest[i] for i, s in enumerate(sets) if s})
    assert left.columns == ["doc_id", "text", "source", "size"]


def test_contamination_matches_brute_force(spark, texts):
    rng = np.random.default_rng(2)
    passage = words(rng, 25)
    texts = [*texts, " ".join(words(rng, 30) + passage[3:18] + words(rng, 5)), ", ".join(passage[:9]), "x tiny item y"]
    items = [(1, " ".join(passage)), (2, "Tiny item"), (10, " ".join(passage[5:20])), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for r in decontaminate.contamination(documents(spark, texts), benchmark).collect():
        own, hit, found = cut(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = cut(text)
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == w[a : a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(found), digest, bool(hit))
    assert decontaminate.remove_contaminated(documents(spark, texts), benchmark).count() == len(texts) - 2
    assert decontaminate.contamination(documents(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_ids_of_signs_after_every_letter_match_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(c) for c in range(0x80, 0x20000) if chr(c).isalpha() and not 0x3400 <= c < 0xD7A4]
    texts = [f"ab{c}. {c}, a{c}b!" for c in letters]
    whole = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    encoder = token_files.WordEncoder(path)
    wrong = [t for t, ids, want in zip(texts, encoder.encode(texts), whole) if np.frombuffer(ids, encoder.dtype).tolist() != want.ids]
    assert not wrong


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*texts, "It's 10 o'clock... H̱ <|endoftext|> ÀÉ, don't!!", "0 0 a0b"]
    files = token_files.write_token_files(documents(spark, texts), path, ["doc_id"], length=64)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in sorted(token_files.read_documents(files).collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = token_files.TokenFile(files.first().path)
    tokens, mask = first.sequence(0)
    assert len(tokens) == len(mask) == 64


def test_shards_are_stable_and_slots_gapless(spark, texts):
    docs = documents(spark, texts)
    rows = sharding.shard_manifest(docs.union(docs.limit(5)), [1.0, 1.0, 2.0]).collect()
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert {r.size for r in rows if r.doc_id == texts.index(None)} == {8}
    spread = spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0]).alias("s")).groupBy("s").count()
    assert {r.s: r["count"] / 5000 for r in spread.collect()} == pytest.approx({0: 1, 1: 1, 2: 2}, rel=0.1)


def test_mixture_stays_within_one_block(spark):
    docs = documents(spark, [f"t{i}" for i in range(900)], lambda i: None if i % 10 == 0 else f"s{i % 7 % 3}")
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 3.0), (None, 2.0)], "source string, weight double")
    rows = mixing.mix(docs, weights, block_rows=4, period=120).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    share = {"s0": 5 / 12, "s1": 3 / 12, "s2": 2 / 12, None: 2 / 12}  # s2 counts as the smallest
    left, placed = {s: sum(r.source == s for r in rows) for s in share}, dict.fromkeys(share, 0)
    for n, slot in enumerate(sorted({r.slot for r in rows}), 1):
        block = [r for r in rows if r.slot == slot]
        source = block[0].source
        placed[source] += 1
        assert all(abs(placed[s] - n * w) < 1 for s, w in share.items())
        left[source] -= len(block)
        if not left[source]:
            break


def test_mixture_does_not_drift_on_long_tables():
    blocks = [30_000, *[3_000] * 19, 40]
    weights = [n**0.5 for n in blocks[:-1]] + [0.01]  # the last source is due once in many thousand slots
    share = np.array(weights) / sum(weights)
    placed = np.zeros(len(blocks))
    slots = list(mixing.block_order(weights, blocks))
    assert sorted(slots) == [(s, i) for s, n in enumerate(blocks) for i in range(n)]
    for slot, (s, i) in enumerate(slots, 1):
        assert placed[s] == i
        placed[s] += 1
        assert np.abs(placed - slot * share).max() < 1
        if placed[s] == blocks[s]:
            break
    assert slot > 20_000


def test_mixture_keeps_uneven_weights(spark):
    docs = documents(spark, [f"t{i}" for i in range(6000)], lambda i: f"s{i % 7 % 4}")
    weights = {"s0": 1 / 3, "s1": 0.2345, "s2": 0.4311, "s3": 0.00107}
    rows = mixing.mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), 2, 10_000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000)) and len({(r.slot, r.place) for r in rows}) == 6000
    source = {r.slot: r.source for r in rows}
    assert sorted(source) == list(range(len(source)))
    placed = dict.fromkeys(weights, 0)
    for slot in range(1500):
        placed[source[slot]] += 1
        assert all(abs(placed[s] - (slot + 1) * w / sum(weights.values())) < 1 for s, w in weights.items())


def test_shared_passages_stay_in_the_first_document_only(spark):
    rng = np.random.default_rng(3)
    a, b, c = (" ".join(words(rng, 30)) for _ in range(3))
    texts = [f"first\n{a}\n{b}", f"{b}\nown line\n{a}", "first\nother", f"{c}\n{c}", None, "", c]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("own line", 2), 2: (texts[2], 0), 3: (texts[3], 0), 4: (None, 0), 5: ("", 0), 6: ("", 1)}


def test_passages_are_found_whoever_else_holds_their_lines(spark):
    rng = np.random.default_rng(7)
    a, b, c, d = passage = [" ".join(words(rng, 5)) for _ in range(4)]
    texts = ["x", a, f"y\n{c}", "\n".join(passage), "\n".join(["own", *passage, "end"]), f"{b}\nz\n{c}\n\n{d}"]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == dict(enumerate(texts)) | {4: "own\nend"}


def test_deleted_lines_match_brute_force(spark):
    rng = np.random.default_rng(8)
    lines = [" ".join(words(rng, n)) for n in (1, 2, 3, 4, 5, 6, 11)] + ["", " "]
    texts = ["\n".join(lines[k] for k in rng.integers(0, len(lines), rng.integers(1, 14))) for _ in range(60)]
    def runs(text):
        own = text.split("\n")
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if all(own[i:j]) and sum(len(x.split()) for x in own[i:j]) >= 10:
                    yield i, j, tuple(own[i:j])

    seen, want = set(), {}
    for n, text in enumerate(texts):
        gone = {k for i, j, run in runs(text) if run in seen for k in range(i, j)}
        want[n] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone), len(gone)
        seen.update(run for _, _, run in runs(text))
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == want and sum(n for _, n in want.values()) > 50


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_classifiers_on_held_out_rows(spark, scores):
    rng = np.random.default_rng(4)
    toxic = scores is toxicity.toxicity_scores
    mark = (lambda w: [*w, "the", "nasty" if len(w) % 2 else "vile"]) if toxic else (lambda w: [x + "###" for x in w])
    texts = [" ".join(mark(w) if i % 4 == 0 else w) for i, w in enumerate(words(rng, int(rng.integers(5, 80)), 300) for _ in range(600))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, label int")
    docs = documents(spark, [*texts, None, ""])
    got = {r.doc_id: r.score for r in scores(docs, labels).collect()}
    cut = toxicity.AT_THRESHOLD if toxic else 0.5
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= cut) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert scores(docs, labels.limit(0)).count() == 602


def test_toxicity_learns_from_long_documents(spark):
    rng = np.random.default_rng(9)
    texts = []
    for i in range(160):
        own = "".join(chr(97 + int(k) % 26) + chr(97 + int(k) // 26) + " " for k in rng.integers(0, 600, 1200)).split()
        texts.append(" ".join([*own, "nasty", *own[:50]] if i % 2 else own))
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, texts), labels).collect()}
    assert np.mean([(got[i] >= toxicity.AT_THRESHOLD) == i % 2 for i in range(100, 160)]) > 0.95


@pytest.mark.parametrize("change", [
    lambda docs: jaccard_join.without_near_copies(docs),
    lambda docs: line_dedup.without_repeated_lines(docs).drop("n_removed"),
    lambda docs: mixing.in_mixed_order(docs, mixing.tempered_weights(docs)),
    lambda docs: toxicity.without_toxic(docs, docs.selectExpr("doc_id", "0 AS label")),
])
def test_other_columns_pass_through_whatever_their_names(spark, change):
    rng = np.random.default_rng(12)
    docs = documents(spark, [" ".join(words(rng, 30)) for _ in range(40)] + [None, ""])
    names = "_id _key gone _hash _bucket _own _s _b _n _before _slots slot place _language _logit _c0 label component class size name".split()
    rows = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names if n not in docs.columns))
    got = change(rows)
    assert got.columns == rows.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))
    assert change(rows.limit(0)).count() == 0


def test_short_benchmark_items_are_found_only_where_they_are(spark):
    rng = np.random.default_rng(13)
    known = [f"w{i}" for i in range(1, 1500)]
    items = [" ".join(known)] + [" ".join(rng.choice(known, rng.integers(1, 10))) for _ in range(200)]
    texts = [" ".join(rng.choice(known, 40)) for _ in range(60)]
    texts = [f"{t} {items[1 + i]}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    bench = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    got = {r.doc_id: r.n_hit for r in decontaminate.contamination(documents(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        own, hit = text.split(), set()
        for item in map(str.split, items):
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            hit |= {k + j for k in range(len(own) - n + 1) if tuple(own[k : k + n]) in windows for j in range(n)}
        assert got[i] == len(hit)


def test_tiles_hold_sets_of_similar_size(spark):
    sizes = [100, 100, 90, 70, 60, 59, 20, 10]
    rows = [(i, n, [1], jaccard_join.signature(np.arange(n, dtype=np.uint64) << np.uint64(20))) for i, n in enumerate(sizes)]
    sets = spark.createDataFrame(rows, "name long, size long, keys array<long>, mark binary")
    got = {frozenset((r.a, r.b)) for r in jaccard_join._neighbours(sets, 80).collect()}
    whole = {frozenset(x) for x in ((0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5))}
    assert got <= whole and set().union(*got) == {0, 1, 2, 3, 4, 5}


def test_longest_matches_are_those_of_one_item(spark):
    rng = np.random.default_rng(14)
    items = [rng.choice(["a", "b", "c"], n).tolist() if n % 2 else words(rng, n) for n in (40, 25, 31, 15, 15, 4, 3)]
    quoted = [items[3] + items[4], ["x", *items[0][5:30], "y", *items[1][:12]], items[2][3:20] + items[2], ["p", *items[5], "q"], ["very"] * 50]
    quoted += [rng.choice(["a", "b", "c"], 60).tolist() for _ in range(10)]
    bench = spark.createDataFrame([(None if i == 5 else f"i{i}", " ".join(t)) for i, t in enumerate(items)], "item_id string, text string")
    texts = [" ".join(t) for t in quoted]
    got = {r.doc_id: r for r in decontaminate.contamination(documents(spark, [*texts, None, ""]), bench, 8).collect()}
    for d, own in enumerate(quoted):
        best = (0, 0, 0, 0)
        for i, item in enumerate(items):
            n = min(8, len(item))
            if not {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} & {tuple(own[k : k + n]) for k in range(len(own) - n + 1)}:
                continue
            for a in range(len(own)):
                for b in range(len(item)):
                    n = next((k for k, (x, y) in enumerate(zip(own[a:], item[b:])) if x != y), min(len(own) - a, len(item) - b))
                    best = min(best, (-n, a, i, b))
        n, a, i, b = best
        want = (-n, a, None if i == 5 else f"i{i}", b) if n else (0, None, None, None)
        assert (got[d].longest_match, got[d].match_at, got[d].match_item, got[d].item_at) == want
    assert got[0].longest_match == 15 and got[len(texts)].longest_match == 0
