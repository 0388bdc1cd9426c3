"""Fingerprints of invented texts: equal, edited, short, empty and very long ones."""

import random

from pyspark.sql import functions as F

from demandlens.llm.fingerprints import lexicon, likeness, with_fingerprints

WORDS = [f"w{i}" for i in range(3000)]


def _texts():
    rng = random.Random(2)
    return [" ".join(rng.choices(WORDS, k=rng.choice([20, 100, 400]))) for _ in range(300)]


def test_lexicon_holds_the_words_within_the_band(spark):
    texts = [f"all some{i % 10} Once{i}, ALL" for i in range(100)] + [None]
    table = lexicon(spark.createDataFrame([(t,) for t in texts], "text string"), 2 / 101, 0.5).first()["table"]
    words = [f"some{i}" for i in range(10)]
    want = spark.createDataFrame([(w,) for w in words], "w string").select(F.xxhash64("w")).collect()
    assert sorted(h for bucket in table for h in bucket) == sorted(r[0] for r in want)


def test_edited_texts_stay_closer_than_others(spark):
    texts = _texts()
    rows = []
    for i, t in enumerate(texts):
        words, other = t.split(), texts[i - 1]
        cut = len(words) * 3 // 4
        rows.append((i, t, t.upper() + "!", " ".join(words[:cut] + other.split()[: len(words) - cut]), other, "kept"))
    table = spark.createDataFrame(rows, "_k int, text string, same string, edited string, other string, _row string")
    known = lexicon(table.select("text"), 1 / 300)
    for name in ("text", "same", "edited", "other"):
        table = with_fingerprints(table, known, name, f"{name}_print")
    near = lambda name: likeness(F.col("text_print"), F.col(f"{name}_print")).alias(name)
    got = table.select("_k", "_row", near("same"), near("edited"), near("other")).toPandas()
    assert sorted(got._k) == list(range(300)) and (got._row == "kept").all()
    assert (got.same == 1).all()
    assert (got.edited > got.other).mean() > 0.98 and got.edited.mean() > 0.4 and got.other.mean() < 0.1


def test_texts_without_known_words(spark):
    texts = [(None,), ("",), ("...",), ("unheard of",), ("unheard OF",), ("another thing",), ("long " * 200_000 + "tail",)]
    known = lexicon(spark.createDataFrame([("other words",)] * 9, "text string"))
    found = [r.fingerprint for r in with_fingerprints(spark.createDataFrame(texts, "text string"), known).collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] and len(set(found)) == 4
    pair = spark.createDataFrame([(found[0], found[1]), (found[3], found[5]), (found[0], None)], "a string, b string")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, None]


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string, _kept int")
    assert with_fingerprints(empty, lexicon(empty)).columns == ["text", "_kept", "fingerprint"]
