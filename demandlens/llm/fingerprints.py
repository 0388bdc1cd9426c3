"""Fingerprints of documents that survive edits, from the words that tell texts apart (I-Match).

A lexicon keeps the words within a band of inverse document frequency: neither the very
common nor the very rare. A text's words in the lexicon, distinct and sorted, are hashed
once for each of several random subsets of the lexicon. An edit changes only the subsets
that hold an added or removed word, so the share of equal hashes tells how alike two texts are.

The subsets have the right density for a text: of fewer than 2**k words (but not fewer than
half as many), each takes one word in 2**k, so most hold one or none. Further subsets take one
in 2**(k+1) and so on, so that texts with fewer and with more words have some in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep

RAREST, COMMONEST = 1 / 500, 1 / 4  # shares of the documents that hold a word of the lexicon
BUCKETS = 1 << 16  # of the table that looks up a word
SUBSETS = 24  # hashed at each density
DENSITIES = 4
LEAST = 4  # k of texts with few words
EMPTY = "2A"  # what a subset without words hashes to (the seed of the hash, 42)


def _terms(text: Column) -> Column:
    """Hashes of the distinct words, which are runs of letters and digits in any case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """The words that between ``rarest`` and ``commonest`` of all ``docs`` (text) hold, stored.

    Returns one row with one column, ``table``: word hashes by bucket. It holds at most the
    mean number of distinct words of a document divided by ``rarest``, whatever the corpus.
    """
    spark, n = docs.sparkSession, docs.count()
    held = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    held = held.where(F.col("count").between(rarest * n, commonest * n))
    filled = held.groupBy(F.pmod("term", F.lit(BUCKETS)).alias("bucket")).agg(F.collect_list("term").alias("terms"))
    every = spark.range(BUCKETS).join(filled, F.col("id") == F.col("bucket"), "left")
    row = F.struct("id", F.coalesce("terms", F.array().cast("array<long>")).alias("terms"))
    return keep(every.agg(F.transform(F.sort_array(F.collect_list(row)), lambda r: r["terms"]).alias("table")), "lexicon")


def _subset_hashes(k: Column) -> Column:
    """The hash of the words ``_kept`` in each of the first ``SUBSETS`` of 2**k parts of the lexicon."""
    part = lambda term: F.pmod(term, F.call_function("shiftleft", F.lit(1).cast("long"), k))
    own = lambda used, s: F.filter(used, lambda t: part(t) == s)
    hashes = lambda used: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda s: F.hex(F.pmod(F.xxhash64(own(used, s)), F.lit(1 << 16))))
    # As the element of an array, the words in these parts are picked once and not for each of them.
    return F.transform(F.array(F.filter("_kept", lambda t: part(t) < SUBSETS)), hashes)[0]


def with_fingerprints(texts: DataFrame, words: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``texts`` with the fingerprint of column ``text`` in a new column ``name``.

    ``words`` is a ``lexicon``. A text without a word of the lexicon counts with all its words.
    Null is like an empty text, and all texts without words share a fingerprint. Equal texts
    always have equal fingerprints. All other columns pass through, whatever their names; one
    called ``name`` is replaced.
    """
    # The table is used once, so it stays one value of the task and is not copied into the rows.
    terms = texts.select(F.struct("*").alias("_row"), _terms(F.col(text)).alias("_terms"), words.scalar().alias("_table"))
    known = F.filter("_terms", lambda t: F.array_contains(F.get("_table", F.pmod(t, F.lit(BUCKETS)).cast("int")), t))
    known = terms.select("_row", known.alias("_known"))
    kept = F.when(F.size("_known") > 0, F.col("_known")).otherwise(_terms(F.col("_row")[text]))
    kept = known.select("_row", F.sort_array(kept).alias("_kept"))
    k = F.greatest(F.lit(LEAST), F.floor(F.log2(F.greatest(F.size("_kept"), F.lit(1)))).cast("int") + 1)
    kept = kept.select("_row", "_kept", k.alias("_k"))
    hashes = [_subset_hashes(F.col("_k") + more) for more in range(DENSITIES)]
    found = F.concat_ws(" ", F.col("_k").cast("string"), *hashes)
    others = [F.col("_row")[c].alias(c) for c in texts.columns if c != name]
    return kept.select("_row", found.alias("_found")).select(*others, F.col("_found").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal): the share of equal subset hashes.

    Subsets without words on both sides do not count. Null if a fingerprint is null.
    """
    (ka, ha), (kb, hb) = ((F.split(x, " ")[0].cast("int"), F.slice(F.split(x, " "), 2, DENSITIES * SUBSETS)) for x in (a, b))
    skipped = lambda k, other: F.least(F.greatest(other - k, F.lit(0)), F.lit(DENSITIES)) * SUBSETS
    common = F.lit(DENSITIES * SUBSETS) - F.greatest(skipped(ka, kb), skipped(kb, ka))
    hit = lambda x, y: F.when((x == EMPTY) & (y == EMPTY), 0).when(x == y, 2).otherwise(1)
    pairs = F.zip_with(F.slice(ha, skipped(ka, kb) + 1, common), F.slice(hb, skipped(kb, ka) + 1, common), hit)
    share = F.try_divide(F.size(F.filter(pairs, lambda p: p == 2)), F.size(F.filter(pairs, lambda p: p > 0)))
    return F.when(a == b, F.lit(1.0)).when(a != b, F.coalesce(share, F.lit(0.0)))
