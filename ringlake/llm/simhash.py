"""Near-duplicate documents by SimHash, with candidates from chains of segments.

A fingerprint's 64 bits form a ring of five segments.  If two fingerprints
differ in at most four bits, some segment starts a chain whose first l segments
together differ in at most 4l/5 bits, for every l (the ring form of the pigeon
hole principle).  So the first segment is equal, the first two differ in at
most one bit and the first three in at most two.  With the second and third
segments cut into halves, at least two of those four halves are equal, one of
them in the second segment: five combinations for each of five starts, 25 keys
of about 26 bits.  Fingerprints that share a key are candidates; the rest of
the chain is tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import packed, text_key
from ringlake.llm.graph import components
from ringlake.session import checkpoint_dir

MAX_BITS = 4
_HALVES = [7, 6, 7, 6, 7, 6, 7, 6, 6, 6]  # widths; two halves make a segment
_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at a time


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks() -> tuple[list[int], list[int]]:
    """Bit masks of the ten halves and of the five segments."""
    halves, low = [], 0
    for width in _HALVES:
        halves.append(((1 << width) - 1) << low)
        low += width
    return halves, [halves[2 * i] | halves[2 * i + 1] for i in range(5)]


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, _SEED)], np.uint64)
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        spans = zip((ends - sizes)[:1 - shingle].tolist(), ends[shingle - 1:].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[i:j], _SEED) for i, j in spans), np.uint64, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", compute(F.col(text_col)))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _keys(column: str) -> Column:
    """The 25 (chain start and combination, kept bits) pairs of a fingerprint."""
    halves, segments = _masks()
    keys = []
    for start in range(5):
        second, third = 2 * start + 2, 2 * start + 4
        for x, y in ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3)):
            h = [second, second + 1, third, third + 1]
            mask = segments[start] | halves[h[x] % 10] | halves[h[y] % 10]
            keys.append(F.struct(F.lit(len(keys)).alias("shape"),
                                 F.col(column).bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return F.explode(F.array(*keys))


def _chain(a: str, b: str) -> Column:
    """Whether the chain of the pair's shape stays within its budgets: 1, 2 and 3 bits over
    2, 3 and 4 segments."""
    _, segments = _masks()
    differing = F.col(a).bitwiseXOR(F.col(b))
    fits = F.lit(True)
    for length in (2, 3, 4):
        masks = []
        for start in range(5):
            mask = 0
            for i in range(length):
                mask |= segments[(start + i) % 5]
            masks.append(F.lit(_signed(mask)))
        mask = F.array(*masks)[F.expr("shape div 5").cast("int")]
        fits = fits & (F.bit_count(differing.bitwiseAND(mask)) <= length * MAX_BITS // 5)
    return fits


def link_classes(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``root`` for every fingerprint that has another within four bits.

    Input: distinct fingerprints.  A group of near copies shares many keys, and
    comparing all its members would take quadratic work.  So members are first
    linked to the smallest and largest fingerprint under each key, which joins
    such a group in linear work.  What still needs comparing are fingerprints
    under one key that are not connected yet: those outside the key's most
    frequent class, against all under the key.  No link is lost, since leaving
    out pairs within a class changes no component.
    """
    checkpoint_dir(fingerprints.sparkSession)
    key = ["shape", "bits"]
    keyed = fingerprints.select("fingerprint", _keys("fingerprint").alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy(*key).agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo < hi").checkpoint()
    # checkpointed, because Spark splits a hot key only if both sides of the join are freshly shuffled
    members = keyed.join(shared, key).checkpoint()
    stars = (members.select("fingerprint", F.explode(F.array("lo", "hi")).alias("other"))
             .where(_distance("fingerprint", "other") <= MAX_BITS))
    first = components(stars).select(F.col("node").alias("fingerprint"), "component")
    placed = (members.select("fingerprint", *key).join(first, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    main = (placed.groupBy(*key, "component").count().groupBy(*key)
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("classes"))
            .where("classes > 1").drop("classes").checkpoint())
    open_rows = placed.join(main, key).checkpoint()
    left = open_rows.where("component <> main").select(
        *key, F.col("fingerprint").alias("fp_l"), F.col("component").alias("class_l"))
    right = open_rows.select(*key, "main", F.col("fingerprint").alias("fp_r"), F.col("component").alias("class_r"))
    crossing = left.join(right, key).where(
        (F.col("class_l") != F.col("class_r")) & ((F.col("class_r") == F.col("main")) | (F.col("fp_l") < F.col("fp_r")))
        & _chain("fp_l", "fp_r") & (_distance("fp_l", "fp_r") <= MAX_BITS)).select("class_l", "class_r")
    within = first.select("fingerprint", "component")
    merged = components(within.union(crossing))
    return merged.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id``, ``key`` (a hash of the text), ``fingerprint`` and ``root``, the
    same fingerprint for all documents that links connect, per row of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    marked = with_fingerprint(texts, shingle=shingle).drop("text").checkpoint()
    classes = link_classes(marked.select("fingerprint").distinct().checkpoint())
    return marked.join(classes, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most four bits.  Equal texts share a
    fingerprint and count as linked; documents without words all have
    fingerprint 0.  A null id never becomes a component's id unless all are null.
    """
    found = groups(docs, id_col, text_col, shingle).checkpoint()
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id")).checkpoint()
    return found.join(smallest, "root").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id."""
    found = groups(docs, id_col, text_col, shingle)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("k")).select(
        F.col("k.id").alias("k_id"), F.col("k.key").alias("k_key")).distinct()
    rows = packed(docs, id=F.col(id_col), key=text_key(text_col)).join(
        kept.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("k_id")) & (F.col("key") == F.col("k_key")))
    return rows.dropDuplicates(["k_id", "k_key"]).select("row.*")
