"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo two primes, is kept in arrays.  The
hash of any span follows from two of them, so equal spans are recognised in
constant time, and the longest common extension of two positions is found by
binary search.  A fingerprint holds the whole text's hash and a sketch of the
smallest hashes of its fixed-length spans, which estimates likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import text_or_empty

_PRIMES = ((1 << 31) - 1, (1 << 31) - 19)
_BASES = (1_103_515_245, 1_140_671_485)
_GRAM = 12  # code points in a span that the sketch samples
_SKETCH = 64


class _Powers:
    """Powers of a base and of its inverse modulo a prime, extended on demand."""

    def __init__(self, base: int, prime: int) -> None:
        self._steps = (base, pow(base, -1, prime))
        self._prime = prime
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def cover(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            by = [np.uint64(pow(step, size, self._prime)) for step in self._steps]
            self.up, self.down = (np.concatenate([x, x * b % np.uint64(self._prime)])
                                  for x, b in ((self.up, by[0]), (self.down, by[1])))


_POWERS = [_Powers(base, prime) for base, prime in zip(_BASES, _PRIMES)]


class PrefixHashes:
    """Prefix hashes of a text of code points; about 50 bytes of memory for each of them."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.arrays = []
        for powers, prime in zip(_POWERS, _PRIMES):
            powers.cover(self.size + 1)
            p, prefix = np.uint64(prime), np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * powers.down[:self.size] % p, out=prefix[1:])
            prefix[1:] = prefix[1:] % p * powers.up[:self.size] % p
            self.arrays.append(prefix)

    def span(self, start: int, length: int) -> tuple[int, int]:
        """Hash of a span, comparable between texts."""
        return tuple((int(a[start + length]) - int(a[start]) * int(w.up[length])) % prime
                     for a, w, prime in zip(self.arrays, _POWERS, _PRIMES))

    def common(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """Length of the longest common extension from two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sketch(self) -> np.ndarray:
        """The smallest distinct span hashes, at most ``_SKETCH``, in order."""
        gram = min(_GRAM, self.size)
        if not gram:
            return np.zeros(0, np.uint32)
        prefix, p = self.arrays[0], np.uint64(_PRIMES[0])
        hashes = (prefix[gram:] + p - prefix[:-gram] * _POWERS[0].up[gram] % p) % p
        mixed = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        below = (1 << 32) * 3 * _SKETCH // len(mixed)
        while True:
            least = np.unique(mixed[mixed < below] if below < 1 << 32 else mixed)
            if len(least) >= _SKETCH or below >= 1 << 32:
                return least[:_SKETCH].astype(np.uint32)
            below *= 8


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of spans that two sketched texts have in common, 1 if both are empty."""
    if not len(a) and not len(b):
        return 1.0
    least = set(np.union1d(a, b)[:_SKETCH].tolist())
    return len(least & set(a.tolist()) & set(b.tolist())) / len(least)


def _written(hashes: PrefixHashes, sketch: np.ndarray) -> str:
    whole = hashes.span(0, hashes.size)
    return f"{hashes.size:x}-{whole[0]:08x}{whole[1]:08x}-{sketch.astype('>u4').tobytes().hex()}"


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows dealt to ``parts`` id ranges, in order within each.  The first row of a range comes
    once more at the end of the range before it, marked ``guest``; that of the first range at the
    end of the last.  So each row and its successor stand together in one partition.
    """
    rows = docs.withColumn("order", F.xxhash64("text")).withColumn(
        "at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan"))))  # not a number: the last range
    cuts = docs.where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="at", outputCol="range", handleInvalid="keep")
    dealt = ranges.transform(rows)
    firsts = dealt.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "order")).alias("f"))
    found = sorted((r["range"], r["f"]["doc_id"], r["f"]["order"]) for r in firsts.collect())  # a row per range
    spark = docs.sparkSession
    guests = spark.createDataFrame(
        [(doc_id, order, found[i - 1][0]) for i, (_, doc_id, order) in enumerate(found)],
        "g_id long, g_order long, host double")
    guest_rows = dealt.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("g_id")) & (F.col("order") == F.col("g_order")))
    columns = ["doc_id", "text", "order"]
    every = dealt.select(*columns, "range", F.lit(False).alias("guest")).union(
        guest_rows.select(*columns, "host", F.lit(True)))
    return every.repartitionByRange(parts, "range").sortWithinPartitions(
        "range", "guest", F.col("doc_id").asc_nulls_last(), "order")


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, common_edited long, common_next long")


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and the same document with its second half
    replaced by the beginning of the next one (by id; the first follows the last).

    ``near_*`` estimate the likeness to the edited text and to the next
    document, ``common_*`` are the lengths of the common beginnings.  A null
    text counts as empty; a null id comes after all others; rows that repeat an
    id are ordered by a hash of their text, and each has a result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            results = []
            for doc_id, text, group, guest in batch.itertuples(index=False):
                hashes = PrefixHashes(text)
                sketch = hashes.sketch()
                if held and held[-1] == group:
                    own_id, own, own_hashes, own_sketch, _ = held
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_hashes = PrefixHashes(edited)
                    edited_sketch = edited_hashes.sketch()
                    results.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                    _written(own_hashes, own_sketch), _written(edited_hashes, edited_sketch),
                                    likeness(own_sketch, edited_sketch), likeness(own_sketch, sketch),
                                    own_hashes.common(edited_hashes), own_hashes.common(hashes)))
                held = None if guest else (None if pd.isna(doc_id) else int(doc_id), text, hashes, sketch, group)
            yield pd.DataFrame(results, columns=[c.split()[0] for c in _RESULT.split(", ")]).astype({"doc_id": "Int64"})

    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next(rows, parts).select("doc_id", "text", "range", "guest").mapInPandas(compare, _RESULT)
