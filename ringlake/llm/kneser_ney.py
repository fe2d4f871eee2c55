"""Interpolated modified Kneser-Ney bigram model for perplexity.

Spark counts word pairs.  The model is three tables (pairs, contexts, words),
each a set of shards, and a shard is a sorted array of 64-bit hashes beside
arrays of counts.  Workers memory-map the shards and find the n-grams of many
documents by binary search in sorted order, so no worker holds the model in its
own memory.

A pair's probability takes a discount off its count that depends on whether the
count is 1, 2 or more.  The mass so freed in a context goes to words by the
number of different words they follow, discounted likewise, and there to all
known words and one unknown alike.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.files import locate, make_folder, mounted
from ringlake.llm.words import word_hashes

BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)  # stand for a text's two ends
_MIX = np.uint64(0xD6E8FEB86659FD93)
_FLUSH = 4_000_000  # pairs a task merges at a time
_LOOKED_UP = 1_000_000  # tokens looked up at a time
_SAMPLE = 5_000  # documents that tell which words are frequent


def _tokens(texts: list[str | None], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts with about ``least`` tokens: number of texts, each token, the one before it, first positions."""
    parts, begins, size, count = [], [], 0, 0
    for which, hashes, starts in word_hashes(texts):
        tokens = np.insert(hashes, starts[1:], END)
        first = starts[:-1] + np.arange(len(which))
        begins.append(first + size)
        parts.append(tokens)
        size, count = size + len(tokens), count + len(which)
        if size >= least or which.stop == len(texts):
            tokens, first = np.concatenate(parts), np.concatenate(begins)
            previous = np.concatenate([[BEGIN], tokens[:-1]])
            previous[first] = BEGIN
            yield count, tokens, previous, first
            parts, begins, size, count = [], [], 0, 0


def _pair(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    mixed = (previous * _MIX) ^ tokens
    mixed ^= mixed >> np.uint64(31)
    return mixed * _MIX


def _merged(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, where one of each stands in ``keys``, and the sums of their counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return ordered[first], order[first], *[np.add.reduceat(c[order], first) if len(first) else c for c in counts]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _cut(kind: str, keys: np.ndarray, shards: int, *columns: np.ndarray) -> list[tuple]:
    """Rows (kind, shard, bytes of each column) from columns that are sorted by ``keys``."""
    ends = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
    return [(kind, i, [c[a:b].tobytes() for c in columns]) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of n-grams seen 1 to 4 times."""
    if not all(n[:4]):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *[min(max(d, 0.1), k) for k, d in zip((1, 2, 3), found)]])


def _often(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _save(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    base = f"{folder}/{name}-{uuid.uuid4().hex}"
    for i, array in enumerate(arrays):
        system, path = locate(f"{base}-{i}.bin")
        with system.open_output_stream(path, compression=None) as stream:
            stream.write(np.ascontiguousarray(array))
    return base


@dataclass
class Table:
    """Shards of a sorted hash array with counts; ``files[i]`` holds the i-th part of the hash range, if any."""

    kinds: tuple[str, ...]
    files: list[str | None]
    _open: dict = field(default_factory=dict, repr=False)

    def look_up(self, keys: np.ndarray, places: np.ndarray | None = None) -> list[np.ndarray]:
        """Counts of each key, 0 for those that the table lacks.  ``places`` are the hashes that
        tell a key's shard, if not the key itself."""
        order = np.argsort(keys)
        shards = _shard(keys if places is None else places, len(self.files))[order]
        if places is not None:
            again = np.argsort(shards.astype(np.uint16 if len(self.files) < 1 << 16 else np.uint64), kind="stable")
            order, shards = order[again], shards[again]
        ordered = keys[order]
        found = [np.zeros(len(keys), np.int64) for _ in self.kinds]
        ends = np.searchsorted(shards, np.arange(len(self.files) + 1))
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            if a == b or self.files[i] is None:
                continue
            if i not in self._open:
                path = mounted(self.files[i])
                self._open[i] = [np.memmap(f"{path}-{j}.bin", t, "r") for j, t in enumerate(("u8", *self.kinds))]
            hashes, *counts = self._open[i]
            at = np.minimum(np.searchsorted(hashes, ordered[a:b]), len(hashes) - 1)
            known = hashes[at] == ordered[a:b]
            for result, count in zip(found, counts):
                result[order[a:b]] = np.where(known, count[at], 0)
        return found


def _place(previous: np.ndarray, pairs: np.ndarray, often: np.ndarray) -> np.ndarray:
    """What a pair is dealt by: its first word, or the whole pair if that word is frequent."""
    return np.where(often[np.minimum(np.searchsorted(often, previous), len(often) - 1)] == previous, pairs, previous)


@dataclass
class Model:
    often: np.ndarray  # frequent words, whose pairs are spread over all shards
    pairs: Table
    contexts: Table
    words: Table
    tokens: int  # in training
    known: int  # distinct tokens
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    followed: int  # distinct pairs
    freed: float  # mass that goes to all words alike

    def log10(self, previous: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before it, and the tokens' training counts."""
        seen, follows = self.words.look_up(tokens)
        lower = np.full(len(tokens), self.freed / (self.known + 1))
        if self.followed:
            lower += (follows - self.word_discounts[np.minimum(follows, 3)]) / self.followed
        total, ones, twos, more = self.contexts.look_up(previous)
        pairs = _pair(previous, tokens)
        count, = self.pairs.look_up(pairs, _place(previous, pairs, self.often))
        d = self.pair_discounts
        with np.errstate(divide="ignore", invalid="ignore"):
            higher = (count - d[np.minimum(count, 3)] + (d[1] * ones + d[2] * twos + d[3] * more) * lower) / total
        return np.log10(np.where(total > 0, higher, lower)), seen


_SHIPPED = "kind string, shard int, data array<binary>"


def fit(docs: DataFrame, folder: str, text_col: str = "text", shards: int | None = None) -> Model:
    """Count all texts and write the model under ``folder``, which every worker must have mounted.

    A null text is an empty one.  Pairs are dealt by their first word, which
    keeps a shuffle small; those of frequent words are dealt by the whole pair,
    so that no task gets all pairs of one word.  A retried task writes files of
    new names, and the model names only files of attempts that counted.
    """
    make_folder(folder)
    spark = docs.sparkSession
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_col).alias("text"))

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, hashes, _ in word_hashes(batch["text"].tolist()):
                words, counts = np.unique(hashes, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": counts})

    rows = docs.count()
    sample = texts.where(F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5 < _SAMPLE / max(rows, 1))
    counted = sample.mapInPandas(frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    often = [r["word"] for r in counted.where(F.col("n") > total / (8 * n)).select("word").collect()]  # 8n at most
    often = np.sort(np.array([*often, BEGIN.view(np.int64)], np.int64).view(np.uint64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def merge(parts: list[tuple]) -> pd.DataFrame:
            previous, tokens = (np.concatenate(p) for p in zip(*parts))
            pairs, at, counts = _merged(_pair(previous, tokens), np.ones(len(tokens), np.uint32))
            previous, tokens = previous[at], tokens[at]
            keys = _place(previous, pairs, often)
            order = np.argsort(keys)
            return pd.DataFrame(_cut("pairs", keys[order], n, previous[order], tokens[order], counts[order].astype("<u4")),
                                columns=["kind", "shard", "data"])

        parts, size = [], 0
        for batch in batches:
            for _, tokens, previous, _ in _tokens(batch["text"].tolist(), _LOOKED_UP):
                parts.append((previous, tokens))
                size += len(tokens)
                if size >= _FLUSH:
                    yield merge(parts)
                    parts, size = [], 0
        if parts:
            yield merge(parts)

    def columns(group: pd.DataFrame, *kinds: str) -> list[np.ndarray]:
        return [np.concatenate([np.frombuffer(row[i], kind) for row in group["data"]]) for i, kind in enumerate(kinds)]

    def add_pairs(group: pd.DataFrame) -> pd.DataFrame:
        previous, tokens, counts = columns(group, "u8", "u8", "u4")
        pairs, at, counts = _merged(_pair(previous, tokens), counts.astype(np.int64))
        previous, tokens = previous[at], tokens[at]
        name = _save(folder, "pairs", [pairs, counts.astype("<u4")])
        rows = [("pair", int(group["shard"].iloc[0]), [json.dumps([name, len(pairs), 0, _often(counts)]).encode()])]
        words, _, seen, follows = _merged(tokens, counts, np.ones(len(tokens), np.int64))
        rows += _cut("word", words, n, words, seen.astype("<u4"), follows.astype("<u4"))
        contexts, _, *sums = _merged(previous, counts, *[(x).astype(np.int64) for x in (counts == 1, counts == 2, counts > 2)])
        rows += _cut("context", contexts, n, contexts, *[s.astype("<u4") for s in sums])
        return pd.DataFrame(rows, columns=["kind", "shard", "data"])

    kinds = {"word": ["u4"] * 2, "context": ["u4"] * 4}

    def save(group: pd.DataFrame) -> pd.DataFrame:
        kind, shard = group["kind"].iloc[0], int(group["shard"].iloc[0])
        if kind == "pair":
            about = json.loads(group["data"].iloc[0][0])
        else:
            keys, *counts = columns(group, "u8", *kinds[kind])
            keys, _, *counts = _merged(keys, *[c.astype(np.int64) for c in counts])
            about = [_save(folder, kind, [keys, *counts]), len(keys), int(counts[0].sum()), _often(counts[1])]
        return pd.DataFrame([[kind, shard, *about]], columns=["kind", "shard", "file", "rows", "sum", "often"])

    saved = (texts.mapInPandas(count, _SHIPPED).groupBy("shard").applyInPandas(add_pairs, _SHIPPED)
             .groupBy("kind", "shard").applyInPandas(
                 save, "kind string, shard int, file string, rows long, sum long, often array<long>").collect())  # 3n rows

    def table(kind: str, *types: str) -> Table:
        files: list[str | None] = [None] * n
        for row in saved:
            if row["kind"] == kind:
                files[row["shard"]] = row["file"]
        return Table(types, files)

    def total_of(kind: str, column: str) -> int:
        return sum(row[column] for row in saved if row["kind"] == kind)

    often_by = {kind: np.sum([row["often"] for row in saved if row["kind"] == kind] or [[0] * 4], axis=0)
                for kind in ("pair", "word")}
    known, followed = total_of("word", "rows"), total_of("pair", "rows")
    w = _discounts(often_by["word"])
    ones, twos = (int(x) for x in often_by["word"][:2])
    freed = (w[1] * ones + w[2] * twos + w[3] * (known - ones - twos)) / followed if followed else 1.0
    return Model(often, table("pair", "u4"), table("context", *["i8"] * 4), table("word", "i8", "i8"), total_of("word", "sum"),
                 known, _discounts(often_by["pair"]), w, followed, freed)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_tokens`` with the end of the text, ``n_known`` of them seen in training, ``score`` (log10
    probability), ``base_score`` (that of a unigram model with half a count added) and ``perplexity``."""
    result = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    shared = docs.sparkSession.sparkContext.broadcast(model)  # file names and a few numbers

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        for batch in batches:
            ids, done = batch["doc_id"], 0
            for count, tokens, previous, first in _tokens(batch["text"].tolist(), _LOOKED_UP):
                logs, seen = found.log10(previous, tokens)
                sizes = np.diff(np.append(first, len(tokens)))
                base = np.log10((seen + 0.5) / (found.tokens + 0.5 * (found.known + 1)))
                total = np.add.reduceat(logs, first)
                yield pd.DataFrame({
                    "doc_id": ids.iloc[done:done + count].astype("Int64"), "n_tokens": sizes,
                    "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(base, first), "score": total, "perplexity": 10 ** (-total / sizes)})
                done += count

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(rate, result).withColumnRenamed("doc_id", id_col)
