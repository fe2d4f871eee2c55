"""Token counts of whole texts under a byte-pair model, without making the tokens.

A text is cut before every run of spaces, which no piece of the vocabulary
reaches across, so the parts merge on their own.  New parts of a batch lie in
flat arrays, one after the other.  Each round finds every part's pair of lowest
rank, merges the leftmost one in all parts at once, and lets go of parts that
have no pair left.  Their surviving symbols are the tokens.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces and in normalized texts
_LONG = 128  # characters of a part that is merged on its own: each merge costs it a round
_KNOWN = 300_000  # parts whose counts a task remembers
_WINDOW = 1 << 21  # characters that are cut and merged at a time
_NONE = np.iinfo(np.int32).max


class PieceCounter:
    """Counts the tokens that a sentencepiece BPE model makes of a text."""

    def __init__(self, model: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        known = self.processor
        special = (known.is_control, known.is_unknown, known.is_byte)
        pieces = {known.id_to_piece(i): known.get_score(i) for i in range(known.get_piece_size())
                  if not any(is_one(i) for is_one in special)}
        by_bytes = any(known.is_byte(i) for i in range(known.get_piece_size()))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError(f"{model} has pieces that go on after a space")
        symbols = {piece: i for i, piece in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]))}
        # pieces of equal score share a rank: of those the leftmost pair goes first
        ranks = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = {(symbols[piece[:i]], symbols[piece[i:]]): (ranks[score], symbols[piece])
                 for piece, score in pieces.items() for i in range(1, len(piece)) if piece[:i] in symbols and piece[i:] in symbols}
        self.pairs = pairs
        self.n = len(symbols)
        keys = np.array([a * self.n + b for a, b in pairs] + [np.iinfo(np.int64).max], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks, self.merged = (np.array([v[i] for v in pairs.values()] + [_NONE], np.int32)[order] for i in (0, 1))
        self.symbol = np.full(0x110000, -1, np.int32)  # of a character
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        points = np.arange(0x110000)
        # a character without a piece is written as its bytes
        self.cost = (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.int8) if by_bytes else np.ones(0x110000, np.int8)
        self.cost[[ord(piece) for piece in pieces if len(piece) == 1]] = 1
        self.counts: dict[str, int] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; the rank is ``_NONE`` where a pair makes no piece."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.n + right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE), self.merged[at]

    def merge_all(self, parts: list[str]) -> np.ndarray:
        """Token counts of parts, none of them empty, merged in step."""
        counts = np.zeros(len(parts), np.int64)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
        part = np.repeat(np.arange(len(parts)), sizes)
        symbol, cost = self.symbol[points], self.cost[points]

        def pairs_at(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(i + 1, len(part) - 1)
            rank, joined = self._look_up(symbol[i], symbol[after])
            return np.where((part[i] == part[after]) & (after > i), rank, _NONE), joined

        rank, joined = pairs_at(np.arange(len(part)))
        while len(part):
            begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sizes = np.diff(np.append(begins, len(part)))
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == _NONE
            if done.any():
                counts[part[begins[done]]] = np.add.reduceat(cost, begins, dtype=np.int64)[done]
                left = np.repeat(~done, sizes)
                part, symbol, cost, rank, joined = (x[left] for x in (part, symbol, cost, rank, joined))
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(part):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = hits[np.concatenate([[True], part[hits[1:]] != part[hits[:-1]]])]  # the leftmost of each part
            symbol[at], cost[at] = joined[at], 1
            left = np.ones(len(part), bool)
            left[at + 1] = False
            part, symbol, cost, rank, joined = (x[left] for x in (part, symbol, cost, rank, joined))
            at -= np.arange(len(at))  # every part before has lost one symbol
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed], joined[changed] = pairs_at(changed)
        return counts

    def merge_long(self, part: str) -> int:
        """The token count of one long part; a heap of its pairs saves looking through it for each merge."""
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        symbol, n = self.symbol[points].tolist(), len(part)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        cost = self.cost[points].tolist()
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < n and (pair := self.pairs.get((symbol[i], symbol[j]))):
                heapq.heappush(heap, (pair[0], i, symbol[i], symbol[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if cost[i] and j < n and (symbol[i], symbol[j]) == (left, right):
                symbol[i], cost[i], cost[j], after[i] = self.pairs[left, right][1], 1, 0, after[j]
                if after[i] < n:
                    before[after[i]] = i
                offer(i)
                if before[i] >= 0:
                    offer(before[i])
        return sum(cost)

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts."""
        found = [0] * len(texts)
        open_texts: list[tuple[int, list[str]]] = []
        waiting = 0

        def settle() -> None:
            new = set().union(*[parts for _, parts in open_texts]).difference(self.counts)
            long = [part for part in new if len(part) > _LONG]
            short = list(new.difference(long))
            self.counts.update(zip(short, self.merge_all(short).tolist()))
            self.counts.update((part, self.merge_long(part)) for part in long)
            for i, parts in open_texts:
                found[i] += sum(map(self.counts.__getitem__, parts))
            open_texts.clear()
            if len(self.counts) > _KNOWN:
                self.counts.clear()
            for part in long:
                self.counts.pop(part, None)

        for i, text in enumerate(texts):
            text = self.processor.normalize(text)
            at = 0
            while at < len(text):
                end = _CUT.search(text, at + _WINDOW)
                stop = end.end() if end else len(text)
                open_texts.append((i, _PARTS.findall(text, at, stop)))
                waiting, at = waiting + stop - at, stop
                if waiting > _WINDOW:
                    settle()
                    waiting = 0
        settle()
        return found


_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CUT = re.compile(f"[^{SPACE}](?={SPACE})")


def token_count(model: str) -> Callable[[Column], Column]:
    """A column function: how many tokens the sentencepiece BPE model in the file ``model``,
    which every worker can read, makes of a text.  Begin and end marks don't count, and special
    strings inside a text are ordinary text.  A null text counts as empty, which has no token.

    Long texts are cut a stretch at a time, and counts of short parts are remembered within a
    task, so memory doesn't grow with the number of texts.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()), dtype="int64")

    return count
