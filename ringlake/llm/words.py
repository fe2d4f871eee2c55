"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 18  # bytes hashed at a time
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _cover(n: int) -> None:
    while len(_powers[0]) < n:
        size = len(_powers[0])
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, size, 1 << 64))])


def word_hashes(texts: list[str | None]) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """For groups of texts: which texts, the 64-bit hashes of their words (ASCII letters
    lower-cased, split at ASCII white space), and where each text's words begin, with the end."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1]) + 1
        if size >= _SLICE or i == len(texts) - 1:
            raw = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
            space = _SPACE[raw]
            edge = np.flatnonzero(np.diff(space, prepend=True))  # a word's first byte and the byte after it, in turn
            starts, ends = edge[::2], edge[1::2]
            _cover(len(raw) + 1)
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers[0][:len(raw)], out=sums[1:])
            hashes = (sums[ends] - sums[starts]) * _powers[1][starts]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
            begins = np.cumsum([0, *[len(p) + 1 for p in parts]])
            yield range(first, i + 1), hashes, np.searchsorted(starts, begins)
            first, parts, size = i + 1, [], 0
