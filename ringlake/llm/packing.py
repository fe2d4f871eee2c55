"""Packing documents into training sequences along a space-filling curve.

A document's words are hashed to a vector of signs, whose sums are its
projection to four dimensions.  The Hilbert curve through that space gives each
document a key, by which documents are range-sorted.  Neighbours on the curve,
which share vocabulary, then fill sequences one after the other.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm.common import text_or_empty
from ringlake.llm.words import word_hashes

DIMENSIONS, BITS = 4, 8
_TOGETHER = 256  # full sequences a task hands on at a time

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of grid cells, one row each, with coordinates below ``2**bits``."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            flipped = (axis >> bit) & 1 == 1
            swap = np.where(flipped, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(flipped, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):  # Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """Hilbert keys of texts by the words in them; 0-dimensional texts sit at the centre."""
    placed = np.zeros((len(texts), DIMENSIONS))
    for which, hashes, begins in word_hashes(texts):
        for d in range(DIMENSIONS):
            signs = np.concatenate([[0], np.cumsum(((hashes >> np.uint64(11 * d + 5)) & np.uint64(1)).astype(np.int64) * 2 - 1)])
            placed[which.start:which.stop, d] = signs[begins[1:]] - signs[begins[:-1]]
        placed[which.start:which.stop] /= np.maximum(np.diff(begins), 1)[:, None]
    return hilbert_key(np.clip((placed + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def load_tokenizer(ranks: str) -> tiktoken.Encoding:
    """Byte-level BPE from a vocabulary file: a base64 token and its id on each line."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


def pack(docs: DataFrame, ranks: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", partitions: int | None = None, with_ids: bool = True,
         stretch: Column | None = None) -> DataFrame:
    """One row per piece of a document: which of its ids (``start``, ``length``, ``ids``) lie
    where (``sequence_id``, ``offset``).  Without ``with_ids`` that column is null.

    Documents follow each other along the curve, each closed by ``end_id``, and are cut where a
    sequence of ``length`` ids is full.  What is left at a partition's end forms shorter sequences,
    whose lengths are powers of two, so that nothing is padded.  A null text has only ``end_id``.
    Equal documents share a key; a hash of the id spreads them over partitions.
    If ``stretch`` is given, documents of a smaller stretch come first, and the curve orders
    those within each: sequences then keep to a training order that stretches divide.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @F.pandas_udf("long")
    def key(texts: pd.Series) -> pd.Series:
        return pd.Series(curve_keys(texts.tolist()))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"),
                       *([] if stretch is None else [stretch.alias("stretch")]))
    order = ["key", "tie"] if stretch is None else ["stretch", "key", "tie"]
    placed = rows.select("*", key("text").alias("key"), F.xxhash64("doc_id").alias("tie"))
    ordered = placed.repartitionByRange(n, *order).sortWithinPartitions(*order, "text").select("doc_id", "text")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = load_tokenizer(ranks)
        end = np.array([end_id], "<u4").tobytes()
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        open_pieces: list[tuple] = []  # of the sequence that is not full yet

        def table(pieces: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame([(d, s, len(ids) // 4, zlib.crc32(ids), total, q, o, np.frombuffer(ids, "<i4") if with_ids else None)
                                 for d, s, ids, total, q, o in pieces],
                                columns=[c.split()[0] for c in _PIECE.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            full: list[tuple] = []
            first = sequence
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, at = coder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end, 0
                while 4 * at < len(ids):
                    piece = ids[4 * at:4 * (at + length - offset)]
                    open_pieces.append((doc_id, at, piece, len(ids) // 4, sequence, offset))
                    at += len(piece) // 4
                    offset += len(piece) // 4
                    if offset == length:
                        full += open_pieces
                        open_pieces, sequence, offset = [], sequence + 1, 0
                if sequence - first >= _TOGETHER:
                    yield table(full)
                    full, first = [], sequence
            yield table(full)
        rest: list[tuple] = []
        room = 1 << offset.bit_length() - 1 if offset else 0
        left, used = offset, 0
        for doc_id, start, ids, total, _, _ in open_pieces:
            while ids:
                piece = ids[:4 * (room - used)]
                rest.append((doc_id, start, piece, total, sequence, used))
                start, ids, used = start + len(piece) // 4, ids[len(piece):], used + len(piece) // 4
                if used == room:
                    left -= room
                    sequence, used, room = sequence + 1, 0, 1 << left.bit_length() - 1 if left else 0
        yield table(rest)

    return ordered.mapInPandas(fill, _PIECE)
