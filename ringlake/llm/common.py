"""Column expressions and small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def in_fold(id_col: str, folds: int, fold: int = 1) -> Column:
    """True where CRC-32 of the id (as text) leaves ``fold`` modulo ``folds``; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def encoded(*values: Column) -> Column:
    """One text that tells apart any two lists of values: bytes, a colon and the value for each, a dash for null."""
    parts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts])


def text_key(text_col: str = "text") -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(F.col(text_col))


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``df`` inside one struct ``row``, beside the given working columns.

    Working columns then cannot clash with names that the caller's table uses."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[column.alias(name) for name, column in extra.items()])
